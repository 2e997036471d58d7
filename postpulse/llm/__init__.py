"""Prepare a text corpus for training language models: filter, deduplicate, tokenise and pack it.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and handle edge cases consistently:

* Null text is treated as an empty string.
* Rows with the same ``doc_id`` belong to one document. A null ``doc_id`` is treated as its own id and sorts last.
* Every input row gets a result, and duplicate rows get the same result.
* Other columns are never read. An output column overwrites an input column of the same name.
* Empty input produces an empty DataFrame with the usual schema.
"""
