"""Extracts text features ("cues"): lowercased words, word prefixes and bigrams.

A prefix feature such as ``insul*`` matches every longer word that starts with it, which lets a model
generalize to unseen word forms. Long texts often contain one such word by chance, so matching two or more
distinct words is a separate repeated-prefix feature, written ``insul**``.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import batch_slices, find_run_offsets

_PREFIX_LENGTHS = range(3, 9)
_BATCH_BYTES = 1 << 20
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N} ]+"


def extract_features(text: Column, vocabulary: Sequence[str]) -> Column:
    """Return the distinct features of a non-null text that are in ``vocabulary``."""
    features = pa.array(vocabulary, pa.string())

    @F.arrow_udf("array<string>")
    def match_features(texts: pa.Array) -> pa.Array:
        feature_lists = [pa.array([], pa.list_(pa.string()))]
        for tokenized in _tokenize_in_batches(texts):
            text_ids, feature_ids = tokenized.find(features)
            offsets = np.searchsorted(
                text_ids, np.arange(tokenized.n_texts + 1)
            ).astype(np.int32)
            feature_lists.append(
                pa.ListArray.from_arrays(offsets, features.take(feature_ids))
            )
        return pa.concat_arrays(feature_lists)

    return match_features(_strip_punctuation(text))


def count_features(texts: DataFrame, vocabulary: pa.Array | None = None) -> DataFrame:
    """Return the document frequency (``texts``) of each ``cue`` in non-null ``text``, limited to ``vocabulary`` if given."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokenized in _tokenize_in_batches(batch[0]):
                features = tokenized.all_cues() if vocabulary is None else vocabulary
                counts = np.bincount(
                    tokenized.find(features)[1], minlength=len(features)
                )
                yield pa.record_batch({"cue": features, "texts": counts}).filter(
                    counts > 0
                )

    partial_counts = texts.select(
        _strip_punctuation(F.col("text")).alias("words")
    ).mapInArrow(count_partition, "cue STRING, texts BIGINT")
    return partial_counts.groupBy("cue").agg(F.sum("texts").alias("texts"))


def sum_feature_weights(text: Column, weights: Mapping[str, float]) -> Column:
    """Sum the ``weights`` of the distinct features of a non-null text."""
    features = pa.array(list(weights), pa.string())
    weight_values = np.array(list(weights.values()))

    @F.arrow_udf("double")
    def sum_weights(texts: pa.Array) -> pa.Array:
        sums = [np.empty(0)]
        for tokenized in _tokenize_in_batches(texts):
            text_ids, feature_ids = tokenized.find(features)
            sums.append(
                np.bincount(text_ids, weight_values[feature_ids], tokenized.n_texts)
            )
        return pa.array(np.concatenate(sums))

    return sum_weights(_strip_punctuation(text))


class _TokenizedTexts:
    """A batch of texts split into words. Prefixes are computed and looked up once per distinct word."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_non_empty).dictionary_encode()
        lowercased = pc.utf8_lower(encoded.dictionary).dictionary_encode()
        self.n_texts = len(texts)
        self._owners = pc.list_parent_indices(tokens).filter(is_non_empty).to_numpy()
        self._kinds = lowercased.indices.take(encoded.indices).to_numpy()
        self._spellings = lowercased.dictionary
        self._has_next = self._owners[1:] == self._owners[:-1]

    def all_cues(self) -> pa.Array:
        prefixes, word_counts = self._beginnings().drop_null().value_counts().flatten()
        repeated_prefixes = pc.binary_join_element_wise(
            prefixes.filter(pc.greater(word_counts, 1)), "*", ""
        )
        bigrams = self._pairs(np.flatnonzero(self._has_next)).unique()
        return pa.concat_arrays([self._spellings, prefixes, repeated_prefixes, bigrams])

    def find(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and feature indices of all distinct matches, in sorted order."""
        return _count_unique_hits(
            np.concatenate([*self._word_hits(features), self._pair_hits(features)])
        )[:2]

    def _word_hits(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hits for word and prefix features, and separately those for repeated-prefix features."""
        repeated_ids = np.flatnonzero(pc.ends_with(features, "**"))
        prefixes = pc.replace_substring(features.take(repeated_ids), "**", "*")
        lookup_keys = pa.concat_arrays([features, prefixes])
        key_ids = _lookup_indices(
            pa.concat_arrays([prefixes, self._spellings, self._beginnings()]),
            lookup_keys,
        )
        key_to_single, key_to_repeated = np.full((2, len(lookup_keys)), -1, np.int32)
        key_to_single[: len(features)], key_to_repeated[key_ids[: len(prefixes)]] = (
            np.arange(len(features)),
            repeated_ids,
        )

        key_ids = key_ids[len(prefixes) :].reshape(len(_PREFIX_LENGTHS) + 1, -1)
        positions = np.flatnonzero((key_ids >= 0).any(axis=0)[self._kinds])
        text_ids, word_ids, _ = _count_unique_hits(
            _encode_hits(self._owners[positions], self._kinds[positions])
        )
        text_ids, hit_keys, counts = _count_unique_hits(
            np.concatenate(
                [
                    _encode_hits(text_ids, word_to_key[word_ids])
                    for word_to_key in key_ids
                ]
            )
        )
        return _encode_hits(text_ids, key_to_single[hit_keys]), _encode_hits(
            text_ids[counts > 1], key_to_repeated[hit_keys[counts > 1]]
        )

    def _pair_hits(self, features: pa.Array) -> np.ndarray:
        bigram_words = pc.split_pattern(
            features.filter(pc.match_substring(features, " ")), " "
        ).flatten()
        in_bigram = (_lookup_indices(self._spellings, bigram_words) >= 0)[self._kinds]
        positions = np.flatnonzero(self._has_next & in_bigram[:-1] & in_bigram[1:])
        return _encode_hits(
            self._owners[positions], _lookup_indices(self._pairs(positions), features)
        )

    def _beginnings(self) -> pa.Array:
        """Return each distinct word's prefixes, grouped by length; null unless the word is longer than the prefix."""
        words, prefixes = self._spellings, []
        for length in _PREFIX_LENGTHS:
            prefix = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            )
            prefixes.append(
                pc.if_else(pc.greater(pc.utf8_length(words), length), prefix, None)
            )
        return pa.concat_arrays(prefixes)

    def _pairs(self, positions: np.ndarray) -> pa.Array:
        return pc.binary_join_element_wise(
            *(
                self._spellings.take(self._kinds[positions + offset])
                for offset in (0, 1)
            ),
            " ",
        )


def _strip_punctuation(text: Column) -> Column:
    return F.regexp_replace(text, _WORD_SEPARATOR_PATTERN, " ")


def _tokenize_in_batches(texts: pa.Array) -> Iterator[_TokenizedTexts]:
    return (
        _TokenizedTexts(texts[batch_slice])
        for batch_slice in batch_slices(
            pc.binary_length(texts).to_numpy(), _BATCH_BYTES
        )
    )


def _lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(values, vocabulary).fill_null(-1).to_numpy()


def _encode_hits(text_ids: np.ndarray, match_ids: np.ndarray) -> np.ndarray:
    """Pack each (text index, match index) pair into one integer, dropping misses (negative match indices)."""
    return (text_ids << 32 | match_ids)[match_ids >= 0]


def _count_unique_hits(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, match indices and counts of the distinct hits, in sorted order."""
    sorted_hits = np.sort(hits)
    offsets = find_run_offsets(sorted_hits)
    return *np.divmod(sorted_hits[offsets[:-1]], 1 << 32), np.diff(offsets)
