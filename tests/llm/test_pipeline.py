"""Tests for the pipeline from raw documents to packed sequences, validating each stage against its own input."""

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from postpulse.llm.jobs import PACKING_TOKENIZER
from tests.llm import plain
from tests.llm.plain import to_multiset, get_document_texts


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus_dir, corpus, tmp_path
):
    layout = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    stage_outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    input_schema = pq.read_schema(f"{corpus_dir}/documents.parquet")
    assert all(
        (table.schema.names, table.schema.types)
        == (input_schema.names, input_schema.types)
        for table in stage_outputs
    )
    non_toxic, line_deduped, near_deduped, decontaminated = (
        table.to_pylist() for table in stage_outputs
    )

    retained_ids = {row["doc_id"] for row in non_toxic}
    input_ids = {row["doc_id"] for row in corpus["documents"]}
    for toxic, min_recall in ((0, 0.97), (1, 0.75)):
        labelled_ids = {
            row["doc_id"] for row in corpus["labels"] if row["toxic"] == toxic
        } & input_ids
        assert len(
            labelled_ids - retained_ids if toxic else labelled_ids & retained_ids
        ) >= min_recall * len(labelled_ids)

    assert to_multiset(get_document_texts(line_deduped)) == to_multiset(
        [
            (doc_id, "\n".join(retained_lines))
            for doc_id, _, retained_lines in plain.filter_repeated_lines(non_toxic)
        ]
    )
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in line_deduped
    )

    simhash_results = zip(
        get_document_texts(line_deduped), plain.simhash_near_dedup(line_deduped)
    )
    assert to_multiset(get_document_texts(near_deduped)) == to_multiset(
        list(
            {
                row
                for row, (doc_id, _, component_id) in simhash_results
                if doc_id == component_id
            }
        )
    )

    contamination_results = zip(
        get_document_texts(near_deduped),
        plain.decontamination(near_deduped, corpus["benchmark"]),
    )
    assert to_multiset(get_document_texts(decontaminated)) == to_multiset(
        [row for row, result in contamination_results if not result[-1]]
    )

    assert to_multiset([row[:5] for row in layout]) == to_multiset(
        plain.split_into_pieces(decontaminated, PACKING_TOKENIZER)
    )
    assert plain.count_sequences(layout) <= len(layout)


def test_last_stage_can_output_token_ids(spark, documents, empty_corpus):
    docs_df = documents("word " * 1_500, "A short text.", "A short text.", None)
    _, last_stage = corpus_pipeline.STAGES_WITH_IDS[-1]
    sequences = last_stage(spark, docs_df, empty_corpus).collect()
    actual_pieces = [
        (doc_id, len(ids), plain.crc32(ids))
        for row in sequences
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1]),
        )
    ]
    expected_pieces = plain.split_into_pieces(
        docs_df.toArrow().to_pylist(), PACKING_TOKENIZER
    )
    assert to_multiset(actual_pieces) == to_multiset(
        [
            (doc_id, length, checksum)
            for doc_id, _, _, length, checksum in expected_pieces
        ]
    )
    assert len(sequences) == 2
