"""Check each job against its reference implementation or invariants on sample, edge-case and empty tables."""

from itertools import accumulate

import duckdb
import pytest

from postpulse.llm import jobs
from tests.llm import plain
from tests.llm.plain import to_multiset


def test_token_counts(spark, corpus_dir, corpus):
    result = jobs.token_counts(spark, corpus_dir).drop("n_chunks", "n_widenings")
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert to_multiset(result) == to_multiset(
        plain.token_counts(corpus["documents"], jobs.COUNTING_TOKENIZER)
    )


def test_suffix_array_dedup(spark, corpus_dir, corpus):
    result = jobs.suffix_array_dedup(spark, corpus_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + ["string"]
    assert to_multiset(result) == to_multiset(
        plain.suffix_array_dedup(corpus["documents"])
    )


def test_benchmark_decontamination(spark, corpus_dir, corpus):
    result = jobs.benchmark_decontamination(spark, corpus_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + [
        "string",
        "boolean",
    ]
    assert to_multiset(result) == to_multiset(
        plain.decontamination(corpus["documents"], corpus["benchmark"])
    )


def test_line_dedup(spark, corpus_dir, corpus):
    result = jobs.line_dedup(spark, corpus_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 3 + ["string"]
    assert to_multiset(result) == to_multiset(plain.line_dedup(corpus["documents"]))


def test_embedding_near_dedup(spark, corpus_dir, corpus):
    result = jobs.embedding_near_dedup(spark, corpus_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 3 + ["boolean"]
    assert to_multiset(result) == to_multiset(
        plain.embedding_near_dedup(corpus["embeddings"])
    )


def test_simhash_near_dedup(spark, corpus_dir, corpus):
    result = jobs.simhash_near_dedup(spark, corpus_dir)
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert to_multiset(result) == to_multiset(
        plain.simhash_near_dedup(corpus["documents"])
    )


def test_token_shards(spark, corpus_dir, corpus):
    rows = sorted(
        jobs.token_shards(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    encode = plain.encoder(jobs.SHARD_TOKENIZER)
    encoded = [
        (doc_id, [*encode(text), 2])
        for doc_id, text in plain.get_document_texts(corpus["documents"])
    ]
    expected = [(doc_id, len(ids), plain.crc32(ids)) for doc_id, ids in encoded]
    assert to_multiset(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows]
    ) == to_multiset(expected)
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in encoded), key=plain.rank
    )
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(row.n_tokens for row in rows)
    )


def test_toxicity(spark, corpus_dir, corpus):
    result = jobs.toxicity(spark, corpus_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    rows = result.collect()
    assert to_multiset([row[:1] for row in rows]) == to_multiset(
        [[row["doc_id"]] for row in corpus["documents"]]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in corpus["labels"]
        if row["toxic"] in (0, 1)
    }
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.93 * len(is_correct)


def test_best_fit_packing(spark, corpus_dir, corpus):
    result = jobs.best_fit_packing(spark, corpus_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint", "int"] + ["bigint"] * 5
    rows = result.collect()
    assert to_multiset([row[:5] for row in rows]) == to_multiset(
        plain.split_into_pieces(corpus["documents"], jobs.PACKING_TOKENIZER)
    )
    assert plain.count_sequences(rows) <= plain.best_fit_decreasing(
        [row.length for row in rows], 1024
    )


def test_quality_resampling(spark, corpus_dir, corpus):
    rows = jobs.quality_resampling(spark, corpus_dir).collect()
    assert to_multiset([row[:1] for row in rows]) == to_multiset(
        [[row["doc_id"]] for row in corpus["documents"]]
    )
    draws = sorted({(row.draw, row.gumbel_key, row.selected) for row in rows})
    assert [draw for draw, _, _ in draws] == list(
        range(1, len(set(plain.get_document_texts(corpus["documents"]))) + 1)
    )
    assert [key for _, key, _ in draws] == sorted(
        (key for _, key, _ in draws), reverse=True
    )
    assert all(
        selected == (draw <= round(0.8 * len(draws))) for draw, _, selected in draws
    )


@pytest.mark.parametrize("name", ["line_dedup", "benchmark_decontamination"])
def test_job_matches_duckdb_sql(spark, supplied, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{supplied}/{table}.parquet").create_view(table)
    expected = connection.sql(jobs.get_duckdb_sql(name))
    result = getattr(jobs, name)(spark, supplied)
    assert result.columns == expected.columns
    assert to_multiset(result) == to_multiset(expected.fetchall())
