"""Predefined jobs over the corpus in a data directory. Texts and ids are reported as digests for auditing."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.corpus import broadcast_if_small, text_or_empty
from postpulse.llm.decontamination import mark_contamination
from postpulse.llm.embedding_dedup import group_similar_embeddings
from postpulse.llm.importance import fit_importance, resample
from postpulse.llm.line_dedup import drop_repeated_lines
from postpulse.llm.packing import pack_documents
from postpulse.llm.repeated_spans import remove_repeated_spans
from postpulse.llm.simhash import group_near_duplicates
from postpulse.llm.tables import (
    held_out,
    load,
    read_repartitioned_documents,
    read_training_labels,
)
from postpulse.llm.token_counts import count_tokens
from postpulse.llm.token_shards import TokenShards
from postpulse.llm.toxicity import fit_toxicity
from postpulse.runtime import new_scratch_path

EOS_TOKEN_ID = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
SHARD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = COUNTING_TOKENIZER,
    limit: int = 4_096,
) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those over a context length of ``limit`` tokens."""
    counts_df = count_tokens(read_repartitioned_documents(spark, data_dir), tokenizer)
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 bytes or more found in an earlier document, and report counts and a digest of the rest."""
    return remove_repeated_spans(load(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of each document that overlap benchmark items, and flag an overlap of 5% or more."""
    flagged_df = mark_contamination(
        read_repartitioned_documents(spark, data_dir),
        load(spark, data_dir, "benchmark"),
    )
    return flagged_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and report counts and a digest of the remaining text."""
    deduplicated_df = drop_repeated_lines(read_repartitioned_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the vectors of each label into connected components, linked by a cosine similarity of 0.93 or more."""
    return group_similar_embeddings(load(spark, data_dir, "embeddings")).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linked by a Hamming distance of four or less."""
    components_df = group_near_duplicates(read_repartitioned_documents(spark, data_dir))
    return components_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = SHARD_TOKENIZER,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as searchable token shards, and read back each document's offset and checksum."""
    shards = TokenShards(spark, output_dir or new_scratch_path(spark, "tokens"))
    shards.write(load(spark, data_dir, "documents"), tokenizer, EOS_TOKEN_ID)
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of ``held_out`` documents."""
    documents = read_repartitioned_documents(spark, data_dir)
    scored_df = fit_toxicity(
        documents, read_training_labels(spark, data_dir)
    ).transform(documents)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Return the position of each document chunk in training sequences of 1,024 tokens."""
    return pack_documents(
        read_repartitioned_documents(spark, data_dir),
        tokenizer,
        EOS_TOKEN_ID,
        with_ids=False,
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to those labelled high quality, and sample 80% by that weight."""
    documents = read_repartitioned_documents(spark, data_dir)
    high_quality_ids = broadcast_if_small(
        read_training_labels(spark, data_dir).filter("quality = 1").select("doc_id")
    )
    resampled_df = resample(
        documents,
        fit_importance(
            documents, documents.join(high_quality_ids, "doc_id", "left_semi")
        ),
    )
    return resampled_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "log_weight",
        "gumbel_key",
        "draw",
        "selected",
    )


def get_duckdb_sql(name: str) -> str:
    """Return the DuckDB query equivalent to the ``line_dedup`` or ``benchmark_decontamination`` job."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
