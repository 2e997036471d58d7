"""Selects documents that resemble a target corpus using importance resampling (DSIR).

Based on Xie et al., "Data selection for language models via importance resampling" (2023). Two generative
models over hashed unigrams and bigrams are fitted, one on the target and one on the raw corpus. A document's
weight is its likelihood ratio under the two models. Taking the top k by log weight plus Gumbel noise gives
a weighted sample without replacement.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import batch_slices
from postpulse.llm.corpus import join_results, require, row_key, text_or_empty
from postpulse.operators.running import OrderedGroups, total
from postpulse.runtime import materialize

NUM_BUCKETS = 10_000
SAMPLE_FRACTION = 0.8

# Matches words and runs of other non-whitespace characters, since stray symbols are a strong quality signal.
_TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
_BATCH_TOKENS = 1 << 18
_BIGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target probability to raw corpus probability for each n-gram hash bucket."""

    log_ratios: np.ndarray

    def log_weight(self) -> Column:
        """Return the log importance weight of the full ``text``, or 0 if it is null or empty."""
        log_ratios = self.log_ratios

        @F.arrow_udf("double")
        def sum_log_ratios(hashes: pa.Array) -> pa.Array:
            sums = np.zeros(len(hashes))
            for row_indices, bucket_ids in _iter_ngram_buckets(hashes, len(log_ratios)):
                sums += np.bincount(row_indices, log_ratios[bucket_ids], len(hashes))
            return pa.array(sums)

        return sum_log_ratios(_token_hashes())


def fit_importance(
    raw: DataFrame, target: DataFrame, buckets: int = NUM_BUCKETS
) -> ImportanceModel:
    """Fit the model from the n-gram counts of ``text`` in both DataFrames, including duplicate rows.

    The target distribution is smoothed towards the raw one, so an empty target gives every text a weight of 1.
    """
    require(buckets > 0, "There must be at least one bucket.")
    raw_counts = _count_ngrams(raw, buckets)
    target_counts = _count_ngrams(target, buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    return ImportanceModel(
        np.log((target_counts / raw_probs + buckets) / (target_counts.sum() + buckets))
    )


def resample(
    documents: DataFrame,
    model: ImportanceModel,
    share: float = SAMPLE_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Add ``log_weight``, the noisy ``gumbel_key``, ``draw`` (1-based rank by descending key) and ``selected``.

    The top ``share`` of draws is selected, rounded to the nearest count; any other top-k cutoff is also a valid
    sample. The noise is a hash of ``seed``, id and text, so it is deterministic across task retries and
    independent of partitioning. Ties are broken by ascending id, nulls last. Duplicate rows share one draw.
    Other columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    require(0 <= share <= 1, "The share must be from 0 to 1.")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key"), 12) + 0.5
    ) / 2.0**52
    weighted = documents.select(
        row_key(), model.log_weight().alias("log_weight")
    ).dropDuplicates(["row_key"])
    sort_keys = materialize(
        weighted.withColumn("falling", F.log(-F.log(uniform)) - F.col("log_weight"))
    )
    global_order = OrderedGroups([], ["falling", "row_key"])
    ranked = global_order.running(
        global_order.slice_evenly(sort_keys), draw=total(F.lit(1))
    )
    selected_expr = f"draw <= {int(share * sort_keys.count() + 0.5)} AS selected"
    return join_results(
        documents,
        ranked.selectExpr(
            "row_key", "log_weight", "-falling AS gumbel_key", "draw", selected_expr
        ),
    )


def _token_hashes() -> Column:
    return F.transform(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_TOKEN_PATTERN), 0),
        lambda token: F.hash(token),
    )


def _iter_ngram_buckets(
    hashes: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash bucket of every unigram and bigram, in batches."""
    lengths = pc.list_value_length(hashes).to_numpy()
    for batch_slice in batch_slices(lengths, _BATCH_TOKENS):
        tokens = hashes[batch_slice].flatten().to_numpy().view(np.uint32)
        row_indices = np.repeat(
            np.arange(batch_slice.start, batch_slice.stop), lengths[batch_slice]
        )
        has_next = row_indices[1:] == row_indices[:-1]
        yield row_indices, tokens % buckets
        yield row_indices[1:][has_next], (
            tokens[:-1] * _BIGRAM_HASH_MULTIPLIER + tokens[1:]
        )[has_next] % buckets


def _count_ngrams(documents: DataFrame, buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, bucket_ids in _iter_ngram_buckets(batch[0], buckets):
                counts += np.bincount(bucket_ids, minlength=buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = documents.select(_token_hashes().alias("hashes")).mapInArrow(
        count_partition, "bucket BIGINT, count BIGINT"
    )
    totals = partial_counts.groupBy("bucket").sum("count").toArrow()
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), buckets)
