"""Approximate aggregations using mergeable, bounded-size sketches, for tables too large to count exactly.

Each task produces a partial sketch for every group it processes. To avoid merging all sketches of a
hot key in a single task, keys are salted by partition id and each salt bucket is merged first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from postpulse.functions.text import extract_terms
from postpulse.functions.times import utc_date
from postpulse.operators import bloom
from postpulse.operators.events import with_clean_text
from postpulse.operators.posts import filter_known_labels
from postpulse.runtime import materialize

SALT_BUCKETS = 1_024
# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# A KLL sketch of this size has a rank error of about 0.04%.
KLL_SIZE = 8_192
# The frequent-items sketch overcounts by at most 3.5 / size times the total number of input items.
MAX_TRACKED_TERMS = 1 << 16
_ERROR_BOUND_FACTOR = 3.5


def build_daily_hll_sketches(submissions: DataFrame) -> DataFrame:
    """Compute each day's submission count and HyperLogLog sketches of its ids and cleaned texts."""
    partial_sketches = _group_by_salted_key(
        with_clean_text(submissions).withColumn("ingest_day", utc_date("ingest_ts")),
        "ingest_day",
    ).agg(
        F.count("*").alias("sightings"),
        F.hll_sketch_agg(F.nullif("id", F.lit("")), HLL_PRECISION).alias("ids"),
        F.hll_sketch_agg(F.nullif("text", F.lit("")), HLL_PRECISION).alias("texts"),
    )
    return _merge_hll_sketches(partial_sketches, "ingest_day")


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct count estimates per day and overall (``period`` is ``all``)."""
    period_sketches = sketches.selectExpr(
        "explode(array(string(ingest_day), 'all')) AS period",
        "sightings",
        "ids",
        "texts",
    )
    default_total = sketches.sparkSession.sql("SELECT 'all' AS period, 0L AS sightings")
    return _merge_hll_sketches(
        period_sketches.unionByName(default_total, allowMissingColumns=True), "period"
    ).selectExpr(
        "period",
        "sightings",
        "hll_sketch_estimate(ids) AS approx_ids",
        "hll_sketch_estimate(texts) AS approx_texts",
    )


def estimate_score_quantiles(
    posts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate score quantiles per subreddit with a KLL sketch, which returns observed scores without interpolating."""
    sketches = (
        _group_by_salted_key(posts.filter("engagement_score IS NOT NULL"), "subreddit")
        .agg(
            F.count("*").alias("posts"),
            F.kll_sketch_agg_bigint("engagement_score", KLL_SIZE).alias("sketch"),
        )
        .groupBy("subreddit")
        .agg(
            F.sum("posts").alias("posts"),
            F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
        )
    )
    quantile_exprs = (
        f"kll_sketch_get_quantile_bigint(sketch, {percent / 100}D) AS p{percent}"
        for percent in percentiles
    )
    return sketches.selectExpr("subreddit", "posts", *quantile_exprs)


def estimate_frequent_terms(
    posts: DataFrame,
    min_share: float = 0.02,
    max_error: float = 0.005,
    tracked: int = MAX_TRACKED_TERMS,
) -> DataFrame:
    """For each label, find the terms that occur in at least ``min_share`` of its posts.

    One frequent-items sketch per label and task avoids shuffling the whole vocabulary. The sketch never
    undercounts. If a label's posts contain so many terms that the overcount could exceed ``max_error``
    of its post count, that label falls back to exact counting.
    """
    post_terms = filter_known_labels(posts).select(
        "emotion_label",
        F.posexplode_outer(F.array_distinct(extract_terms("text"))).alias(
            "term_no", "term"
        ),
    )
    label_stats = (
        _group_by_salted_key(post_terms, "emotion_label")
        .agg(
            F.expr("count_if(coalesce(term_no, 0) = 0) AS posts"),
            F.count("term").alias("uses"),
            F.expr(
                f"approx_top_k_accumulate(term, {tracked}) FILTER (WHERE term IS NOT NULL) AS sketch"
            ),
        )
        .groupBy("emotion_label")
        .agg(
            F.sum("posts").alias("posts"),
            F.sum("uses").alias("uses"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {tracked}) AS counted"
            ),
        )
    )
    threshold = f"posts * {min_share}BD"
    estimates = materialize(
        label_stats.selectExpr(
            "emotion_label",
            "posts",
            f"uses <= {tracked} OR {_ERROR_BOUND_FACTOR} * uses / {tracked} <= {max_error} * posts AS precise",
            f"filter(counted, term -> term.count >= {threshold}) AS counted",
        )
    )
    approx_terms = estimates.filter("precise").selectExpr(
        "emotion_label", "inline(counted) AS (term, approx_posts)"
    )
    fallback_labels = [
        label
        for (label,) in estimates.filter("NOT precise")
        .select("emotion_label")
        .collect()
    ]
    if not fallback_labels:
        return approx_terms
    exact_counts = (
        post_terms.filter(F.col("emotion_label").isin(fallback_labels))
        .dropna()
        .groupBy("emotion_label", "term")
        .count()
    )
    exact_terms = exact_counts.join(
        estimates.select("emotion_label", "posts"), "emotion_label"
    ).filter(f"count >= {threshold}")
    return approx_terms.unionByName(
        exact_terms.selectExpr("emotion_label", "term", "count AS approx_posts")
    )


def build_bloom_filter(ids: DataFrame) -> DataFrame:
    """Build a Bloom filter over the ``id`` column, sized from the data. Every row stores that size in ``blocks``."""
    num_blocks = bloom.required_blocks(
        ids.agg(F.approx_count_distinct("id")).first()[0]
    )
    return bloom.build_filter(ids, "id", num_blocks).withColumn(
        "blocks", F.lit(num_blocks).cast("bigint")
    )


def with_maybe_seen(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_seen``, which is false only if the row's ``id`` is definitely not in the Bloom filter."""
    first_row = bloom_filter.select("blocks").first()
    return bloom.probe_filter(
        df, "id", bloom_filter, first_row.blocks if first_row else 1
    )


def _group_by_salted_key(df: DataFrame, key: str) -> GroupedData:
    return df.withColumn("_lane", F.spark_partition_id() % SALT_BUCKETS).groupBy(
        key, "_lane"
    )


def _merge_hll_sketches(sketches: DataFrame, key: str) -> DataFrame:
    union_exprs = (
        F.hll_union_agg(name, allowDifferentLgConfigK=True).alias(name)
        for name in ("ids", "texts")
    )
    return sketches.groupBy(key).agg(
        F.sum("sightings").alias("sightings"), *union_exprs
    )
