"""Jobs that use fixed-size sketches to compute approximate results with known error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.expressions import is_non_empty
from postpulse.operators import sketches
from postpulse.operators.duplicates import explode_cached_ids
from postpulse.runtime import new_scratch_path, save
from postpulse.sources.tables import load, load_repartitioned


def approx_unique_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save mergeable daily HyperLogLog sketches and estimate distinct ids and texts, per day and overall.

    ``period`` is a UTC fetch date or ``all``, where a post seen on multiple days counts once. The standard error
    is about 0.8%; ``sightings`` is exact.
    """
    daily_sketches_df = sketches.build_daily_hll_sketches(
        load_repartitioned(spark, data_dir, "submissions")
    )
    return sketches.estimate_distinct_counts(
        save(
            daily_sketches_df,
            f"{output_dir or new_scratch_path(spark, 'estimates')}/daily_sketches",
        )
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate post score quantiles per subreddit.

    ``p50``, ``p90`` and ``p99`` are observed scores, with a rank error of at most 0.1%.
    """
    return sketches.estimate_score_quantiles(load(spark, data_dir, "stored_posts"))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms per emotion.

    Every term in at least 2% of a label's posts is reported, with a count error of at most 0.5% of the label's posts.
    """
    return sketches.estimate_frequent_terms(
        load_repartitioned(spark, data_dir, "stored_posts")
    )


def approx_seen_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of seen ids and test the polled ids against it, so that few need an exact lookup.

    Returns one row per polled id. ``maybe_seen`` is true for every seen id, with a false positive rate of about
    0.1%. The saved filter does not contain the ids themselves.
    """
    seen_ids_df = explode_cached_ids(load(spark, data_dir, "dedup_caches"))
    bloom_filter_df = save(
        sketches.build_bloom_filter(seen_ids_df),
        f"{output_dir or new_scratch_path(spark, 'estimates')}/seen_filter",
    )
    polled_ids_df = (
        load(spark, data_dir, "submissions")
        .filter(is_non_empty("id"))
        .groupBy("id")
        .agg(F.count("*").alias("sightings"))
    )
    return sketches.with_maybe_seen(polled_ids_df, bloom_filter_df)
