"""Metrics derived from repeated polls: duplicate ratios, fetch yield, collection lag and edit history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import is_non_empty
from postpulse.functions.numbers import is_finite, rounded_ratio
from postpulse.functions.times import utc_date
from postpulse.operators import duplicates
from postpulse.operators.events import with_clean_text
from postpulse.operators.quantiles import percentile, with_positions
from postpulse.operators.running import (
    OrderedGroups,
    next_non_null,
    group_total,
    previous_non_null,
    total,
)
from postpulse.runtime import materialize

POLL_INTERVAL_SEC = 900


def compute_duplicate_ratios(submissions: DataFrame) -> DataFrame:
    """Count accepted rows, id duplicates and content duplicates per subreddit and day."""
    keyed_df = materialize(
        duplicates.with_dedup_keys(
            with_clean_text(submissions.filter("title IS NOT NULL"))
        ).select(
            "seq",
            "id_key",
            "content_hash",
            "subreddit",
            utc_date("ingest_ts").alias("ingest_day"),
        )
    )
    return (
        duplicates.flag_duplicates(keyed_df, duplicates.find_accepted_keys(keyed_df))
        .groupBy("subreddit", "ingest_day")
        .agg(
            F.expr("count(*) AS processed"),
            F.expr("count_if(NOT is_duplicate) AS accepted"),
            F.expr("count_if(reason = 'id') AS id_duplicates"),
            F.expr("count_if(reason = 'content') AS content_duplicates"),
        )
        .withColumn(
            "dedup_ratio_pct",
            rounded_ratio(
                F.expr("100 * (processed - accepted)"), F.col("processed"), 2
            ),
        )
    )


def compute_fetch_yield(submissions: DataFrame) -> DataFrame:
    """Count, per subreddit, the fetches that returned no new posts and those that returned only new posts."""
    observations = submissions.filter(is_non_empty("id") & F.isnotnull("subreddit"))
    fetched_posts = observations.select("subreddit", "id", "fetch_id").distinct()
    first_fetches = observations.groupBy("subreddit", "id").agg(
        F.min_by("fetch_id", "seq").alias("fetch_id")
    )
    fetch_stats = (
        fetched_posts.selectExpr("subreddit", "fetch_id", "1 AS listed", "0 AS new")
        .unionByName(
            first_fetches.selectExpr("subreddit", "fetch_id", "0 AS listed", "1 AS new")
        )
        .groupBy("subreddit", "fetch_id")
        .agg(F.sum("listed").alias("listed"), F.sum("new").alias("new"))
    )
    return fetch_stats.groupBy("subreddit").agg(
        F.expr("count(*) AS fetches"),
        F.expr("sum(new) AS new_posts"),
        F.expr("count_if(new = 0) AS idle_fetches"),
        F.expr("count_if(new = listed) AS full_fetches"),
        F.expr("sum(new) / count(*) AS new_per_fetch"),
    )


def compute_collection_lag(
    submissions: DataFrame, late_after_sec: int = POLL_INTERVAL_SEC
) -> DataFrame:
    """Compute, per subreddit, exact quantiles of the lag between a post's creation and its first ingestion."""
    lag_histogram = (
        submissions.filter(is_non_empty("id"))
        .groupBy("id")
        .agg(
            F.expr(
                "min_by(struct(subreddit, unix_seconds(ingest_ts) - created_utc AS lag), seq) AS first"
            )
        )
        .select("first.*")
        .filter(is_finite("lag"))
        .groupBy("subreddit", "lag")
        .count()
    )
    return (
        with_positions(lag_histogram, ["subreddit"], "lag", "count")
        .groupBy("subreddit")
        .agg(
            F.sum("count").alias("posts"),
            percentile("lag", 50).alias("median_lag_sec"),
            percentile("lag", 95).alias("p95_lag_sec"),
            F.max("lag").alias("max_lag_sec"),
            F.sum(
                F.when(F.col("lag") > late_after_sec, F.col("count")).otherwise(0)
            ).alias("late_posts"),
        )
    )


def build_edit_history(submissions: DataFrame) -> DataFrame:
    """Build each post's version history (SCD Type 2), with a validity period and poll count per version.

    Changes are detected by comparing digests, and the text is joined back only once per version.
    """
    valid_submissions = submissions.filter(
        is_non_empty("id") & F.isnotnull("title")
    ).fillna("", ["selftext"])
    digest = "unhex(sha2(concat(length(title), ' ', title, selftext), 256)) AS digest"
    post_groups = OrderedGroups(["id"], ["ingest_ts", "seq"])
    observations = post_groups.running(
        post_groups.slice_if_large(
            valid_submissions.selectExpr("id", "ingest_ts", "seq", digest)
        ),
        digest_before=previous_non_null("digest"),
        position=total(F.lit(1)),
        polls=group_total(F.lit(1)),
    )
    versions = post_groups.running(
        materialize(
            observations.filter("digest IS DISTINCT FROM digest_before").drop(
                "digest", "digest_before"
            )
        ),
        version_no=total(F.lit(1)),
        successor=next_non_null(F.struct("ingest_ts", "position")),
    )
    return versions.join(
        valid_submissions.select("seq", "title", "selftext"), "seq"
    ).selectExpr(
        "id",
        "int(version_no) AS version_no",
        "title",
        "selftext",
        "ingest_ts AS valid_from",
        "successor.ingest_ts AS valid_to",
        "coalesce(successor.position, polls + 1) - position AS sightings",
    )
