"""Engagement metrics: scores and comments by subreddit and emotion, and over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import is_non_empty
from postpulse.functions.numbers import to_wide_decimal
from postpulse.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    utc_hour_start,
)
from postpulse.operators.groups import top_n_per_group
from postpulse.operators.quantiles import median, with_positions

HOURLY_EMOTIONS_SCHEMA = """
    window_start TIMESTAMP, subreddit STRING, emotion_label STRING, event_count BIGINT, total_score BIGINT
"""
SCORE_GROWTH_SCHEMA = """
    id STRING, sightings BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP,
    first_score BIGINT, last_score BIGINT, peak_score BIGINT, score_per_hour DOUBLE
"""

_GROUP_KEYS = ("subreddit", "emotion_label")


def score_stats_by_emotion(posts: DataFrame) -> DataFrame:
    """Compute the mean and exact median score per subreddit and emotion, and the lift over the subreddit mean."""
    score_histogram = posts.groupBy(*_GROUP_KEYS, "engagement_score").agg(
        F.count("*").alias("posts"),
        F.count("engagement_score").alias("scored"),
        F.count("num_comments").alias("commented"),
        F.sum(to_wide_decimal(F.col("num_comments"))).alias("comments"),
    )
    group_stats = (
        with_positions(score_histogram, _GROUP_KEYS, "engagement_score", "scored")
        .groupBy(*_GROUP_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("posts", "scored", "commented", "comments")
            ),
            F.sum(to_wide_decimal(F.col("engagement_score")) * F.col("scored")).alias(
                "points"
            ),
            median("engagement_score").alias("median_score"),
        )
    )
    subreddit_window = "OVER (PARTITION BY subreddit)"
    subreddit_mean = f"try_divide(double(sum(points) {subreddit_window}), sum(scored) {subreddit_window})"
    return group_stats.withColumn(
        "mean_score", F.expr("try_divide(double(points), scored)")
    ).selectExpr(
        *_GROUP_KEYS,
        "posts",
        "mean_score",
        "median_score",
        "try_divide(double(comments), commented) AS mean_comments",
        f"try_divide(mean_score, {subreddit_mean}) AS score_lift",
    )


def top_posts_by_emotion(posts: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top posts per subreddit and emotion, ranked by score and then by comment count."""
    metric_cols = ["engagement_score", "num_comments"]
    candidates = (
        posts.dropna(subset=list(_GROUP_KEYS))
        .select(*_GROUP_KEYS, "post_id", "text", *metric_cols)
        .fillna(0, metric_cols)
    )
    ranked = top_n_per_group(
        candidates, _GROUP_KEYS, [*map(F.desc, metric_cols), "post_id"], limit
    )
    return ranked.select(*_GROUP_KEYS, "place", "post_id", "text", *metric_cols)


def hourly_emotions(events: DataFrame) -> DataFrame:
    """Count events and sum scores per event-time hour, subreddit and label. Supports batch and streaming."""
    return (
        events.filter("event_ts IS NOT NULL AND emotion_prediction.label IS NOT NULL")
        .groupBy(
            utc_hour_start("event_ts").alias("window_start"),
            F.col("meta.subreddit").alias("subreddit"),
            F.col("emotion_prediction.label").alias("emotion_label"),
        )
        .agg(
            F.count("*").alias("event_count"),
            F.sum(F.zeroifnull("engagement.score")).alias("total_score"),
        )
    )


def score_growth(submissions: DataFrame) -> DataFrame:
    """Compute each post's first, last and peak score across polls. Supports batch and streaming.

    The state per post is four order-independent aggregates, so late data needs no special handling.
    """
    observation = F.struct("ingest_ts", "seq", "score")
    post_stats = (
        submissions.filter(is_non_empty("id") & F.isnotnull("score"))
        .groupBy("id")
        .agg(
            F.count("*").alias("sightings"),
            F.min(observation).alias("first"),
            F.max(observation).alias("last"),
            F.max("score").alias("peak_score"),
        )
    )
    score_delta = (to_wide_decimal(F.col("last.score")) - F.col("first.score")).cast(
        "double"
    )
    elapsed_hours = (
        F.unix_micros("last.ingest_ts") - F.unix_micros("first.ingest_ts")
    ) / (SECONDS_PER_HOUR * MICROS_PER_SECOND)
    return post_stats.withColumn(
        "score_per_hour", F.try_divide(score_delta, elapsed_hours)
    ).selectExpr(
        "id",
        "sightings",
        "first.ingest_ts AS first_seen",
        "last.ingest_ts AS last_seen",
        "first.score AS first_score",
        "last.score AS last_score",
        "peak_score",
        "score_per_hour",
    )
