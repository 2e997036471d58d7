"""Transformations for the posts table: flatten events into rows, rehydrate events and apply updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import is_non_empty, to_sql_literals
from postpulse.functions.times import utc_date
from postpulse.operators.archived import event_field_columns, with_parsed_json
from postpulse.schemas import CLASSES

# Defaults used when an event's meta or engagement struct is null.
COLUMN_DEFAULTS = {"subreddit": "unknown", "score": 0, "num_comments": 0}
# Maps the engagement columns of the posts table to the corresponding submission columns.
ENGAGEMENT_COLUMN_MAP = {"engagement_score": "score", "num_comments": "num_comments"}


def needs_prediction() -> Column:
    """Return a predicate matching events without a label, including failed and empty predictions."""
    return F.isnull("emotion_prediction.label")


def reject_reason() -> Column:
    """Return the reason an event cannot be loaded into the posts table, or null if it is valid."""
    return F.expr("""
        CASE WHEN id IS NULL THEN 'no_id'
             WHEN text IS NULL THEN 'no_text'
             WHEN emotion_prediction.label IS NULL THEN 'no_label'
             WHEN emotion_prediction.score IS NULL THEN 'no_score'
        END
    """)


def flatten(events: DataFrame, raw_data: Column) -> DataFrame:
    """Flatten each valid event into a post row, keeping its ``seq``. ``raw_data`` is the event as JSON."""

    def field_or_default(parent: str, name: str) -> Column:
        return F.when(F.isnull(parent), COLUMN_DEFAULTS[name]).otherwise(
            F.col(f"{parent}.{name}")
        )

    return events.filter(reject_reason().isNull()).select(
        "seq",
        F.col("id").alias("post_id"),
        "text",
        field_or_default("meta", "subreddit").alias("subreddit"),
        F.col("emotion_prediction.label").alias("emotion_label"),
        F.col("emotion_prediction.score").alias("emotion_score"),
        field_or_default("engagement", "score").alias("engagement_score"),
        field_or_default("engagement", "num_comments").alias("num_comments"),
        raw_data.alias("raw_data"),
        F.col("ingest_ts").alias("created_at"),
    )


def merge_post_writes(df: DataFrame, order_col: str = "seq") -> DataFrame:
    """Merge each post's rows as if upserted in ``order_col`` order, keeping the last values and the first ``created_at``."""
    value_cols = [
        name for name in df.columns if name not in ("post_id", "created_at", order_col)
    ]
    return df.groupBy("post_id").agg(
        *(F.expr(f"max_by({name}, {order_col}) AS {name}") for name in value_cols),
        F.min_by("created_at", order_col).alias("created_at"),
    )


def merge_accepted_posts(df: DataFrame) -> DataFrame:
    """Merge writes for already deduplicated rows. Only the empty id can repeat, so all other rows skip the shuffle."""
    empty_id_posts = merge_post_writes(df.filter("post_id = ''"))
    return df.filter(is_non_empty("post_id")).drop("seq").unionByName(empty_id_posts)


def rehydrate_events(posts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Rebuild each post's event from ``raw_data``, taking the label and score from the table's own columns."""
    return with_parsed_json(posts, "raw_data").select(
        *passthrough_cols,
        "post_id",
        *event_field_columns(
            "id",
            "text",
            "raw_text",
            "event_ts",
            "platform",
            "subreddit",
            "score",
            "num_comments",
        ),
        "emotion_label",
        "emotion_score",
        *event_field_columns(*(f"p_{name}" for name in CLASSES)),
    )


def with_post_day(posts: DataFrame) -> DataFrame:
    """Add ``post_day``, the UTC date on which a post was stored."""
    return posts.withColumn("post_day", utc_date("created_at"))


def filter_known_labels(posts: DataFrame) -> DataFrame:
    """Return the posts whose label exactly matches one of the model's classes."""
    return posts.filter(f"emotion_label IN ({to_sql_literals(CLASSES)})")


def with_predicted_labels(scored_posts: DataFrame) -> DataFrame:
    """Overwrite each post's label and score with its prediction, keeping existing values where the prediction is null."""
    return scored_posts.withColumns(
        {
            "emotion_label": F.coalesce("emotion_prediction.label", "emotion_label"),
            "emotion_score": F.coalesce("emotion_prediction.score", "emotion_score"),
        }
    )


def find_engagement_changes(posts: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return ``post_id`` and the updated counts (``fresh``) for posts whose engagement changed after they were stored.

    Each count is resolved independently, from the latest poll with a non-null value for it.
    """
    latest_value_exprs = (
        F.expr(
            f"max(struct(ingest_ts, seq, {source_col} AS value)) FILTER (WHERE {source_col} IS NOT NULL) AS last_{target_col}"
        )
        for target_col, source_col in ENGAGEMENT_COLUMN_MAP.items()
    )
    latest_counts = (
        submissions.filter(is_non_empty("id"))
        .groupBy(F.col("id").alias("post_id"))
        .agg(*latest_value_exprs)
    )
    updated_fields_sql = ", ".join(
        f"if(last_{name}.ingest_ts > created_at, last_{name}.value, {name}) AS {name}"
        for name in ENGAGEMENT_COLUMN_MAP
    )
    joined = posts.join(latest_counts, "post_id").withColumn(
        "fresh", F.expr(f"struct({updated_fields_sql})")
    )
    return joined.filter(F.col("fresh") != F.struct(*ENGAGEMENT_COLUMN_MAP)).select(
        "post_id", "fresh"
    )


def apply_engagement_changes(posts: DataFrame, changes: DataFrame) -> DataFrame:
    """Update the posts' engagement counts with the output of ``find_engagement_changes``."""
    updated_counts = {
        name: F.coalesce(f"fresh.{name}", name) for name in ENGAGEMENT_COLUMN_MAP
    }
    return (
        posts.join(changes, "post_id", "left").withColumns(updated_counts).drop("fresh")
    )
