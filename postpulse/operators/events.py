"""Build events from polled submissions and serialize them to JSON."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import (
    DEFAULT_CLEANING,
    CleaningOptions,
    clean_text_column,
    title_and_body,
)
from postpulse.functions.times import from_epoch_seconds, format_iso8601

# Constant values set on every collected event; the platform does not report a language.
PLATFORM = "reddit"
LANGUAGE = "en"


def with_clean_text(
    submissions: DataFrame, cleaning: CleaningOptions = DEFAULT_CLEANING
) -> DataFrame:
    """Add ``text``, the cleaned title and body."""
    return clean_text_column(
        submissions.withColumn("text", title_and_body()), "text", cleaning
    )


def build_events(
    submissions: DataFrame,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
    query: str = "",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build one unscored event per submission. ``query`` is the search query that returned it."""
    return with_clean_text(submissions, cleaning).select(
        "seq",
        "ingest_ts",
        "id",
        "text",
        F.col("title").alias("raw_text"),
        from_epoch_seconds(F.col("created_utc")).alias("event_ts"),
        F.lit(PLATFORM).alias("platform"),
        F.struct("score", "num_comments").alias("engagement"),
        F.lit(LANGUAGE).alias("lang"),
        F.struct(
            "subreddit", F.lit(query).alias("query"), F.col("id").alias("submission_id")
        ).alias("meta"),
        *carry,
    )


def event_json(*extra_fields: Column | str) -> Column:
    """Serialize an event as a JSON object, appending any ``extra_fields``."""
    timestamp = format_iso8601("event_ts").alias("timestamp")
    return to_json_line(
        F.struct(
            "id",
            "text",
            "raw_text",
            timestamp,
            "platform",
            "engagement",
            "lang",
            "meta",
            *extra_fields,
        )
    )


def full_event_json() -> Column:
    """Serialize an event to JSON with all of its columns, including the unmodified prediction."""
    return event_json(
        "emotion_prediction", "seq", format_iso8601("ingest_ts").alias("ingest_ts")
    )


def scored_event_json(*extra_fields: Column | str) -> Column:
    """Serialize a newly scored event to JSON with its prediction, or only the error if scoring failed."""
    success_json = event_json(
        prediction_payload().alias("emotion_prediction"), *extra_fields
    )
    error_json = event_json(
        F.struct("emotion_prediction.error").alias("emotion_prediction"), *extra_fields
    )
    return F.when(F.isnull("emotion_prediction.error"), success_json).otherwise(
        error_json
    )


def prediction_payload() -> Column:
    """Return the fields of a successful prediction as a struct."""
    return F.struct(
        "emotion_prediction.label",
        "emotion_prediction.score",
        "emotion_prediction.raw_scores",
    )


def to_json_line(document: Column) -> Column:
    """Serialize a struct or map to single-line JSON, keeping null fields and leaving non-ASCII unescaped."""
    return F.to_json(document, {"ignoreNullFields": "false"})
