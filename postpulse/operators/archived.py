"""Parsing of events stored as JSON text: archive lines and the posts table's ``raw_data``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.strict_json import (
    has,
    instant_at,
    integer_at,
    number_at,
    parse_object,
    string_at,
)
from postpulse.functions.text import strip
from postpulse.schemas import CLASSES

# Schema of a stored event: maps each column to its JSON path and the extractor that enforces its type.
EVENT_FIELDS = {
    "id": ("id", string_at),
    "text": ("text", string_at),
    "raw_text": ("raw_text", string_at),
    "event_ts": ("timestamp", instant_at),
    "platform": ("platform", string_at),
    "lang": ("lang", string_at),
    "subreddit": ("meta.subreddit", string_at),
    "score": ("engagement.score", integer_at),
    "num_comments": ("engagement.num_comments", integer_at),
    "emotion_label": ("emotion_prediction.label", string_at),
    "emotion_score": ("emotion_prediction.score", number_at),
    "emotion_error": ("emotion_prediction.error", string_at),
    **{
        f"p_{name}": (f"emotion_prediction.raw_scores.{name}", number_at)
        for name in CLASSES
    },
}


def with_parsed_json(df: DataFrame, column: str = "line_text") -> DataFrame:
    """Add ``document``, the parsed object; null unless ``column`` is exactly one strict JSON object."""
    return df.withColumn("document", parse_object(F.col(column)))


def field(name: str) -> Column:
    """Extract a schema field from ``document``; null if it is missing, null or of the wrong type."""
    path, extractor = EVENT_FIELDS[name]
    return extractor(F.col("document"), path)


def event_field_columns(*names: str) -> list[Column]:
    """Return the given schema fields as columns aliased to their names."""
    return [field(name).alias(name) for name in names]


def line_status() -> Column:
    """Classify a line as ``ok`` if it parsed, ``blank`` if it has only spaces and tabs, else ``bad``."""
    is_blank = F.btrim("line_text", F.lit(" \t")) == ""
    return (
        F.when(F.isnotnull("document"), "ok").when(is_blank, "blank").otherwise("bad")
    )


def parse_served_events(lines: DataFrame) -> DataFrame:
    """Return ``folder`` and the fields served to downstream consumers for every line that parses."""
    served_fields = (
        "id",
        "text",
        "event_ts",
        "subreddit",
        "score",
        "num_comments",
        "emotion_label",
        "emotion_score",
    )
    return (
        with_parsed_json(lines)
        .filter("document IS NOT NULL")
        .select("folder", *event_field_columns(*served_fields))
    )


def archive_sort_key() -> Column:
    """Return the sort key that orders archive lines by file path, then line number."""
    return F.struct("file_path", "line_no")


def get_latest_line_per_id(lines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``id``, keeping ``columns`` from the last line in archive order."""
    latest = F.max_by(F.struct(*columns), archive_sort_key()).alias("last")
    return lines.groupBy("id").agg(latest).select("id", "last.*")


def with_record_key_value(lines: DataFrame) -> DataFrame:
    """Add ``record_value``, the stripped line, and ``record_key``, which is null for lines to skip.

    The key is the object's id, or an empty string if it has none. A non-string id gives a null key.
    """
    parsed_df = with_parsed_json(
        lines.withColumn("record_value", strip("line_text")), "record_value"
    )
    key = F.when(has(F.col("document"), "id"), field("id")).when(
        F.isnotnull("document"), ""
    )
    return parsed_df.withColumn("record_key", key).drop("document")
