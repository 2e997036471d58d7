"""Jobs that write, read, validate, compact and relay the JSON Lines archive."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import archived, quality, reconciliation
from postpulse.operators.events import full_event_json
from postpulse.pipelines.compaction import compact
from postpulse.runtime import new_scratch_path, save
from postpulse.sources import text_files
from postpulse.sources.archive import DATA_FILES, Archive, folder_of
from postpulse.sources.daily_files import FILE_NAME_PATTERN, DailyFiles
from postpulse.sources.journal import Journal
from postpulse.sources.tables import load, load_repartitioned
from postpulse.sources.topic import Topic
from postpulse.streaming import ingestion
from postpulse.streaming.replay import stage_batches, split_into_ranges

log = logging.getLogger(__name__)


def jsonl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every archive line into typed columns, flagging blank and malformed lines.

    ``status`` is ``ok`` only if the line is exactly one JSON object. Types are not coerced: a value that is
    missing or has the wrong JSON type becomes null without affecting the line's other fields.
    """
    event_fields = (
        "id",
        "text",
        "raw_text",
        "event_ts",
        "platform",
        "lang",
        "subreddit",
        "score",
        "num_comments",
    )
    return archived.with_parsed_json(
        load_repartitioned(spark, data_dir, "archive_lines")
    ).select(
        "file_path",
        "line_no",
        archived.line_status().alias("status"),
        *archived.event_field_columns(
            *event_fields, "emotion_label", "emotion_score", "emotion_error"
        ),
    )


def archive_day_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str = "2025-01-01",
) -> DataFrame:
    """Write the archive lines to their partitions and return the events for one day.

    Only the partitions for ``day`` are listed and read. Events are partitioned by write date, not by post
    date. Malformed lines are skipped, and duplicates are kept.
    """
    archive = Archive(spark, output_dir or new_scratch_path(spark, "archive"), "hour")
    archive.append_lines(
        load(spark, data_dir, "archive_lines").withColumn(
            "folder", folder_of("file_path")
        )
    )
    return archived.parse_served_events(archive.lines(datetime.date.fromisoformat(day)))


def archive_sink_hour(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grain: str = "hour",
) -> DataFrame:
    """Append all events to an archive partitioned by hour and read them back.

    The ``folder`` partition is derived from ``ingest_ts`` in UTC. Events are not validated or deduplicated, and
    all values round-trip unchanged, including nulls, line breaks and microseconds.
    """
    archive = Archive(spark, output_dir or new_scratch_path(spark, "archive"), grain)
    archive.append(load(spark, data_dir, "post_events"), full_event_json())
    return archive.events().selectExpr(
        "seq",
        "folder",
        "id",
        "text",
        "raw_text",
        "timestamp(timestamp) AS event_ts",
        "meta.subreddit",
        "engagement.*",
        *(
            f"emotion_prediction.{key} AS emotion_{key}"
            for key in ("label", "score", "error")
        ),
    )


def archive_sink_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all events to an archive partitioned by date and read them back."""
    return archive_sink_hour(spark, data_dir, output_dir, grain="date")


def archive_publish(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pattern: str = FILE_NAME_PATTERN,
) -> DataFrame:
    """Publish the events as dated ``.jsonl`` files in arrival order and read them back.

    Events are written in several batches, each of which adds daily files under ``root``. ``place`` is a line's
    position within its day, across files sorted by name. Per-day file statistics are logged.
    """
    files = DailyFiles(spark, root or new_scratch_path(spark, "published"), pattern)
    for batch in split_into_ranges(load(spark, data_dir, "post_events"), "seq"):
        files.append(batch, full_event_json())
    for day_stats in files.stats().orderBy("archive_day").toArrow().to_pylist():
        log.info("Published: %s", day_stats)
    return files.events().selectExpr(
        "seq",
        "file_path",
        "day_file",
        "place",
        "id",
        "text",
        "timestamp(timestamp) AS event_ts",
        "emotion_prediction.label AS emotion_label",
    )


def validate_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every line against the event schema and write valid and quarantined lines to separate partitions.

    ``violations`` lists the rules a line violates under the schema the pipeline actually uses, and determines
    ``is_valid``. ``declared_violations`` uses the stricter published schema, which requires UUID ids and has
    no prediction field.
    """
    validated = quality.with_violations(
        load_repartitioned(spark, data_dir, "archive_lines")
    )
    routed = validated.selectExpr(
        "*", "if(violations = '', 'valid', 'quarantined') AS verdict"
    )
    stored = save(
        routed,
        f"{output_dir or new_scratch_path(spark, 'validation')}/lines",
        "verdict",
    )
    return stored.selectExpr(
        "file_path",
        "line_no",
        "verdict = 'valid' AS is_valid",
        *quality.VALIDATION_PROFILES.values(),
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema violations per archive day and rule to surface data quality regressions.

    Returns one row per day partition, profile (``observed`` or ``declared``) and violated rule, with the number
    of violating lines and their ``share`` of the day's lines.
    """
    return quality.count_daily_violations(
        quality.with_violations(load_repartitioned(spark, data_dir, "archive_lines"))
    )


def archive_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field and JSON type in the archive to detect schema drift.

    Fields are dotted paths through nested objects; arrays are not traversed. For each path and type, returns
    the count and share of parsed lines that contain it, and the first and last file in which it appears.
    """
    return quality.profile_fields(load_repartitioned(spark, data_dir, "archive_lines"))


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive's file listing with the lines read from it, as a check before a backfill or compaction.

    Files that are ``unread``, ``incomplete`` (gaps in their line numbers) or ``unlisted`` indicate possible data
    loss. ``empty`` data files and ``stray`` files, such as backups, only waste storage.
    """
    return reconciliation.audit_files(
        load(spark, data_dir, "archive_files"), load(spark, data_dir, "archive_lines")
    )


def archive_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the archive with only the latest line per post, partitioned by post date, and read it back.

    Lines are copied unchanged; those without a valid timestamp go to the ``undated`` partition. Lines that are
    malformed or have no id are quarantined. The source archive is not modified.
    """
    base_dir = output_dir or new_scratch_path(spark, "compaction")
    target = Archive(spark, f"{base_dir}/archive")
    compact(
        load_repartitioned(spark, data_dir, "archive_lines"),
        target,
        f"{base_dir}/unusable",
    )
    return archived.with_parsed_json(target.lines()).select(
        *archived.event_field_columns("id"), "folder", "line_text"
    )


def kafka_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary key and value that the relay sends for each archive line; both are null for skipped lines."""
    return archived.with_record_key_value(
        load_repartitioned(spark, data_dir, "archive_lines")
    ).selectExpr(
        "file_path",
        "line_no",
        "binary(record_key) AS key",
        "binary(if(record_key IS NULL, NULL, record_value)) AS value",
    )


def archive_relay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    brokers: str | None = None,
    topic: str = "posts",
) -> DataFrame:
    """Replay the archive as a text file stream, publish its events to a topic and return the records.

    A record's value is the stripped line and its key is the post id, or empty if the id is missing. Lines that
    are not JSON objects, or whose id is not a string, are written to a table of skipped lines. The stream is
    restarted between batches. Without ``brokers``, the topic is backed by a directory.
    """
    base_dir = output_dir or new_scratch_path(spark, "relay")
    target = Topic(spark, topic, brokers, folder=f"{base_dir}/topics")
    skipped = Journal(spark, f"{base_dir}/skipped", ingestion.SKIPPED_LINES_SCHEMA)
    for input_dir in stage_batches(
        load(spark, data_dir, "archive_lines"),
        "file_path",
        base_dir,
        text_column="line_text",
    ):
        lines = text_files.read_text_stream(spark, input_dir, DATA_FILES)
        ingestion.relay(
            lines, f"{base_dir}/checkpoint", target, skipped
        ).awaitTermination()
    return target.read()
