"""Streaming ingestion of posts: collection, deduplication, backfill and publishing to a topic.

Deduplication uses two keys at once, which Spark's keyed state cannot express, so seen keys are stored
in a table and each micro-batch runs the batch operators against it. Records are ordered by ``seq`` within
a batch and by batch order across batches. Keys never expire and late data is never dropped.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators import duplicates
from postpulse.operators.archived import with_record_key_value
from postpulse.pipelines.backfill import Backfill
from postpulse.pipelines.collector import Collector
from postpulse.runtime import materialize, run_concurrently
from postpulse.schemas import EVENTS
from postpulse.sources.journal import Journal
from postpulse.sources.text_files import with_line_numbers
from postpulse.sources.topic import Topic
from postpulse.streaming.batches import for_each_batch
from postpulse.streaming.ledger import FileLedger

log = logging.getLogger(__name__)

UNIQUE_EVENTS_SCHEMA = f"{EVENTS}, content_hash STRING"
SKIPPED_LINES_SCHEMA = "file_path STRING, line_text STRING"


def collect(
    submissions: DataFrame,
    checkpoint: str,
    collector: Collector,
    interval: str | None = None,
    ledger: FileLedger | None = None,
) -> StreamingQuery:
    """Start a collector run on a stream of submissions."""
    collector.begin_run()
    return for_each_batch(
        submissions, collector.process, checkpoint, interval, "append", ledger
    )


def deduplicate(
    events: DataFrame,
    checkpoint: str,
    unique: Journal,
    seen_keys: Journal,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate events with the collector's rule and append each accepted event to ``unique`` exactly once."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if seen_keys.has(label):
            return
        accepted_keys_df = duplicates.find_accepted_keys(
            duplicates.with_dedup_keys(batch_df), seen_keys.read()
        )
        unique.append(batch_df.join(accepted_keys_df, "seq"), label)
        seen_keys.append(duplicates.explode_keys(accepted_keys_df), label)

    return for_each_batch(events, process_batch, checkpoint, interval)


def backfill(
    lines: DataFrame,
    checkpoint: str,
    loader: Backfill,
    interval: str | None = None,
    ledger: FileLedger | None = None,
) -> StreamingQuery:
    """Load archive files as they arrive. ``lines`` must have ``line_no`` or come from ``text_files.read_text_stream``."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        loader.load(
            batch_df if "line_no" in batch_df.columns else with_line_numbers(batch_df),
            label,
        )

    return for_each_batch(lines, process_batch, checkpoint, interval, "append", ledger)


def relay(
    lines: DataFrame,
    checkpoint: str,
    topic: Topic,
    skipped: Journal,
    interval: str | None = None,
    ledger: FileLedger | None = None,
) -> StreamingQuery:
    """Publish archive lines unchanged as files arrive, routing invalid lines to the ``skipped`` dead-letter table."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        records_df = materialize(
            with_record_key_value(batch_df).selectExpr(
                "file_path", "record_key", "record_value AS line_text"
            )
        )
        valid_df = records_df.filter("record_key IS NOT NULL")
        run_concurrently(
            batch_df.sparkSession,
            lambda: topic.publish(
                valid_df, F.col("record_key"), F.col("line_text"), label
            ),
            lambda: skipped.append(records_df.filter("record_key IS NULL"), label),
        )
        if log.isEnabledFor(logging.INFO):
            log.info(
                "Skipped %d lines, which are kept in %s",
                skipped.last_append().count(),
                skipped.path,
            )

    return for_each_batch(lines, process_batch, checkpoint, interval, "append", ledger)
