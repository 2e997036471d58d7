"""Collector pipeline: clean, deduplicate and score polled posts, then write them to a sink."""

import logging
import time
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse import schemas
from postpulse.functions.text import DEFAULT_CLEANING, CleaningOptions
from postpulse.models.scoring import Scorer
from postpulse.operators import duplicates, throughput
from postpulse.operators.events import (
    to_json_line,
    scored_event_json,
    build_events,
    with_clean_text,
)
from postpulse.operators.listings import filter_by_subreddits
from postpulse.pipelines.sinks import Sink
from postpulse.runtime import materialize, run_concurrently, scratch
from postpulse.sources.journal import Journal
from postpulse.sources.stores import open_seen_keys_table

log = logging.getLogger(__name__)

REJECTED_SCHEMA = "seq BIGINT, reject_reason STRING, record STRING"
OUTCOMES_SCHEMA = f"{schemas.OUTCOMES}, id STRING, outcome STRING"
TOTALS_SCHEMA = "processed BIGINT, duplicates BIGINT, errors BIGINT"
_FAILURE_CONDITION = "reject_reason IS NOT NULL OR emotion_prediction.error IS NOT NULL"
# Logged after each batch. The monitoring jobs parse this format from the logs.
_METRICS_LOG_FORMAT = "[METRICS] Processed: %d | Deduped: %d (%.2f%%) | Errors: %d | Rate: %.1f events/min | Elapsed: %.2fs"


def open_rejected_table(spark: SparkSession, state_dir: str) -> Journal:
    """Open the collector's table of rejected rows under ``state_dir``."""
    return Journal(spark, f"{state_dir}/rejected", REJECTED_SCHEMA)


def open_outcomes_table(spark: SparkSession, state_dir: str) -> Journal:
    """Open the collector's table of per-row processing outcomes under ``state_dir``."""
    return Journal(spark, f"{state_dir}/outcomes", OUTCOMES_SCHEMA)


def with_submission_keys(
    submissions: DataFrame, cleaning: CleaningOptions = DEFAULT_CLEANING
) -> DataFrame:
    """Add the deduplication keys. Rows without a title get null keys, so they never mark other rows as duplicates."""
    keyed = duplicates.with_dedup_keys(with_clean_text(submissions, cleaning))
    return keyed.withColumn("id_key", F.when(F.isnotnull("title"), F.col("id_key")))


class Collector:
    """Processes batches of submissions and persists its deduplication state under ``state_dir``.

    ``subreddits`` is a table of subreddit names to keep, or ``None`` to keep all. ``known_keys`` seeds
    the seen keys and is ignored once state exists. ``query`` is recorded in each event.

    The state consists of four tables. ``seen_keys`` holds the ids and content hashes of all accepted
    posts, ``rejected`` holds rejected rows as JSON with their reject reason, and ``totals`` holds the
    cumulative counts after each batch. If ``record_outcomes`` is enabled, ``outcomes`` holds the outcome
    of every polled row, in the schema that the throughput metrics expect.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        sink: Sink,
        scorer: Scorer,
        subreddits: DataFrame | None = None,
        cleaning: CleaningOptions = DEFAULT_CLEANING,
        known_keys: DataFrame | None = None,
        query: str = "",
        record_outcomes: bool = True,
    ):
        self.spark = spark
        self.sink = sink
        self.scorer = scorer
        self.subreddits = subreddits
        self.cleaning = cleaning
        self.query = query
        self.seen_keys = open_seen_keys_table(
            spark, f"{state_dir}/seen_keys", known_keys
        )
        self.rejected = open_rejected_table(spark, state_dir)
        self.totals = Journal(spark, f"{state_dir}/totals", TOTALS_SCHEMA)
        self.outcomes = open_outcomes_table(spark, state_dir)
        self.record_outcomes = record_outcomes
        self.begin_run()

    def begin_run(self) -> None:
        """Start a new run and restart batch numbering at 1. The run id is the start time in epoch microseconds."""
        self._run_id, self._polls, self._started = (
            time.time_ns() // 1_000,
            0,
            time.monotonic(),
        )

    def process(self, submissions: DataFrame, label: str | None = None) -> None:
        """Process one batch. Idempotent per ``label``: a retry completes an interrupted batch without duplicate writes.

        Seen keys are committed last. Until then a retry produces the same deduplication result, so a crash
        can never leave a post marked as seen but not written to the sink.
        """
        label = label or uuid.uuid4().hex
        if self.seen_keys.has(label):
            return
        submissions = submissions.select(*StructType.fromDDL(schemas.SUBMISSIONS).names)
        if self.subreddits is not None:
            submissions = filter_by_subreddits(submissions, self.subreddits)

        batch_start = time.monotonic()
        with scratch(self.spark):
            candidates = duplicates.get_dedup_candidates(
                with_submission_keys(submissions, self.cleaning)
            )
            seen_keys = self.seen_keys.read()
            accepted = duplicates.resolve_candidates(candidates, seen_keys)
            events = materialize(
                self._to_events(duplicates.filter_accepted(submissions, accepted))
            )
            run_concurrently(
                self.spark,
                lambda: self.sink.write(events.filter("reject_reason IS NULL"), label),
                lambda: self.rejected.append(
                    events.filter("reject_reason IS NOT NULL"), label
                ),
                lambda: self.totals.append(
                    _update_totals(self.totals.last_append(), candidates, events), label
                ),
                lambda: self._record_outcomes(
                    submissions, accepted, seen_keys, events, label
                ),
            )
            self.seen_keys.append(duplicates.explode_keys(accepted), label)
            if log.isEnabledFor(logging.INFO):
                self._log_metrics(
                    candidates.agg(F.sum("copies")).first()[0] or 0, batch_start
                )

    def counts(self) -> Row:
        """Return the cumulative ``processed``, ``duplicates`` and ``errors`` counts."""
        return self.totals.last_append().first() or Row(
            processed=0, duplicates=0, errors=0
        )

    def key_counts(self) -> Row:
        """Return the ``unique_ids`` and ``unique_hashes`` counts of the seen keys."""
        return duplicates.key_counts(self.seen_keys.read()).first()

    def run_summaries(self) -> DataFrame:
        """Aggregate the recorded outcomes into per-run metrics."""
        return throughput.run_summaries(self.outcomes.read().drop("id", "outcome"))

    def _record_outcomes(
        self,
        submissions: DataFrame,
        accepted: DataFrame,
        seen_keys: DataFrame,
        events: DataFrame,
        label: str,
    ) -> None:
        """Record each row's outcome. A row with no event is a duplicate: by id if already seen, otherwise by content."""
        if not self.record_outcomes or self.outcomes.has(label):
            return
        polled = submissions.select(
            "seq", "ingest_ts", "id", duplicates.id_key().alias("id_key")
        )
        statuses = events.selectExpr(
            "seq",
            "coalesce(reject_reason, 'written') AS fate",
            f"{_FAILURE_CONDITION} AS failed",
        )
        joined = duplicates.flag_known_ids(polled, accepted, seen_keys).join(
            statuses, "seq", "left"
        )
        outcomes = joined.selectExpr(
            "*",
            f"{self._run_id}L AS run_id",
            f"{self._polls + 1}L AS poll_no",
            "coalesce(fate, if(id_is_known, 'known_id', 'known_content')) AS outcome",
            "fate IS NULL AS deduplicated",
            "coalesce(failed, false) AS errored",
        )
        self.outcomes.append(outcomes, label)
        self._polls += 1

    def _log_metrics(self, batch_size: int, batch_start: float) -> None:
        processed, deduped, errors = self.counts()
        now = time.monotonic()
        dedup_pct = 100 * deduped / max(processed, 1)
        rate_per_min = 60 * batch_size / (now - batch_start)
        log.info(
            _METRICS_LOG_FORMAT,
            processed,
            deduped,
            dedup_pct,
            errors,
            rate_per_min,
            now - self._started,
        )

    def _to_events(self, submissions: DataFrame) -> DataFrame:
        """Build and score events. Rejected events get a ``reject_reason`` and a JSON ``record``."""
        untitled_json = F.when(F.isnull("title"), to_json_line(F.struct("*")))
        events = build_events(
            submissions.withColumn("record", untitled_json),
            self.cleaning,
            self.query,
            carry=["record"],
        )
        reason = F.when(F.isnotnull("record"), "no_title").otherwise(
            self.sink.reject_reason()
        )
        record = F.coalesce(
            "record", F.when(F.isnotnull("reject_reason"), scored_event_json())
        )
        return (
            self.scorer(events)
            .withColumn("reject_reason", reason)
            .withColumn("record", record)
        )


def _update_totals(
    previous_totals: DataFrame, candidates: DataFrame, events: DataFrame
) -> DataFrame:
    """Add a batch to the running totals. Rows with no event are duplicates; rejects and scoring failures are errors."""
    polled_deltas = candidates.selectExpr(
        "copies AS processed", "copies AS duplicates", "0L AS errors"
    )
    event_deltas = events.selectExpr(
        "0L AS processed",
        "-1L AS duplicates",
        f"bigint({_FAILURE_CONDITION}) AS errors",
    )
    increments = previous_totals.unionByName(polled_deltas).unionByName(event_deltas)
    return increments.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in increments.columns)
    )
