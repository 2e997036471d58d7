"""Materialised views that are updated incrementally from streams.

The views include arbitrarily late data, so they use no watermark and their state never expires.
Each batch writes only the rows that changed.
"""

import datetime
import logging
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.times import MICROS_PER_SECOND
from postpulse.operators import dashboard, engagement, throughput
from postpulse.operators.groups import salted_lookup_join
from postpulse.pipelines.loader import EventLoader
from postpulse.runtime import materialize
from postpulse.sources.database import PostsDatabase
from postpulse.sources.journal import Journal, KeyedTable
from postpulse.sources.stores import PostsTable
from postpulse.streaming.batches import for_each_batch

log = logging.getLogger(__name__)

REFRESH_INTERVAL_SEC = 60


@dataclass
class LiveAggregate:
    """A streaming aggregation whose updated groups are upserted into ``table``."""

    aggregate: Callable[[DataFrame], DataFrame]
    table: KeyedTable

    def start(
        self, stream_df: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        return for_each_batch(
            self.aggregate(stream_df), self._update, checkpoint, interval, "update"
        )

    def _update(self, updates_df: DataFrame, label: str) -> None:
        if self.table.has(label):
            _force_state_commit(updates_df)
        self.table.upsert(updates_df, label)


def live_hourly_emotions(spark: SparkSession, path: str) -> LiveAggregate:
    """Create a view of hourly emotion counts per subreddit, computed from a stream of events."""
    keys = ["window_start", "subreddit", "emotion_label"]
    return LiveAggregate(
        engagement.hourly_emotions,
        KeyedTable(spark, path, engagement.HOURLY_EMOTIONS_SCHEMA, keys=keys),
    )


def live_score_growth(spark: SparkSession, path: str) -> LiveAggregate:
    """Create a view of each post's score growth across polls, computed from a stream of submissions."""
    return LiveAggregate(
        engagement.score_growth,
        KeyedTable(spark, path, engagement.SCORE_GROWTH_SCHEMA, keys=["id"]),
    )


class LiveMetrics:
    """Maintains a cumulative summary per run and poll in ``table``, computed from a stream of outcomes.

    An outcome updates its own poll and, if it arrives late, all later polls in its run. Counters are computed
    from the stored per-poll aggregates; individual outcomes are re-read only as far back as the rate window.
    """

    def __init__(
        self, spark: SparkSession, path: str, window_sec: int = throughput.WINDOW_SEC
    ):
        self.window_sec = window_sec
        self.outcomes = Journal(
            spark, f"{path}/outcomes", throughput.OUTCOME_COUNTERS_SCHEMA
        )
        self.polls = Journal(spark, f"{path}/polls", throughput.COUNTERS_SCHEMA)
        self.table = KeyedTable(
            spark,
            f"{path}/summaries",
            throughput.POLL_SUMMARIES_SCHEMA,
            keys=["run_id", "poll_no"],
        )

    def start(
        self, outcomes_df: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. Outcomes are deduplicated within and across batches."""
        return for_each_batch(
            throughput.to_outcome_counters(outcomes_df),
            self._update,
            checkpoint,
            interval,
        )

    def _update(self, batch_df: DataFrame, label: str) -> None:
        self.outcomes.append(self._not_yet_stored(batch_df), label)
        self.polls.append(
            throughput.aggregate_poll_counters(self.outcomes.last_append()), label
        )
        updated_runs_df = (
            self.polls.last_append()
            .groupBy("run_id")
            .agg(F.min("poll_no").alias("first_touched"))
        )

        def restrict_to_affected_polls(counters_df: DataFrame) -> DataFrame:
            """Filter counters to the updated runs, assigning those of earlier polls to the run's first updated poll."""
            joined_df = salted_lookup_join(
                counters_df, updated_runs_df, ["run_id"]
            ).withColumn("poll_no", F.greatest("poll_no", "first_touched"))
            return joined_df.drop("first_touched")

        cumulative_df = materialize(
            throughput.accumulate_poll_counters(
                restrict_to_affected_polls(self.polls.read())
            )
        )
        min_poll_end_micros = cumulative_df.agg(F.min("latest")).first()[0]
        if min_poll_end_micros is not None:
            recent_df = self.outcomes.read().filter(
                F.col("latest")
                >= min_poll_end_micros - self.window_sec * MICROS_PER_SECOND
            )
            self.table.upsert(
                throughput.summarize_polls(
                    cumulative_df,
                    restrict_to_affected_polls(recent_df),
                    self.window_sec,
                ),
                label,
            )

    def _not_yet_stored(self, batch_df: DataFrame) -> DataFrame:
        """Drop duplicate and already stored outcomes, scanning only files within the batch's ``seq`` range."""
        min_seq, max_seq = batch_df.agg(F.min("seq"), F.max("seq")).first()
        stored_df = self.outcomes.read().filter(
            F.col("seq").between(F.lit(min_seq), F.lit(max_seq))
        )
        return batch_df.distinct().join(stored_df, "seq", "left_anti")


class LiveDashboard:
    """Upserts a stream of events into the posts table and replaces the stored panels after each batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        loader: EventLoader,
        size: int = dashboard.WINDOW_POSTS,
    ):
        self.loader = loader
        self.size = size
        self.panels = Journal(spark, path, dashboard.PANELS_SCHEMA)

    def start(
        self, events_df: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        return for_each_batch(events_df, self._update, checkpoint, interval)

    def refresh(self, label: str | None = None) -> None:
        """Atomically replace the panels. On failure, readers still see the previous version."""
        self.panels.replace(
            dashboard.panels(self.loader.table.outermost(self.size), self.size), label
        )

    def _update(self, events_df: DataFrame, label: str) -> None:
        self.loader.load(events_df, label)
        self.refresh(label)


class ScheduledDashboard:
    """Periodically refreshes ``panels`` from a posts table written by another job. Never writes to that table."""

    def __init__(
        self,
        path: str,
        posts: PostsTable | PostsDatabase,
        size: int = dashboard.WINDOW_POSTS,
        sort_orders: Sequence[str] = tuple(dashboard.SORT_ORDERS),
    ):
        self.posts = posts
        self.size = size
        self.sort_orders = sort_orders
        self.panels = Journal(
            posts.spark,
            path,
            f"sort_order STRING, {dashboard.PANELS_SCHEMA}, refreshed_at TIMESTAMP",
        )

    def refresh(self) -> None:
        """Rebuild the panels for all sort orders from a single version of the posts table."""
        started_at = datetime.datetime.now(datetime.UTC)
        posts_df = self.posts.outermost(self.size, self.sort_orders)
        panels_df = dashboard.build_panels_per_sort_order(
            posts_df, self.size, self.sort_orders
        )
        self.panels.replace(panels_df.withColumn("refreshed_at", F.lit(started_at)))

    def run(self, interval_sec: float, stop_event: threading.Event) -> None:
        """Refresh now and at every interval until ``stop_event`` is set. On failure, log and keep the previous panels."""
        start_time = time.monotonic()
        while True:
            try:
                self.refresh()
            except Exception:
                log.exception("The dashboard was not refreshed")
            if stop_event.wait(
                interval_sec - (time.monotonic() - start_time) % interval_sec
            ):
                return

    @contextmanager
    def running(self, interval_sec: float = REFRESH_INTERVAL_SEC) -> Iterator[None]:
        """Run the refresh loop in a background thread for the duration of the ``with`` block."""
        stop_event = threading.Event()
        refresh_thread = InheritableThread(
            lambda: self.run(interval_sec, stop_event), session=self.posts.spark
        )
        refresh_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            refresh_thread.join()


def _force_state_commit(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch whose output already exists, since Spark only commits state for computed batches."""
    batch_df.write.save(format="noop", mode="append")
