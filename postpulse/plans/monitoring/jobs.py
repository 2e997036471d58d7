"""Jobs that report on collector runs, logs, polling and the archive."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import logs, polling, throughput
from postpulse.runtime import new_scratch_path
from postpulse.sources.tables import load
from postpulse.streaming.live_views import LiveMetrics
from postpulse.streaming.replay import replay_as_stream


def metrics_summary(
    spark: SparkSession, data_dir: str, window_sec: int = throughput.WINDOW_SEC
) -> DataFrame:
    """Summarize each collector run's elapsed time, counters, recent throughput and duplicate ratio.

    Metrics are computed as of the run's last post in ``run_outcomes``. ``rate_per_min`` covers the preceding
    ``window_sec`` seconds. Redelivered outcomes count once, and decimals are rounded to 2 places.
    """
    return throughput.run_summaries(load(spark, data_dir, "run_outcomes"), window_sec)


def pipeline_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active runs per day and sum their processed, duplicate and error counts."""
    return throughput.aggregate_daily_counters(load(spark, data_dir, "run_outcomes"))


def rate_per_min(
    spark: SparkSession, data_dir: str, window_sec: int = throughput.WINDOW_SEC
) -> DataFrame:
    """Compute collector throughput at each processed post over a trailing window (one minute by default).

    The rate is the run's post count in the window divided by the age of the oldest of those posts, or 0 if that
    age is zero. For example, posts at 0, 30 and 60 seconds have rates of 0, 4 and 3 per minute.
    """
    return throughput.compute_trailing_rates(
        load(spark, data_dir, "run_outcomes"), window_sec
    )


def stream_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the outcomes into a live table of cumulative metrics per run and poll, and return the table.

    The metrics match ``metrics_summary``, computed over the run up to and including each poll. Late outcomes
    update the affected rows, and redelivered outcomes have no effect.
    """
    base_dir = output_dir or new_scratch_path(spark, "metrics")
    view = LiveMetrics(spark, f"{base_dir}/metrics")
    replay_as_stream(load(spark, data_dir, "run_outcomes"), "seq", base_dir, view.start)
    return view.table.read()


def collector_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the latest processed, duplicate and error counters from the tail of each collector log.

    This is the monitor's quick check: only the last 20 lines are considered, so a log that ends in failed
    restarts reports zeros. Use ``collector_daily_totals`` for accurate totals.
    """
    return logs.extract_tail_counters(load(spark, data_dir, "log_lines"))


def collector_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the length, work done and outcome of each collector start attempt, to detect crash loops.

    An attempt spans from its start message to the next one in the same log file. Its ``ending`` is ``error``,
    ``exited`` or, if no outcome was logged, ``open``.
    """
    return logs.summarize_attempts(load(spark, data_dir, "log_lines"))


def collector_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals from the logs' cumulative counters, which reset on every restart.

    Each metrics line contributes its delta from the previous one to the date of its own timestamp.
    """
    return logs.compute_daily_totals(load(spark, data_dir, "log_lines"))


def collector_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collector crashes and failed scoring calls by day and cause, with the number of logs affected."""
    return logs.summarize_failures(load(spark, data_dir, "log_lines"))


def data_server_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests, clients and failures for the archive's file servers."""
    return logs.count_daily_requests(load(spark, data_dir, "log_lines"))


def archive_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data file count, total size and last modification time per archive day.

    Data files are the ``.jsonl`` files in ``archive_files`` at any depth under a day directory, including empty
    ones. Temporary files, backups and checksums are excluded.
    """
    return logs.compute_file_stats(load(spark, data_dir, "archive_files"))


def monitor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily status report: collector counters with the archive's size and last modification time.

    Sums ``collector_log_stats`` per day and outer joins ``archive_file_stats``. A day missing from either side
    gets zeros for that side.
    """
    return logs.build_daily_status(
        load(spark, data_dir, "log_lines"), load(spark, data_dir, "archive_files")
    )


def fetch_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure new posts per fetch to identify subreddits that are polled too often or too rarely.

    An idle fetch returned no new posts, so polling could be less frequent. A full fetch returned only new posts,
    so others may have been missed.
    """
    return polling.compute_fetch_yield(load(spark, data_dir, "submissions"))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between post creation and ingestion per subreddit.

    Reports the exact median, 95th percentile and maximum seconds until a post is first fetched. ``late_posts``
    counts posts whose lag exceeds the 900-second polling interval.
    """
    return polling.compute_collection_lag(load(spark, data_dir, "submissions"))
