"""Counters and throughput rates for collector runs, computed from one outcome row per processed post.

A rate is the number of posts in a trailing window divided by the age of the oldest one, in posts per minute.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.numbers import floor_div, rounded_ratio
from postpulse.functions.times import MICROS_PER_SECOND, utc_date
from postpulse.operators.groups import find_hot_keys, salted_lookup_join
from postpulse.operators.ranges import aggregate_covering_ranges
from postpulse.operators.running import (
    OrderedGroups,
    next_non_null,
    running_max,
    running_min,
    total,
)

WINDOW_SEC = 60
COUNTER_COLUMNS = ("events_processed", "events_deduplicated", "errors")

_WINDOWS_PER_PERIOD = 10
_COUNTER_FIELDS_DDL = ", ".join(f"{name} BIGINT" for name in COUNTER_COLUMNS)
# A counter row is a mergeable partial aggregate of one poll's outcomes between two timestamps in epoch microseconds.
COUNTERS_SCHEMA = f"run_id BIGINT, poll_no BIGINT, earliest BIGINT, latest BIGINT, {_COUNTER_FIELDS_DDL}"
OUTCOME_COUNTERS_SCHEMA = f"seq BIGINT, {COUNTERS_SCHEMA}"
POLL_SUMMARIES_SCHEMA = f"""
    run_id BIGINT, poll_no BIGINT, elapsed_sec DOUBLE, {_COUNTER_FIELDS_DDL}, rate_per_min DOUBLE, dedup_ratio_pct DOUBLE
"""


def to_outcome_counters(outcomes: DataFrame) -> DataFrame:
    """Convert each outcome to a counter row, keeping its ``seq``. Null flags are treated as false."""
    return outcomes.selectExpr(
        "seq",
        "run_id",
        "poll_no",
        "unix_micros(ingest_ts) AS earliest",
        "unix_micros(ingest_ts) AS latest",
        "1L AS events_processed",
        "if(deduplicated, 1L, 0L) AS events_deduplicated",
        "if(errored, 1L, 0L) AS errors",
    )


def aggregate_poll_counters(counters: DataFrame) -> DataFrame:
    """Aggregate counters into one row per poll."""
    return counters.groupBy("run_id", "poll_no").agg(*_counter_aggregates())


def run_summaries(
    outcomes: DataFrame,
    window_sec: int = WINDOW_SEC,
    as_of: datetime.datetime | None = None,
) -> DataFrame:
    """Summarize each run as of its last post, or as of ``as_of`` if given. Duplicate outcomes count once.

    The rate window always ends at a run's last post, so the rate of an idle run decays with time.
    """
    if as_of:
        outcomes = outcomes.filter(F.col("ingest_ts") <= as_of)
    run_ends = (
        to_outcome_counters(outcomes)
        .groupBy("run_id")
        .agg(F.max("latest").alias("run_end"))
    )
    in_window_ts = F.when(
        F.col("latest") >= F.col("run_end") - window_sec * MICROS_PER_SECOND,
        F.col("latest"),
    )
    run_totals = (
        salted_lookup_join(
            to_outcome_counters(outcomes.distinct()),
            run_ends,
            ["run_id"],
            hot=find_hot_keys(outcomes, "run_id"),
        )
        .groupBy("run_id")
        .agg(
            *_counter_aggregates(),
            F.count(in_window_ts).alias("window_events"),
            F.min(in_window_ts).alias("window_start"),
        )
    )
    return _select_summary_metrics(
        (
            run_totals.withColumn("latest", F.unix_micros(F.lit(as_of)))
            if as_of
            else run_totals
        ),
        "run_id",
    )


def aggregate_daily_counters(outcomes: DataFrame) -> DataFrame:
    """Aggregate counters per day across all runs. Duplicate outcomes count once."""
    return (
        to_outcome_counters(outcomes.distinct())
        .groupBy(utc_date(F.timestamp_micros("latest")).alias("ingest_day"))
        .agg(
            F.count_distinct("run_id").alias("runs"),
            *(F.sum(name).alias(name) for name in COUNTER_COLUMNS),
        )
        .withColumn("dedup_ratio_pct", _duplicate_percentage())
    )


def accumulate_poll_counters(counters: DataFrame) -> DataFrame:
    """Compute each run's cumulative counters after every poll. ``point`` is the poll's 1-based index in its run."""
    run_groups = OrderedGroups(["run_id"], ["poll_no"])
    poll_counters = aggregate_poll_counters(counters)
    cumulative = run_groups.running(
        run_groups.slice_by_counter(poll_counters),
        point=total(F.lit(1)),
        earliest=running_min("earliest"),
        latest=running_max("latest"),
        **{name: total(name) for name in COUNTER_COLUMNS},
    )
    return cumulative.select(*poll_counters.columns, "point")


def summarize_polls(
    polls: DataFrame, outcome_counters: DataFrame, window_sec: int = WINDOW_SEC
) -> DataFrame:
    """Compute the summary after each poll from ``accumulate_poll_counters``, given the outcomes in their rate windows.

    Summary timestamps are non-decreasing across polls. Each outcome is therefore in the rate window of
    a contiguous range of polls: from its own poll to the last one that ends before the outcome expires.
    """
    poll_lookup = polls.selectExpr(
        "run_id", "poll_no", "point AS first_point", "latest AS poll_end"
    )
    expirations = (
        salted_lookup_join(outcome_counters, poll_lookup, ["run_id", "poll_no"])
        .withColumn("at", F.col("latest") + window_sec * MICROS_PER_SECOND)
        .filter("at >= poll_end")
        .groupBy("run_id", "at", "first_point", "latest")
        .count()
    )
    poll_ends = polls.selectExpr("run_id", "latest AS at", "0L AS first_point", "point")
    run_groups = OrderedGroups(["run_id"], ["at", "first_point", "point"])
    timeline = run_groups.slice_evenly(
        expirations.unionByName(poll_ends, allowMissingColumns=True)
    )
    poll_ranges = run_groups.running(timeline, last_point=running_max("point")).filter(
        "first_point > 0"
    )
    aggregations = {
        "window_events": (F.sum, "count"),
        "window_start": (F.min, "latest"),
    }
    return _select_summary_metrics(
        aggregate_covering_ranges(polls, poll_ranges, "run_id", aggregations),
        "run_id",
        "poll_no",
    )


def compute_trailing_rates(
    outcomes: DataFrame, window_sec: int = WINDOW_SEC
) -> DataFrame:
    """Compute the trailing rate at every post. Timestamp ties are broken by ``seq``, so later arrivals are excluded.

    A sliding frame would be recomputed for every row and would put a whole run in one task. Instead,
    a marker row for the start of each post's window is sorted together with the posts. The window's
    count is the difference in running count between marker and post, and it starts at the first post
    after the marker.

    Runs are bucketed into periods of several windows. Posts near the end of a period are replicated into the
    next, so periods can be processed independently. They are sliced further only if one is too large for a task.
    """
    window_micros = window_sec * MICROS_PER_SECOND
    period_micros = max(window_sec, 1) * MICROS_PER_SECOND * _WINDOWS_PER_PERIOD
    posts = outcomes.selectExpr(
        "seq", "run_id", "unix_micros(ingest_ts) AS micros"
    ).distinct()
    marker_sql = f"own, micros - {window_micros}, 0"
    post_sql = "own, micros, 1"
    overlap_sql = "own + 1, micros, 1"
    entries = (
        posts.withColumn("own", floor_div(F.col("micros"), period_micros))
        .selectExpr(
            "seq",
            "run_id",
            f"stack(3, {marker_sql}, {post_sql}, {overlap_sql}) AS (period, at, is_post)",
        )
        .filter(f"at >= period * {period_micros} - {window_micros}")
    )
    period_groups = OrderedGroups(["run_id", "period"], ["at", "is_post", "seq"])
    timeline = period_groups.running(
        period_groups.slice_if_large(entries),
        counted=total("is_post"),
        next_post=next_non_null(F.expr("if(is_post = 1, at, NULL)")),
    )
    window_stats = (
        timeline.filter(f"is_post = 0 OR at >= period * {period_micros}")
        .groupBy("run_id", "period", "seq")
        .agg(
            F.expr("max(counted) - min(counted) AS window_events"),
            F.expr("max(at) - max(if(is_post = 0, next_post, NULL)) AS span"),
        )
    )
    rate_sql = f"if(span = 0, 0D, 60D * window_events / (span / {MICROS_PER_SECOND})) AS rate_per_min"
    return window_stats.selectExpr("seq", "run_id", "window_events", rate_sql)


def _counter_aggregates() -> list[Column]:
    sums = (F.sum(name).alias(name) for name in COUNTER_COLUMNS)
    return [F.min("earliest").alias("earliest"), F.max("latest").alias("latest"), *sums]


def _duplicate_percentage() -> Column:
    return rounded_ratio(
        F.col("events_deduplicated") * 100, F.col("events_processed"), 2
    )


def _select_summary_metrics(totals: DataFrame, *keys: str) -> DataFrame:
    span_micros = F.col("latest") - F.col("window_start")
    rate = rounded_ratio(
        F.col("window_events") * (60 * MICROS_PER_SECOND), span_micros, 2
    )
    return totals.select(
        *keys,
        rounded_ratio(F.col("latest") - F.col("earliest"), MICROS_PER_SECOND, 2).alias(
            "elapsed_sec"
        ),
        *COUNTER_COLUMNS,
        F.when(span_micros > 0, rate).otherwise(0.0).alias("rate_per_min"),
        _duplicate_percentage().alias("dedup_ratio_pct"),
    )
