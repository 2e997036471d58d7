"""Example-based tests for throughput rates and log counters."""

import logging

import pytest

from postpulse import schemas
from postpulse.operators import logs, reconciliation, throughput
from postpulse.pipelines.collector import Collector
from postpulse.pipelines.sinks import open_sink
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import (
    NOON,
    seconds_after_noon,
    lines,
    create_submissions_df,
    table,
)

LOG_FILE = "collector-2025-01-01.log"


def outcomes(spark, *seconds):
    return table(
        spark,
        schemas.OUTCOMES,
        [{"ingest_ts": seconds_after_noon(offset)} for offset in seconds],
        run_id=1,
        poll_no=1,
    )


@pytest.mark.parametrize(
    ("seconds", "rates"),
    [
        ((0, 30, 60), [0, 4, 3]),
        ((0, 30, 61), [0, 4, 120 / 31]),
        ((30, 30, 0), [4, 6, 0]),
    ],
    ids=["both ends count", "older posts leave", "time decides and then arrival"],
)
def test_trailing_rate_per_post(spark, seconds, rates):
    assert [
        row[-1]
        for row in collect_sorted_tuples(
            throughput.compute_trailing_rates(outcomes(spark, *seconds))
        )
    ] == pytest.approx(rates)


def test_burst_with_identical_timestamps_runs_in_linear_time(spark):
    burst_df = spark.range(200_000).selectExpr(
        "id AS seq", "1L AS run_id", "timestamp_seconds(0) AS ingest_ts"
    )
    assert (
        throughput.compute_trailing_rates(burst_df)
        .filter("window_events = seq + 1 AND rate_per_min = 0")
        .count()
        == 200_000
    )


def test_rate_decays_while_run_is_idle(spark):
    summary = throughput.run_summaries(
        outcomes(spark, 0, 30, 500), as_of=seconds_after_noon(120)
    ).first()
    assert (summary.elapsed_sec, summary.events_processed, summary.rate_per_min) == (
        120.0,
        2,
        1.0,
    )


@pytest.mark.parametrize(
    ("lines_after", "expected"), [(19, (150, 30, 0, 2.5)), (20, (0, 0, 0, 0.0))]
)
def test_counters_are_extracted_only_from_log_tail(spark, lines_after, expected):
    # Synthetic log.
    log_df = lines(
        spark,
        "Processed: 150 | Deduped: 30 (20.0%) | Errors: 0",
        *[""] * lines_after,
        file_path=LOG_FILE,
    )
    assert logs.extract_tail_counters(log_df).first()[2:] == expected


def test_file_audit_reports_each_mismatch_type(spark):
    file_sizes = {
        "ok.jsonl": 9,
        "incomplete.jsonl": 9,
        "unread.jsonl": 9,
        "empty.jsonl": 0,
        "stray.jsonl.bak": 9,
    }
    line_nos_by_file = {
        "ok.jsonl": [1, 2],
        "incomplete.jsonl": [1, 4],
        "unlisted.jsonl": [1],
    }
    file_rows = [
        {"file_path": path, "size_bytes": size} for path, size in file_sizes.items()
    ]
    line_rows = [
        {"file_path": path, "line_no": line_no}
        for path, line_nos in line_nos_by_file.items()
        for line_no in line_nos
    ]
    audit_rows = reconciliation.audit_files(
        table(spark, schemas.FILES, file_rows), table(spark, schemas.LINES, line_rows)
    ).collect()
    assert {row.file_path: row.status for row in audit_rows} == {
        path: path.split(".")[0] for path in file_sizes | line_nos_by_file
    }
    assert sum(row.lines_missing for row in audit_rows) == 2


def test_collector_logs_are_parsed_into_daily_totals(spark, tmp_path, scorer, caplog):
    collector = Collector(
        spark,
        f"{tmp_path}/state",
        open_sink(spark, "table", path=f"{tmp_path}/posts"),
        scorer,
    )
    with caplog.at_level(logging.INFO, "postpulse"):
        collector.process(
            create_submissions_df(spark, (1, "a", "Hi"), (2, "a", "Hi"), (3, "b", None))
        )
    log_df = lines(
        spark,
        *(f"[2025-01-01 12:00:00] [INFO] {message}" for message in caplog.messages),
        file_path=LOG_FILE,
    )
    assert collect_sorted_tuples(logs.compute_daily_totals(log_df)) == [
        (NOON.date(), 1, 3, 1, 1)
    ]
