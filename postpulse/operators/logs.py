"""Pipeline health metrics derived from the logs and the archive's file listing.

Log rows may be delivered twice. Each operator extracts the few values it needs from a line before
deduplicating, so the raw log text is not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.expressions import is_non_empty, evaluate_once
from postpulse.functions.numbers import rounded_ratio
from postpulse.functions.times import parse_date, parse_utc, utc_date
from postpulse.operators.groups import top_n_per_group
from postpulse.operators.running import OrderedGroups, running_max, previous_non_null

TAIL_LINES = 20
MIB = 1 << 20

# Log format: markers for the collector's counters and messages, and regex patterns for parsing lines.
COUNTER_MARKERS = {
    "processed": "Processed:",
    "deduped": "Deduped:",
    "errors": "Errors:",
}
START_MARKER = "Starting collector (Attempt"
EXIT_MARKER = "Collector exited normally"
CRASH_MARKER = "Error running collector"
SCORING_FAILURE_MARKER = "Emotion prediction failed"
METRICS_MARKER = "[METRICS]"
_TIMESTAMP_PATTERN = r"\A\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\]"
_METRICS_PATTERN = (
    rf"{_TIMESTAMP_PATTERN} \[INFO\] \[METRICS\] "
    r"Processed: (\d{1,9}) \| Deduped: (\d{1,9}) \([\d.]+%\) \| Errors: (\d{1,9}) \|"
)
_REQUEST_PATTERN = rf'{_TIMESTAMP_PATTERN} (\S+) - - \[[^\]]*\] "[^"]*" (\d{{3}}) '

_FILE_GROUPS = OrderedGroups(["file_path"], ["line_no"])


def filter_program_logs(log_lines: DataFrame, program: str = "collector") -> DataFrame:
    """Keep lines from files named ``<program>-YYYY-MM-DD.log`` and add that date as ``log_day``."""
    file_name = F.substring_index("file_path", "/", -1)
    file_date = F.regexp_extract(
        file_name, rf"\A{program}-(\d{{4}}-\d\d-\d\d)\.log\z", 1
    )
    prefiltered = _prefilter_by_program(log_lines, program)
    return prefiltered.withColumn(
        "log_day", evaluate_once(parse_date(file_date))
    ).filter("log_day IS NOT NULL")


def parse_log_timestamp() -> Column:
    """Parse the UTC timestamp at the start of a line; null if there is none."""
    return parse_utc(F.regexp_extract("line_text", _TIMESTAMP_PATTERN, 1))


def extract_tail_counters(
    log_lines: DataFrame, tail_lines: int = TAIL_LINES
) -> DataFrame:
    """Extract each counter's latest value from the last ``tail_lines`` lines of each log, defaulting to 0.

    Each partition is first trimmed to its last lines of each file, so only those are parsed.
    """

    def parse_counter(marker: str) -> Column:
        value = F.regexp_extract("line_text", rf"(?i){marker}[ \t]*(\d+)", 1).try_cast(
            "int"
        )
        return F.when(
            F.col("line_text").rlike(f"(?i){marker}"),
            F.zeroifnull(value).cast("bigint"),
        )

    rank_from_end = F.dense_rank().over(
        Window.partitionBy("file_path", "task").orderBy(F.desc("line_no"))
    )
    with_partition_id = _prefilter_by_program(log_lines, "collector").withColumn(
        "task", F.spark_partition_id()
    )
    ranked = with_partition_id.withColumn("from_end", rank_from_end)
    partition_tails = filter_program_logs(
        ranked.filter(F.col("from_end") <= tail_lines)
    )
    counter_cols = (
        parse_counter(marker).alias(name) for name, marker in COUNTER_MARKERS.items()
    )
    parsed_lines = partition_tails.select(
        "file_path", "log_day", "line_no", *counter_cols
    ).distinct()
    file_tails = top_n_per_group(
        parsed_lines, ["file_path"], [F.desc("line_no")], tail_lines
    )
    latest_values = (
        F.expr(
            f"coalesce(max_by({name}, line_no) FILTER (WHERE {name} IS NOT NULL), 0) AS {name}"
        )
        for name in COUNTER_MARKERS
    )
    return _with_collection_rate(
        file_tails.groupBy("file_path", "log_day").agg(*latest_values)
    )


def summarize_attempts(log_lines: DataFrame) -> DataFrame:
    """Return one row per collector start, summarizing the lines up to the next start in the same file."""
    markers = {
        "started": START_MARKER,
        "polled": METRICS_MARKER,
        "crashed": CRASH_MARKER,
        "exited": EXIT_MARKER,
    }
    flags = (
        F.col("line_text").contains(marker).alias(name)
        for name, marker in markers.items()
    )
    lines = (
        filter_program_logs(log_lines)
        .select("file_path", "line_no", parse_log_timestamp().alias("stamp"), *flags)
        .distinct()
    )
    end_status = (
        F.when(F.bool_or("crashed"), "error")
        .when(F.bool_or("exited"), "exited")
        .otherwise("open")
    )
    return (
        _FILE_GROUPS.running(
            _FILE_GROUPS.slice_by_counter(lines),
            start_line=running_max(F.expr("if(started, line_no, NULL)")),
        )
        .filter("start_line IS NOT NULL")
        .groupBy("file_path", "start_line")
        .agg(
            F.min("stamp").alias("started_at"),
            F.max("stamp").alias("ended_at"),
            F.count_if("polled").alias("polls"),
            end_status.alias("ending"),
        )
    )


def compute_daily_totals(log_lines: DataFrame) -> DataFrame:
    """Compute the daily increase of each cumulative counter.

    A collector start, or a decrease in any counter, is treated as a reset of all counters to zero.
    """
    is_reading = F.isnotnull("log_day")
    counter_cols = (
        F.when(
            is_reading,
            F.regexp_extract("line_text", _METRICS_PATTERN, group).try_cast("bigint"),
        )
        .otherwise(0)
        .alias(name)
        for group, name in enumerate(COUNTER_MARKERS, start=2)
    )
    readings = (
        filter_program_logs(
            _prefilter_by_keywords(log_lines, METRICS_MARKER, START_MARKER)
        )
        .withColumn(
            "log_day",
            evaluate_once(
                utc_date(parse_utc(F.regexp_extract("line_text", _METRICS_PATTERN, 1)))
            ),
        )
        .filter(is_reading | F.col("line_text").contains(START_MARKER))
        .select("file_path", "line_no", "log_day", *counter_cols)
        .distinct()
    )
    is_monotonic = " AND ".join(f"{name} >= before.{name}" for name in COUNTER_MARKERS)
    delta_sums = (
        F.expr(f"sum({name} - if({is_monotonic}, before.{name}, 0)) AS {name}")
        for name in COUNTER_MARKERS
    )
    return (
        _FILE_GROUPS.running(
            _FILE_GROUPS.slice_by_counter(readings),
            before=previous_non_null(F.struct(*COUNTER_MARKERS)),
        )
        .filter(is_reading)
        .groupBy("log_day")
        .agg(F.count("*").alias("readings"), *delta_sums)
    )


def summarize_failures(log_lines: DataFrame) -> DataFrame:
    """Aggregate collector crashes and scoring failures by day and error message."""
    failure_pattern = rf"({CRASH_MARKER}|{SCORING_FAILURE_MARKER}): ((?s).*)"
    lines = filter_program_logs(
        _prefilter_by_keywords(log_lines, CRASH_MARKER, SCORING_FAILURE_MARKER)
    ).select(
        "file_path",
        "line_no",
        parse_log_timestamp().alias("stamp"),
        F.when(
            F.regexp_extract("line_text", failure_pattern, 1) == CRASH_MARKER, "crash"
        )
        .otherwise("scoring")
        .alias("kind"),
        F.regexp_extract("line_text", failure_pattern, 2).alias("message"),
    )
    return (
        lines.filter(is_non_empty("message") & F.isnotnull("stamp"))
        .distinct()
        .groupBy(utc_date("stamp").alias("log_day"), "kind", "message")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("file_path").alias("log_files"),
            F.min("stamp").alias("first_at"),
            F.max("stamp").alias("last_at"),
        )
    )


def count_daily_requests(log_lines: DataFrame) -> DataFrame:
    """Count requests, distinct clients and failed requests per day in the HTTP file server logs."""
    requests = filter_program_logs(log_lines, "http-server").select(
        "file_path",
        "line_no",
        utc_date(parse_log_timestamp()).alias("log_day"),
        F.regexp_extract("line_text", _REQUEST_PATTERN, 2).alias("client"),
        F.regexp_extract("line_text", _REQUEST_PATTERN, 3)
        .try_cast("int")
        .alias("status"),
    )
    return (
        requests.dropna()
        .distinct()
        .groupBy("log_day")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("client").alias("clients"),
            F.count_if(F.col("status") >= 400).alias("failed_requests"),
        )
    )


def compute_file_stats(
    files: DataFrame, suffixes: Sequence[str] = ("jsonl",)
) -> DataFrame:
    """Compute the data file count, total size and last modification time per daily archive directory."""
    date_dir = F.regexp_extract("file_path", r"\A(\d{4}/\d\d/\d\d)/", 1)
    return (
        files.filter(F.col("file_path").rlike(rf"(?i)\.(?:{'|'.join(suffixes)})\z"))
        .withColumn("archive_day", parse_date(F.translate(date_dir, "/", "-")))
        .filter("archive_day IS NOT NULL")
        .groupBy("archive_day")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("size_bytes"),
            rounded_ratio(F.sum("size_bytes"), MIB, 2).alias("size_mib"),
            F.max("modified_at").alias("last_update"),
        )
    )


def build_daily_status(
    log_lines: DataFrame, files: DataFrame, suffixes: Sequence[str] = ("jsonl",)
) -> DataFrame:
    """Join the collector counters with the archive file stats, for every day that has either."""
    log_stats = (
        extract_tail_counters(log_lines)
        .groupBy(F.col("log_day").alias("status_day"))
        .agg(
            F.count("*").alias("log_files"),
            *(F.sum(name).alias(name) for name in COUNTER_MARKERS),
        )
    )
    archive_stats = compute_file_stats(files, suffixes).withColumnRenamed(
        "archive_day", "status_day"
    )
    status = _with_collection_rate(
        log_stats.join(archive_stats, "status_day", "full").fillna(0)
    )
    return status.select(
        *log_stats.columns, "collection_rate", "file_count", "size_mib", "last_update"
    )


def _prefilter_by_program(log_lines: DataFrame, program: str) -> DataFrame:
    """Apply a coarse file name filter that is pushed down to the scan."""
    return log_lines.filter(F.col("file_path").contains(f"{program}-"))


def _prefilter_by_keywords(
    log_lines: DataFrame, keyword: str, other_keyword: str
) -> DataFrame:
    """Apply a cheap substring filter that is pushed down to the scan, so most lines skip regex matching."""
    return log_lines.filter(
        F.col("line_text").contains(keyword)
        | F.col("line_text").contains(other_keyword)
    )


def _with_collection_rate(counters: DataFrame) -> DataFrame:
    """Add ``collection_rate`` as the monitor defines it: processed posts divided by a fixed 60 minutes."""
    return counters.withColumn(
        "collection_rate", rounded_ratio(F.col("processed"), 60, 1)
    )
