"""Reader and writer for the published archive layout: ``YYYY/MM/DD/events-YYYY-MM-DD-<suffix>.jsonl``.

The suffix starts with the write's lowest ``seq`` and the task number, so a day's file names sort in arrival
order. Each file is written to a staging directory and published atomically by a rename.
"""

import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.times import utc_date
from postpulse.operators import logs
from postpulse.operators.running import OrderedGroups, total
from postpulse.sources import filesystem, text_files

FILE_NAME_PATTERN = "events-{date}.jsonl"

_STAGED_FILE_PATTERN = re.compile(r"/(day=([^/]+)/part-(\d+)[^/]*)$")


@dataclass
class DailyFiles:
    """Date-partitioned files under ``root``, named by a ``pattern`` that contains ``{date}`` and an extension."""

    spark: SparkSession
    root: str
    pattern: str = FILE_NAME_PATTERN

    def __post_init__(self) -> None:
        if not re.fullmatch(r"(?![_.])[\w.-]*\{date\}[\w.-]*\.\w+", self.pattern):
            raise ValueError(
                f"{self.pattern!r} is no file name with {{date}} and an extension."
            )
        self._stem, _, self._extension = self.pattern.rpartition(".")

    def append(
        self, events_df: DataFrame, line_col: Column, write_id: str | None = None
    ) -> None:
        """Append each event's ``line_col`` to its ``ingest_ts`` date partition. Writes must be in ascending ``seq``.

        Retrying with the same ``write_id`` is idempotent: it only completes the earlier write.
        """
        first_seq = events_df.agg(F.min("seq")).first()[0]
        if first_seq is None:
            return
        lines_df = events_df.select(
            utc_date("ingest_ts").cast("string").alias("day"), "seq", line_col
        )
        staging_dir = self._stage(lines_df, write_id or uuid.uuid4().hex)
        for staged_file in self.spark.read.text(staging_dir).inputFiles():
            relative_path, day, task_id = _STAGED_FILE_PATTERN.search(
                staged_file
            ).groups()
            suffix = f"{first_seq + 2**63:020d}-{int(task_id):07d}-{staging_dir[-12:]}"
            file_name = f"{self._stem.format(date=day)}-{suffix}.{self._extension}"
            filesystem.move(
                self.spark,
                f"{staging_dir}/{relative_path}",
                "/".join([self.root, *day.rsplit("-", 2), file_name]),
            )

    def events(self) -> DataFrame:
        """Read all events with their ``file_path``, logical ``day_file`` and position (``place``) in that day file."""
        input_dirs = [self.root] if filesystem.exists(self.spark, self.root) else []
        file_glob = f"{self._stem.format(date='*')}*.{self._extension}"
        lines_df = text_files.read_text(
            self.spark, self.root, file_glob, input_dirs
        ).select(
            "*",
            F.regexp_replace("file_path", r"-\d{20}-\d+-\w+(?=\.\w+\z)", "").alias(
                "day_file"
            ),
            F.monotonically_increasing_id().alias("read_order"),
        )
        day_groups = OrderedGroups(["day_file"], ["read_order"])
        numbered_df = day_groups.running(
            day_groups.slice_at(lines_df, F.struct("file_path", "split_start")),
            place=total(F.lit(1)),
        )
        parsed_df = numbered_df.withColumn(
            "event", F.from_json("line_text", schemas.EVENT_DOCUMENT)
        )
        return parsed_df.select("file_path", "day_file", "place", "event.*")

    def stats(self) -> DataFrame:
        """Return the file count, total size and last modification time per day."""
        return logs.compute_file_stats(
            text_files.list_files(self.spark, self.root), [self._extension]
        )

    def _stage(self, lines_df: DataFrame, write_id: str) -> str:
        """Stage the lines and return the staging directory, reusing a completed attempt for ``write_id`` if any."""
        attempts_dir = f"{self.root}/_staged/{quote(write_id, safe='')}"
        for attempt in filesystem.list_markers(self.spark, attempts_dir):
            if filesystem.exists(self.spark, f"{attempts_dir}/{attempt}/_complete"):
                return f"{attempts_dir}/{attempt}"
        staging_dir = f"{attempts_dir}/{uuid.uuid4().hex}"
        sorted_df = lines_df.repartitionByRange("day", "seq").sortWithinPartitions(
            "day", "seq"
        )
        sorted_df.drop("seq").write.option("maxRecordsPerFile", 0).partitionBy(
            "day"
        ).text(staging_dir)
        filesystem.create_small_file(self.spark, f"{staging_dir}/_complete")
        return staging_dir
