"""Track the files a stream has processed and detect those that grew afterwards.

A file stream reads each file only once, so it misses lines that are appended later. Use ``ArchiveTail``
for files that are expected to grow.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.journal import Journal
from postpulse.sources.text_files import list_files, read_checkpointed_files

log = logging.getLogger(__name__)


class FileLedger:
    """Records the size of each file under ``root`` at read time, in a table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, root: str):
        self.root = root
        self.sizes = Journal(spark, path, "file_path STRING, file_bytes BIGINT")

    def record(self, batch_df: DataFrame, label: str, checkpoint: str) -> None:
        """Record a batch's input files and warn if any processed file has grown.

        Files that produced no rows are not read again either, so they are recorded with zero bytes read.
        """
        untracked_df = read_checkpointed_files(
            self.sizes.spark, checkpoint, self.root
        ).join(self.sizes.read(), "file_path", "left_anti")
        files_df = batch_df.select(*self.sizes.columns).unionByName(
            untracked_df.withColumn("file_bytes", F.lit(0))
        )
        self.sizes.append(
            files_df.groupBy("file_path").agg(F.max("file_bytes").alias("file_bytes")),
            label,
        )
        self.warn()

    def grown(self) -> DataFrame:
        """Return ``file_path`` and ``unread_bytes`` for files that have grown since they were read."""
        joined_df = self.sizes.read().join(
            list_files(self.sizes.spark, self.root, with_empty=False), "file_path"
        )
        return joined_df.selectExpr(
            "file_path", "size_bytes - file_bytes AS unread_bytes"
        ).filter("unread_bytes > 0")

    def warn(self) -> None:
        """Log a warning with the number of unread bytes, if there are any."""
        file_count, unread_bytes, example_path = (
            self.grown()
            .agg(F.count("*"), F.sum("unread_bytes"), F.min("file_path"))
            .first()
        )
        if file_count:
            message = "%d bytes were not read: %d files under %s grew after reading, among them %s"
            log.warning(message, unread_bytes, file_count, self.root, example_path)
