"""The pipeline's two persistent tables: posts and seen deduplication keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.times import utc_date
from postpulse.runtime import materialize, scratch
from postpulse.sources import filesystem
from postpulse.sources.journal import Commit, Journal, KeyedTable, Parts

# Size limit for broadcasting post ids, which avoids shuffling full post rows.
MAX_BROADCAST_ID_BYTES = 16 << 20
# Sentinel partitions for null timestamps (which sort first) and timestamps outside the four-digit year range.
_FIRST_DAY, _LAST_DAY = "0001-01-01", "9999-12-31"


class PostsTable(KeyedTable):
    """The posts table, partitioned by the UTC date of ``created_at``. A post never changes partition.

    An upsert finds the partitions of incoming posts by reading only ids and timestamps. Compaction then
    rewrites only the changed partitions, and readers can skip the partitions they do not need.
    """

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert ``rows``, which must have unique ids. Existing posts keep their ``created_at``."""
        parts, appends = self._current()
        if (
            parts is None
            and self.compact_after
            and len(appends) + 1 >= self.compact_after
        ):
            super().upsert(rows, label)
        elif not self.has(label):
            with scratch(self.spark):
                existing_df = materialize(
                    self._times_of(rows).withColumnRenamed("created_at", "stored_at")
                )
                joined_df = rows.join(
                    existing_df.withColumn("replaces", F.lit(True)), "post_id", "left"
                )
                original_created_at = F.expr("if(replaces, stored_at, created_at)")
                self._append(
                    joined_df.withColumn("created_at", original_created_at).select(
                        *self.columns, "replaces"
                    ),
                    label,
                )

    def delete(self, posts_df: DataFrame) -> None:
        """Delete posts by ``post_id``, rewriting only the affected partitions."""
        self.compact()
        parts, _ = self._current()
        if parts_to_rewrite := _select_day_partitions(self._times_of(posts_df), parts):
            unchanged_parts = {
                day: directory
                for day, directory in parts.items()
                if day not in parts_to_rewrite
            }
            self._snapshot(
                _exclude_posts(self._read(parts_to_rewrite, []), posts_df),
                unchanged_parts,
            )

    def outermost(self, size: int, sort_orders: Sequence[str] = ("desc",)) -> DataFrame:
        """Read a superset of the ``size`` newest (``desc``) or oldest (``asc``) posts from a single table version."""
        parts, appends = self._current()
        selected_parts = None if parts is None else {}
        for order in sort_orders if parts else ():
            days, num_days = sorted(parts, reverse=order == "desc"), 1
            while (
                num_days < len(days)
                and self._scan([parts[day] for day in days[:num_days]]).count() < size
            ):
                num_days *= 2
            selected_parts |= {day: parts[day] for day in days[:num_days]}
        return self._read(selected_parts, appends)

    def _times_of(self, posts_df: DataFrame) -> DataFrame:
        """Look up each post's stored ``created_at``. Ids increase over time, so a range filter skips most old files."""
        ids_df = posts_df.select("post_id")
        min_id, max_id = ids_df.agg(F.min("post_id"), F.max("post_id")).first()
        stored_df = (
            self.read()
            .select("post_id", "created_at")
            .filter(F.col("post_id").between(min_id, max_id))
        )
        return stored_df.join(ids_df, "post_id", "left_semi")

    def _changing(self, parts: Parts, appends: Sequence[Commit]) -> Parts:
        return _select_day_partitions(
            self._scan([commit.folder for commit in appends]), parts
        )

    def _overlay(self, base_df: DataFrame, appends: Sequence[Commit]) -> DataFrame:
        pending_ids_df = self._scan(
            [commit.folder for commit in appends], "post_id STRING, replaces BOOLEAN"
        )
        return _exclude_posts(base_df, pending_ids_df.filter("replaces")).unionByName(
            self._pending(appends)
        )

    def _write_parts(self, rows: DataFrame, commit_dir: str) -> Parts:
        partitioned_df = rows.withColumn("day", _partition_day()).hint(
            "rebalance", "day"
        )
        partitioned_df.write.partitionBy("day").parquet(f"{self.path}/{commit_dir}")
        names = filesystem.list_markers(self.spark, f"{self.path}/{commit_dir}")
        return {
            name.removeprefix("day="): f"{commit_dir}/{name}"
            for name in names
            if name.startswith("day=")
        }


def posts_table(
    spark: SparkSession, path: str, initial: DataFrame | None = None, **options
) -> PostsTable:
    """Open the posts table at ``path``. Use ``compact_after=1`` for read-heavy tables that are rarely written."""
    return PostsTable(
        spark,
        path,
        schemas.POSTS,
        initial,
        keys=["post_id"],
        insert_only=["created_at"],
        **options,
    )


def open_seen_keys_table(
    spark: SparkSession, path: str, seed_keys_df: DataFrame | None = None
) -> Journal:
    """Open the table of accepted posts' ids and content hashes. A missing directory is treated as empty.

    A new table is seeded with ``seed_keys_df``, whose keys must be distinct.
    """
    table = Journal(spark, path, schemas.SEEN_KEYS, sorted_by=["seen_key"])
    if seed_keys_df is not None and not table.commits():
        table.append(seed_keys_df)
    return table


def _partition_day() -> Column:
    min_date, max_date = (F.lit(day).cast("date") for day in (_FIRST_DAY, _LAST_DAY))
    return F.least(F.greatest(utc_date("created_at"), min_date), max_date).cast(
        "string"
    )


def _select_day_partitions(posts_df: DataFrame, parts: Parts) -> Parts:
    return {
        day: parts[day]
        for (day,) in posts_df.select(_partition_day()).distinct().collect()
        if day in parts
    }


def _exclude_posts(posts_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    ids_df = excluded_df.select("post_id")
    id_bytes = ids_df.selectExpr("coalesce(sum(8 + octet_length(post_id)), 0)").first()[
        0
    ]
    return posts_df.join(
        F.broadcast(ids_df) if id_bytes <= MAX_BROADCAST_ID_BYTES else ids_df,
        "post_id",
        "left_anti",
    )
