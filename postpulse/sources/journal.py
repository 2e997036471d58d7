"""Parquet tables with atomic, idempotent commits.

Each write goes to a new directory and is then committed with an empty marker file. Readers only see
committed data, never a partial write. The label is an idempotency key: a write whose label is already
committed is skipped, so replaying a batch is a no-op. Files are never overwritten or deleted.
Each table supports a single writer.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.runtime import materialize, scratch
from postpulse.sources import filesystem

# Compaction thresholds, in pending commits. Pending upserts slow down every read; plain appends add little overhead.
MAX_PENDING_UPSERTS = 64
HISTORY_APPENDS = 256
MARKERS_PER_FOLDER = 1_000

# Snapshot manifest: maps each part name to a directory relative to the table root. Snapshots share unchanged parts.
Parts = dict[str, str]


class Commit(NamedTuple):
    """A committed write. A ``snapshot`` lists all table parts; an ``append`` adds rows to the latest snapshot."""

    number: int
    kind: str
    attempt: str
    label: str

    @property
    def folder(self) -> str:
        """The commit's data directory, relative to the table root."""
        return f"commit={self.number}/attempt={self.attempt}"


@dataclass
class Journal:
    """An append-only table. ``initial`` provides the base rows until the first snapshot is written.

    Every ``compact_after`` appends are compacted into one part, sorted by ``sorted_by`` to enable data
    skipping for filters on those columns. Older parts are not rewritten.
    """

    spark: SparkSession
    path: str
    schema: str
    initial: DataFrame | None = None
    compact_after: int | None = HISTORY_APPENDS
    sorted_by: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in the schema. Writes drop any other columns."""
        return StructType.fromDDL(self.schema).names

    def has(self, label: str | None) -> bool:
        """Return whether a recent commit has this label."""
        return any(commit.label == label for commit in self.commits())

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows``, unless ``label`` is already committed."""
        self._append(rows.selectExpr(*self.columns), label)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Replace the table contents with ``rows``, unless ``label`` is already committed."""
        self._snapshot(rows, {}, label)

    def compact(self) -> None:
        """Compact pending appends into a new snapshot that no longer depends on ``initial``."""
        parts, appends = self._current()
        if appends or parts is None:
            with scratch(self.spark):
                parts_to_rewrite = (
                    None if parts is None else self._changing(parts, appends)
                )
                unchanged_parts = {
                    name: directory
                    for name, directory in (parts or {}).items()
                    if name not in parts_to_rewrite
                }
                self._snapshot(self._read(parts_to_rewrite, appends), unchanged_parts)

    def read(self) -> DataFrame:
        """Read the current table version. Later writes do not affect the returned DataFrame."""
        return self._read(*self._current())

    def last_append(self) -> DataFrame:
        """Return only the rows written by the latest append."""
        return self._scan(
            [commit.folder for commit in self.commits() if commit.kind == "append"][-1:]
        ).drop("commit")

    def commits(self) -> list[Commit]:
        """Return recent commits, oldest first: at least the latest snapshot, its predecessor and all later commits."""
        commits = []
        for marker_dir in reversed(
            filesystem.list_markers(self.spark, f"{self.path}/_commits")
        ):
            marker_fields = (
                name.split(".", 3)
                for name in filesystem.list_markers(
                    self.spark, f"{self.path}/_commits/{marker_dir}"
                )
            )
            commits[:0] = (
                Commit(int(number), kind, attempt, unquote(label))
                for number, kind, attempt, label in marker_fields
            )
            if any(commit.kind == "snapshot" for commit in commits[1:]):
                break
        return commits

    def superseded_paths(self) -> list[str]:
        """Return the obsolete directories that neither a new reader nor a restarted writer needs.

        The table never deletes data itself. A retention job may delete these once older readers have finished.
        """
        commits = self.commits()
        parts, appends = self._current()
        last_append = [commit for commit in commits if commit.kind == "append"][-1:]
        live_paths = {
            *(parts or {}).values(),
            *(commit.folder for commit in appends + last_append),
        }
        live_paths |= {
            _commit_marker_dir(number)
            for commit in commits
            for number in (commit.number, commit.number + 1)
        }
        live_paths |= {
            _manifest_path(commit.folder) for commit in commits[-len(appends) - 1 :]
        }
        live_paths.add(f"commit={commits[-1].number + 1 if commits else 0}")

        def find_obsolete_paths(prefix: str) -> list[str]:
            paths = (
                prefix + name
                for name in filesystem.list_markers(self.spark, f"{self.path}/{prefix}")
            )
            return [
                obsolete_path
                for path in paths
                if path not in live_paths and not path.endswith("_SUCCESS")
                for obsolete_path in (
                    find_obsolete_paths(f"{path}/")
                    if any(p.startswith(f"{path}/") for p in live_paths)
                    else [path]
                )
            ]

        obsolete_paths = [f"{self.path}/{path}" for path in find_obsolete_paths("")]
        return obsolete_paths if self.commits() == commits else self.superseded_paths()

    def _current(self) -> tuple[Parts | None, list[Commit]]:
        """Return the parts of the latest snapshot (``None`` if there is none) and the appends since."""
        commits = self.commits()
        snapshot = next(
            (commit for commit in reversed(commits) if commit.kind == "snapshot"), None
        )
        if not snapshot:
            return None, commits
        parts = json.loads(
            filesystem.read_small_file(
                self.spark, f"{self.path}/{_manifest_path(snapshot.folder)}"
            )
        )
        return parts, [commit for commit in commits if commit.number > snapshot.number]

    def _read(self, parts: Parts | None, appends: Sequence[Commit]) -> DataFrame:
        if parts is None and self.initial is None:
            return self._pending(appends)
        base_df = (
            self.initial
            if parts is None
            else self._scan(list(parts.values())).drop("commit")
        )
        return self._overlay(base_df, appends) if appends else base_df

    def _changing(self, parts: Parts, appends: Sequence[Commit]) -> Parts:
        """Return the parts that compaction must rewrite."""
        return {}

    def _pending(self, appends: Sequence[Commit]) -> DataFrame:
        return self._scan([commit.folder for commit in appends]).drop("commit")

    def _overlay(self, base_df: DataFrame, appends: Sequence[Commit]) -> DataFrame:
        return base_df.unionByName(self._pending(appends))

    def _write_parts(self, rows: DataFrame, commit_dir: str) -> Parts:
        if self.sorted_by:
            rows = rows.orderBy(*self.sorted_by)
        rows.write.parquet(f"{self.path}/{commit_dir}")
        return {commit_dir: commit_dir}

    def _append(self, rows: DataFrame, label: str | None) -> None:
        self._commit(
            "append",
            label,
            lambda commit_dir: rows.write.parquet(f"{self.path}/{commit_dir}"),
        )
        if self.compact_after and len(self._current()[1]) >= self.compact_after:
            self.compact()

    def _snapshot(
        self, rows: DataFrame, unchanged_parts: Parts, label: str | None = None
    ) -> None:
        def write_snapshot(commit_dir: str) -> None:
            parts = unchanged_parts | self._write_parts(
                rows.selectExpr(*self.columns), commit_dir
            )
            filesystem.create_small_file(
                self.spark,
                f"{self.path}/{_manifest_path(commit_dir)}",
                json.dumps(parts),
            )

        self._commit("snapshot", label, write_snapshot)

    def _commit(
        self, kind: str, label: str | None, write_fn: Callable[[str], None]
    ) -> None:
        prior_commits = self.commits()
        if any(commit.label == label for commit in prior_commits):
            return
        attempt_id = uuid.uuid4().hex
        commit = Commit(
            prior_commits[-1].number + 1 if prior_commits else 0,
            kind,
            attempt_id,
            label or attempt_id,
        )
        write_fn(commit.folder)
        if self.commits()[-1:] != prior_commits[-1:]:
            raise RuntimeError(f"Another job wrote to {self.path} at the same time.")
        marker = (
            f"{commit.number:010d}.{kind}.{attempt_id}.{quote(commit.label, safe='')}"
        )
        filesystem.create_small_file(
            self.spark, f"{self.path}/{_commit_marker_dir(commit.number)}/{marker}"
        )

    def _scan(self, directories: Sequence[str], schema: str | None = None) -> DataFrame:
        """Read the given directories, adding a ``commit`` column with each row's commit number."""
        read_schema = StructType.fromDDL(f"{schema or self.schema}, commit BIGINT")
        if not directories:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS ARRAY<{read_schema.simpleString()}>))"
            ).limit(0)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{directory}" for directory in directories)
        ).selectExpr(*read_schema.names)


@dataclass(kw_only=True)
class KeyedTable(Journal):
    """A merge-on-read table with one row per key and last-write-wins semantics.

    An upsert writes only the incoming rows, so its cost is independent of table size. Reads merge pending
    upserts into the latest snapshot, which costs one scan of its keys. Compaction rewrites the whole table.
    """

    keys: Sequence[str]
    insert_only: Sequence[str] = ()
    compact_after: int | None = MAX_PENDING_UPSERTS

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert ``rows``, which must have unique keys. ``insert_only`` columns keep their existing values."""
        if self.compact_after and len(self._current()[1]) + 1 >= self.compact_after:
            with scratch(self.spark):
                self.replace(self._combine(self.read(), rows), label)
        else:
            self.append(rows, label)

    def _changing(self, parts: Parts, appends: Sequence[Commit]) -> Parts:
        return parts

    def _pending(self, appends: Sequence[Commit]) -> DataFrame:
        if len(appends) <= 1:
            return super()._pending(appends)
        agg_exprs = (
            F.expr(
                f"{'min_by' if name in self.insert_only else 'max_by'}({name}, commit) AS {name}"
            )
            for name in self.columns
            if name not in self.keys
        )
        pending_df = self._scan([commit.folder for commit in appends])
        return pending_df.groupBy(*self.keys).agg(*agg_exprs).selectExpr(*self.columns)

    def _overlay(self, base_df: DataFrame, appends: Sequence[Commit]) -> DataFrame:
        return self._combine(base_df, self._pending(appends))

    def _combine(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge updates into the base rows. Matching uses only the keys, so full rows are not shuffled if few match."""

        def select_prefixed(df: DataFrame, *columns: str) -> DataFrame:
            return df.selectExpr(*(f"{name} AS _other_{name}" for name in columns))

        join_condition = F.expr(
            " AND ".join(f"{key} <=> _other_{key}" for key in self.keys)
        )
        matched_df = base_df.join(
            select_prefixed(updates_df, *self.keys), join_condition, "left_semi"
        )
        matched_keys_df = materialize(
            select_prefixed(matched_df, *self.keys, *self.insert_only)
        )
        if self.insert_only:
            insert_only_exprs = {
                name: F.coalesce(f"_other_{name}", name) for name in self.insert_only
            }
            updates_df = updates_df.join(
                matched_keys_df, join_condition, "left"
            ).withColumns(insert_only_exprs)
        return base_df.join(matched_keys_df, join_condition, "left_anti").unionByName(
            updates_df.selectExpr(*self.columns)
        )


def _commit_marker_dir(commit_number: int) -> str:
    return f"_commits/{commit_number // MARKERS_PER_FOLDER:07d}"


def _manifest_path(commit_dir: str) -> str:
    return f"{commit_dir}/_parts.json"
