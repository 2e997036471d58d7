"""Tests for persistence and write-failure handling in the tables, archive, topic and database."""

import datetime
import json
import shutil
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from postpulse import runtime, schemas
from postpulse.operators import dashboard
from postpulse.sources import text_files
from postpulse.sources.journal import Journal, KeyedTable
from postpulse.sources.stores import posts_table
from postpulse.sources.topic import Topic
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import seconds_after_noon, table

ENTRY_SCHEMA = "key STRING, value INT, born INT"


def create_entries_df(spark, *rows):
    return table(
        spark, ENTRY_SCHEMA, [dict(zip(("key", "value", "born"), row)) for row in rows]
    )


def write_files(root: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content, encoding="utf-8")
    return str(root)


def test_append_is_idempotent_per_label(spark, tmp_path):
    journal = Journal(spark, f"{tmp_path}/a, b", ENTRY_SCHEMA)
    assert collect_sorted_tuples(journal.read()) == []
    for value in (1, 2):
        journal.append(create_entries_df(spark, ("a", value, 0)), "batch 1/2, v1.0")
    assert collect_sorted_tuples(journal.read()) == [("a", 1, 0)]


def test_reads_are_isolated_from_failed_and_later_writes(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), ENTRY_SCHEMA)
    journal.replace(create_entries_df(spark, ("a", 1, 0)))
    snapshot_df = journal.read()
    failing_df = spark.range(8).selectExpr(
        "'b' AS key", "int(if(id = 7, raise_error('lost'), id)) AS value", "0 AS born"
    )
    with pytest.raises(SparkRuntimeException):
        journal.replace(failing_df, "second")
    assert collect_sorted_tuples(journal.read()) == [("a", 1, 0)]
    journal.replace(create_entries_df(spark, ("b", 2, 0)), "second")
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(journal.read()),
    ) == ([("a", 1, 0)], [("b", 2, 0)])


def test_upserts_preserve_insert_only_columns_across_compaction(spark, tmp_path):
    options = {"keys": ["key"], "insert_only": ["born"], "compact_after": 3}
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        ENTRY_SCHEMA,
        create_entries_df(spark, ("a", 0, 0), ("b", 0, 0)),
        **options,
    )
    keyed_table.upsert(create_entries_df(spark, ("a", 1, 1), (None, 1, 1)))
    keyed_table.upsert(create_entries_df(spark, ("a", None, 2), (None, 2, 2)))
    assert collect_sorted_tuples(keyed_table.read()) == [
        (None, 2, 1),
        ("a", None, 0),
        ("b", 0, 0),
    ]
    keyed_table.upsert(create_entries_df(spark, (None, 3, 3), ("c", 3, 3)))
    keyed_table.upsert(create_entries_df(spark, ("c", 4, 4)))
    reopened_table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, **options)
    assert collect_sorted_tuples(reopened_table.read()) == [
        (None, 3, 1),
        ("a", None, 0),
        ("b", 0, 0),
        ("c", 4, 3),
    ]
    assert [commit.kind for commit in reopened_table.commits()] == [
        "append",
        "append",
        "snapshot",
        "append",
    ]
    assert [Path(path).name for path in reopened_table.superseded_paths()] == [
        "commit=0",
        "commit=1",
    ]


def test_insert_heavy_upsert_avoids_shuffling_full_rows(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})

    def create_range_df(start, end, born):
        return spark.range(start, end).selectExpr(
            "sha1(string(id)) AS key", "int(id) AS value", f"{born} AS born"
        )

    keyed_table = KeyedTable(
        spark, str(tmp_path), ENTRY_SCHEMA, keys=["key"], insert_only=["born"]
    )
    keyed_table.replace(create_range_df(0, 20_000, born=0))
    keyed_table.upsert(create_range_df(19_990, 40_000, born=1))
    merged_df = keyed_table.read()
    merged_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_sorted_tuples(merged_df.groupBy("born").count()) == [
        (0, 20_000),
        (1, 20_000),
    ]


def test_table_remains_usable_after_removing_superseded_paths(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("postpulse.sources.journal.MARKERS_PER_FOLDER", 2)
    journal = Journal(spark, f"{tmp_path}/whole", ENTRY_SCHEMA, compact_after=3)
    for value in range(3):
        journal.append(create_entries_df(spark, ("a", value, 0)), f"batch {value}")
    superseded_paths = set(journal.superseded_paths())

    def ignore_superseded(directory, names):
        return [name for name in names if f"{directory}/{name}" in superseded_paths]

    vacuumed_journal = Journal(
        spark,
        shutil.copytree(journal.path, f"{tmp_path}/trimmed", ignore=ignore_superseded),
        ENTRY_SCHEMA,
    )
    for value in (2, 3):
        vacuumed_journal.append(
            create_entries_df(spark, ("a", value, 0)), f"batch {value}"
        )
    assert collect_sorted_tuples(vacuumed_journal.read()) == [
        ("a", value, 0) for value in range(4)
    ]
    assert [commit.number for commit in vacuumed_journal.commits()] == [2, 3, 4]


def test_compaction_sorts_recent_appends_without_rewriting_older_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("postpulse.sources.journal.MARKERS_PER_FOLDER", 3)
    journal = Journal(
        spark, str(tmp_path), ENTRY_SCHEMA, compact_after=2, sorted_by=["key"]
    )
    file_sets = []
    for key in "dcba":
        journal.append(create_entries_df(spark, (key, 0, 0)))
        file_sets.append(set(journal.read().inputFiles()))
    assert file_sets[1] < file_sets[3]
    assert [
        row.key for row in spark.read.parquet(*file_sets[3] - file_sets[1]).collect()
    ] == ["a", "b"]
    assert [commit.number for commit in journal.commits()] == [
        3,
        4,
        5,
    ] and journal.read().count() == 4


@pytest.fixture
def week_of_posts(spark, tmp_path):
    rows = [
        {"post_id": f"{day}{suffix}", "created_at": seconds_after_noon(day * 86_400)}
        for day in range(7)
        for suffix in "ab"
    ]
    posts = posts_table(
        spark, str(tmp_path), table(spark, schemas.POSTS, rows, emotion_label="joy")
    )
    posts.compact()
    return posts


def get_partition_days(files):
    return {
        Path(file).parent.name.removeprefix("day=2025-01-")
        for file in files
        if "day=" in file
    }


def test_upsert_and_delete_rewrite_only_affected_partitions(spark, week_of_posts):
    original_files = set(week_of_posts.read().inputFiles())
    changes_df = table(
        spark,
        schemas.POSTS,
        [{"post_id": "1a"}, {"post_id": "new"}],
        created_at=seconds_after_noon(8 * 86_400),
    )
    week_of_posts.upsert(changes_df)
    week_of_posts.upsert(
        changes_df.withColumns(
            {
                "text": F.lit("again"),
                "created_at": F.lit(seconds_after_noon(9 * 86_400)),
            }
        )
    )
    rows_before_compaction = collect_sorted_tuples(week_of_posts.read())
    week_of_posts.compact()
    assert (
        collect_sorted_tuples(week_of_posts.read()) == rows_before_compaction
        and len(rows_before_compaction) == 15
    )
    updated_df = (
        week_of_posts.read().filter("text = 'again'").select("post_id", "created_at")
    )
    assert collect_sorted_tuples(updated_df) == [
        ("1a", seconds_after_noon(86_400)),
        ("new", seconds_after_noon(8 * 86_400)),
    ]
    assert get_partition_days(
        original_files ^ set(week_of_posts.read().inputFiles())
    ) == {"02", "09"}

    week_of_posts.delete(
        table(
            spark,
            schemas.POSTS,
            [{"post_id": post_id} for post_id in ("4a", "4b", "5a", "absent")],
        )
    )
    assert get_partition_days(
        original_files - set(week_of_posts.read().inputFiles())
    ) == {"02", "05", "06"}
    assert get_partition_days(
        f"{path}/file" for path in week_of_posts.superseded_paths()
    ) == {"02", "05", "06"}
    assert week_of_posts.read().count() == 12


@pytest.mark.parametrize(
    ("order", "days"), [("desc", {"06", "07"}), ("asc", {"01", "02"})]
)
def test_dashboard_refresh_prunes_partitions(spark, week_of_posts, order, days):
    changes = [
        {"post_id": post_id, "emotion_label": "fear"}
        for post_id in ("0a", "3a", "6a", "new")
    ]
    week_of_posts.upsert(
        table(spark, schemas.POSTS, changes, created_at=seconds_after_noon(8 * 86_400))
    )
    pruned_df = week_of_posts.outermost(3, [order])
    assert get_partition_days(pruned_df.inputFiles()) == days
    assert collect_sorted_tuples(
        dashboard.panels(pruned_df, 3, order)
    ) == collect_sorted_tuples(dashboard.panels(week_of_posts.read(), 3, order))


def test_empty_files_are_listed(spark, tmp_path):
    root = write_files(
        tmp_path / "my archive", {"a b/é%.jsonl": "", "a b/ü.jsonl": "{}\n"}
    )
    files_df = text_files.list_files(spark, root).selectExpr(
        "file_path", "size_bytes", "year(modified_at) > 2000"
    )
    assert collect_sorted_tuples(files_df) == [
        ("a b/é%.jsonl", 0, True),
        ("a b/ü.jsonl", 3, True),
    ]


def test_lines_are_numbered_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    root = write_files(
        tmp_path,
        {
            "a/long.log": "".join(f"{n}\n" for n in range(1, 1_001)),
            "short.log": "1\n\n3",
        },
    )
    lines_df = text_files.read_text(spark, root, "*.log")
    assert lines_df.select("split_start").distinct().count() > 5
    short_log_rows = [
        ("short.log", 1, "1"),
        ("short.log", 2, ""),
        ("short.log", 3, "3"),
    ]
    assert (
        collect_sorted_tuples(text_files.with_line_numbers(lines_df))
        == [("a/long.log", n, str(n)) for n in range(1, 1_001)] + short_log_rows
    )


def test_topic_with_brokers_writes_binary_records_to_kafka(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.append((writer._df, options)),
    )
    Topic(spark, "posts", "broker.example:9092").publish(
        create_entries_df(spark, ("é", 1, 0)), F.col("key"), F.lit("{}")
    )
    ((records_df, options),) = calls
    assert collect_sorted_tuples(records_df) == [("é".encode(), b"{}")]
    assert options == {
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.acks": "1",
        "topic": "posts",
    }


def test_topic_requires_brokers_or_folder(spark):
    with pytest.raises(ValueError, match="brokers"):
        Topic(spark, "posts")


def test_materialize_uses_shared_dir_and_scratch_files_are_cleaned_up(spark):
    shared_dir = runtime.get_shared_dir(spark)
    assert runtime.new_scratch_path(spark, "test").startswith(shared_dir)
    retained_df = runtime.materialize(spark.range(2))
    with runtime.scratch(spark):
        (scratch_df,) = runtime.run_concurrently(
            spark, lambda: runtime.materialize(spark.range(3))
        )
        assert scratch_df.count() == 3
        scratch_file = Path(scratch_df.inputFiles()[0].removeprefix("file:"))
        assert scratch_file.is_relative_to(shared_dir.removeprefix("file:"))
    assert not scratch_file.exists()
    assert retained_df.count() == 2


def test_shared_dir_has_no_local_fallback_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(spark)
