"""Tests for restarting streaming queries that crash after writing a micro-batch but before Spark commits it."""

import threading
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from postpulse import schemas
from postpulse.pipelines.backfill import FAILED_LINES_SCHEMA, Backfill
from postpulse.runtime import materialize
from postpulse.sources import filesystem
from postpulse.sources.journal import Journal
from postpulse.sources.stores import posts_table, open_seen_keys_table
from postpulse.sources.topic import Topic
from postpulse.streaming import batches, ingestion, live_views
from postpulse.streaming.replay import replay_as_stream
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.rows import NOON, seconds_after_noon, lines, table


@pytest.fixture
def run_with_crashes(spark, tmp_path, monkeypatch):
    """Return a runner that processes each micro-batch, crashes before the commit, then restarts and reprocesses it."""
    processed_labels = set()

    def for_each_batch_with_crash(stream, handle, *options):
        def handle_then_crash(batch_df, label):
            handle(batch_df, label)
            if label not in processed_labels:
                processed_labels.add(label)
                raise ConnectionError("the machine went away")

        return batches.for_each_batch(stream, handle_then_crash, *options)

    for module in (ingestion, live_views):
        monkeypatch.setattr(module, "for_each_batch", for_each_batch_with_crash)

    def run(start_query, *input_batches):
        for batch_df in input_batches:
            batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")
            stream = spark.readStream.schema(batch_df.schema).parquet(
                f"{tmp_path}/inbox"
            )
            with pytest.raises(StreamingQueryException, match="went away"):
                start_query(stream, f"{tmp_path}/checkpoint").awaitTermination()
            start_query(stream, f"{tmp_path}/checkpoint").awaitTermination()

    return run


def test_replay_delivers_each_row_once_in_ascending_batches(spark, tmp_path):
    received_batches = []
    start_query = partial(
        batches.for_each_batch,
        handle=lambda batch_df, _: received_batches.append(
            collect_sorted_tuples(batch_df)
        ),
    )
    replay_as_stream(
        spark.range(3_000),
        "id",
        str(tmp_path),
        lambda stream, checkpoint: start_query(stream, checkpoint=checkpoint),
    )
    assert [row for batch in received_batches for row in batch] == [
        (i,) for i in range(3_000)
    ]
    assert len(received_batches) == 3 and min(map(len, received_batches)) > 700


def test_query_with_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    journal = Journal(spark, f"{tmp_path}/journal", "id BIGINT")
    spark.range(2).write.parquet(f"{tmp_path}/inbox")
    stream = spark.readStream.schema(journal.schema).parquet(f"{tmp_path}/inbox")
    for checkpoint in ("first", "first", "second"):
        batches.for_each_batch(
            stream, journal.append, f"{tmp_path}/{checkpoint}"
        ).awaitTermination()
    assert journal.read().count() == 4
    assert all(
        spark.conf.get(key, None) is None for key in batches.STATE_STORE_SETTINGS
    )


def test_scratch_files_are_cleaned_up_after_batch(spark, tmp_path):
    scratch_files = []
    start_query = partial(
        batches.for_each_batch,
        handle=lambda batch_df, _: scratch_files.extend(
            materialize(batch_df).inputFiles()
        ),
    )
    replay_as_stream(
        spark.range(30),
        "id",
        str(tmp_path),
        lambda stream, checkpoint: start_query(stream, checkpoint=checkpoint),
    )
    assert scratch_files and not any(
        filesystem.exists(spark, file) for file in scratch_files
    )


def test_deduplication_is_idempotent_across_restarts(spark, tmp_path, run_with_crashes):
    unique_journal = Journal(
        spark, f"{tmp_path}/unique", ingestion.UNIQUE_EVENTS_SCHEMA
    )
    start_query = partial(
        ingestion.deduplicate,
        unique=unique_journal,
        seen_keys=open_seen_keys_table(spark, f"{tmp_path}/seen"),
    )
    events_df = table(
        spark,
        schemas.EVENTS,
        [{"id": post_id, "text": text} for post_id, text in ("ax", "bx", "ay", "by")],
    )
    run_with_crashes(
        start_query, events_df.filter("seq <= 2"), events_df.filter("seq > 2")
    )
    assert collect_sorted_tuples(unique_journal.read().select("seq", "text")) == [
        (1, "x"),
        (4, "y"),
    ]


def test_relay_delivers_records_exactly_once(spark, tmp_path, run_with_crashes):
    topic = Topic(spark, "posts", folder=str(tmp_path))
    skipped_journal = Journal(
        spark, f"{tmp_path}/skipped", ingestion.SKIPPED_LINES_SCHEMA
    )
    # Synthetic lines, two of them deliberately invalid.
    input_batches = lines(spark, ' {"id":"a"}\xa0', "cut {"), lines(
        spark, '{"id":"a"}', "{}", '{"id": null}'
    )
    run_with_crashes(
        partial(ingestion.relay, topic=topic, skipped=skipped_journal), *input_batches
    )
    assert collect_sorted_tuples(topic.read()) == [
        ("", "{}"),
        ("a", '{"id":"a"}'),
        ("a", '{"id":"a"}'),
    ]
    assert collect_sorted_tuples(skipped_journal.read().select("line_text")) == [
        ("cut {",),
        ('{"id": null}',),
    ]


def test_later_invalid_line_does_not_revert_backfilled_row(
    spark, tmp_path, scorer, run_with_crashes
):
    failed_journal = Journal(spark, f"{tmp_path}/failed", FAILED_LINES_SCHEMA)
    loader = Backfill(posts_table(spark, f"{tmp_path}/posts"), failed_journal, scorer)
    input_batches = lines(spark, '{"id": "a", "text": "happy"}'), lines(
        spark, '{"id": "a", "text": "sad"}', '{"id": "a"}'
    )
    run_with_crashes(partial(ingestion.backfill, loader=loader), *input_batches)
    assert collect_sorted_tuples(
        loader.table.read().select("post_id", "emotion_label")
    ) == [("a", "sadness")]
    assert failed_journal.read().count() == 1


def test_late_observation_updates_first_seen_without_double_counting(
    spark, tmp_path, run_with_crashes
):
    view = live_views.live_score_growth(spark, f"{tmp_path}/growth")
    observations = [
        {"score": 9, "ingest_ts": seconds_after_noon(3_600)},
        {"score": 7, "ingest_ts": seconds_after_noon(7_200)},
        {"score": 1},
    ]
    submissions_df = table(spark, schemas.SUBMISSIONS, observations, id="a")
    run_with_crashes(
        view.start, submissions_df.filter("seq <= 2"), submissions_df.filter("seq > 2")
    )
    assert collect_sorted_tuples(view.table.read()) == [
        ("a", 3, NOON, seconds_after_noon(7_200), 1, 7, 9, 3.0)
    ]


def test_live_metrics_handle_late_and_duplicate_outcomes(
    spark, tmp_path, run_with_crashes
):
    poll_times = [(1, 0), (1, 30), (2, 70), (3, 500), (1, 45), (4, 520)]
    outcomes = [
        {
            "seq": seq,
            "run_id": 1,
            "poll_no": poll_no,
            "ingest_ts": seconds_after_noon(seconds),
            "deduplicated": seq > 3,
            "errored": None,
        }
        for seq, (poll_no, seconds) in enumerate(poll_times)
    ]
    view = live_views.LiveMetrics(spark, f"{tmp_path}/metrics")
    input_batches = (outcomes[:4], outcomes[3:], outcomes[:1])
    run_with_crashes(
        view.start, *(table(spark, schemas.OUTCOMES, rows) for rows in input_batches)
    )
    assert_same_rows(
        collect_dicts(view.table.read()),
        brute_force.stream_metrics({"run_outcomes": outcomes}),
    )


def test_scheduled_dashboard_continues_after_failed_refresh(
    spark, tmp_path, monkeypatch, caplog
):
    posts = posts_table(
        spark, f"{tmp_path}/posts", table(spark, schemas.POSTS, [{"post_id": "old"}])
    )
    view = live_views.ScheduledDashboard(f"{tmp_path}/panels", posts)
    stop_event = threading.Event()
    totals = []
    original_outermost = posts.outermost

    def fail_on_second_call(*args):
        totals.append(
            collect_sorted_tuples(
                view.panels.read().filter("panel = 'total'").select("amount")
            )
        )
        if len(totals) == 2:
            posts.upsert(table(spark, schemas.POSTS, [{"post_id": "new"}]))
            raise ConnectionError("the store went away")
        if len(totals) == 4:
            stop_event.set()
        return original_outermost(*args)

    monkeypatch.setattr(posts, "outermost", fail_on_second_call)
    view.run(0.01, stop_event)
    assert (
        totals == [[], [(1,)] * 2, [(1,)] * 2, [(2,)] * 2]
        and "went away" in caplog.text
    )
