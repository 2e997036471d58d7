"""Tests for the write pipelines: rejected records, counters, crash recovery and idempotency."""

import json

import pytest
from postpulse.functions.text import CleaningOptions
from postpulse.operators.listings import subreddits_from_names
from postpulse.pipelines.backfill import FAILED_LINES_SCHEMA, Backfill
from postpulse.pipelines.compaction import compact
from postpulse.pipelines.sinks import open_sink
from postpulse.sources.journal import Journal
from postpulse.sources.stores import posts_table
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import lines, table

# Synthetic submissions: a post, its edit, a content duplicate, a null title, a null id and a duplicate of that row's content.
POLLED_SUBMISSIONS = [
    (1, "a", "Happy"),
    (2, "a", "Edited"),
    (3, "b", "happy"),
    (4, "c", None),
    (5, None, "Sad"),
    (6, "d", "sad"),
]


def test_unknown_sink_raises(spark):
    with pytest.raises(ValueError, match="Unknown sink"):
        open_sink(spark, "printer")


def test_backfill_records_reject_reason_for_each_failed_line(spark, tmp_path, scorer):
    # Synthetic lines, deliberately invalid.
    expected_reasons = {
        " ": "blank_line",
        '{"id": "a"': "bad_line",
        '{"id": 7, "text": ""}': "no_id",
        '{"id": "a"}': "no_text",
        '{"id": "a", "text": "", "meta": null}': "bad_meta",
        '{"id": "a", "text": "", "engagement": []}': "bad_engagement",
        '{"id": "a", "text": "", "emotion_prediction": {"label": "joy"}}': "no_score",
    }
    failed_journal = Journal(spark, f"{tmp_path}/failed", FAILED_LINES_SCHEMA)
    counts = Backfill(
        posts_table(spark, f"{tmp_path}/posts"), failed_journal, scorer
    ).load(lines(spark, *expected_reasons))
    assert counts.asDict() == {"succeeded": 0, "failed": len(expected_reasons)}
    assert (
        dict(
            collect_sorted_tuples(
                failed_journal.read().select("line_text", "reject_reason")
            )
        )
        == expected_reasons
    )


@pytest.mark.parametrize(
    "old", ["", '"emotion\\u005fprediction" : {"error": "a, \\"b\\"}"}, ']
)
def test_backfill_preserves_raw_json_except_prediction(spark, tmp_path, scorer, old):
    json_fields = (
        '"id": "a", "text": "happy \\\\", "engagement": {"num_comments":5.0}, "huge": 1e400,'
        f' "long": {"123456789" * 5}, "deep": [{{"emotion_prediction": 1}}, ",}}"]'
    )
    posts = posts_table(spark, f"{tmp_path}/posts")
    failed_journal = Journal(spark, f"{tmp_path}/failed", FAILED_LINES_SCHEMA)
    Backfill(posts, failed_journal, scorer).load(
        lines(spark, f" {{{old}{json_fields}}} ")
    )
    (stored_post,) = posts.read().collect()
    assert (
        json_fields in stored_post.raw_data
        and "error" not in stored_post.raw_data
        and stored_post.num_comments is None
    )
    assert json.loads(stored_post.raw_data)["emotion_prediction"]["label"] == "joy"
