"""Tests for deduplication, covering every code path of the distributed implementation."""

import random
import re

import pytest

from postpulse.operators import duplicates
from postpulse.runtime import materialize
from postpulse.schemas import SEEN_KEYS
from tests.support import rules
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.rows import table


def make_events(pairs):
    return [
        {"seq": seq, "id": post_id, "text": text}
        for seq, (post_id, text) in enumerate(pairs, 1)
    ]


def create_keyed_df(spark, events):
    return duplicates.with_dedup_keys(
        table(spark, "seq BIGINT, id STRING, text STRING", events)
    )


def get_accepted_seqs(spark, pairs, **options):
    return sorted(
        row.seq
        for row in duplicates.find_accepted_keys(
            create_keyed_df(spark, make_events(pairs)), **options
        ).collect()
    )


def get_expected_accepted_seqs(pairs):
    return [
        event["seq"]
        for event in rules.judged(make_events(pairs))
        if not event["is_duplicate"]
    ]


def make_duplicate_chain(prefix, length):
    """Build pairs that alternately repeat the id and the text, so each row's status depends on the previous row."""
    return [
        (f"{prefix} id {i // 2}", f"{prefix} text {(i + 1) // 2}")
        for i in range(length)
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([("a", "x"), ("b", "x"), ("a", "y"), ("b", "y")], [1, 4]),
        (
            [
                ("a", "Hi"),
                ("b", " hi\n"),
                ("c", " "),
                ("d", "\t"),
                ("e", ""),
                ("f", ""),
            ],
            [1, 3, 5, 6],
        ),
        (
            [(None, "x"), ("", "y"), (None, "x"), (None, None), (None, None), ("", "")],
            [1, 2, 4, 5, 6],
        ),
        ([("a", "x"), (rules.sha256("x"), "y")], [1, 2]),
    ],
    ids=[
        "dropped rows record nothing",
        "blank is a key but empty is none",
        "missing keys",
        "kinds never match",
    ],
)
def test_deduplicates_by_id_and_content_hash(spark, pairs, expected):
    assert get_accepted_seqs(spark, pairs) == expected


def test_long_duplicate_chain_matches_reference(spark):
    pairs = make_duplicate_chain("long", 20_001)
    assert get_accepted_seqs(spark, pairs) == get_expected_accepted_seqs(pairs)


def test_chains_exceeding_task_row_limit_match_reference(spark):
    pairs = [
        *make_duplicate_chain("long", 90),
        *make_duplicate_chain("short", 25),
        (None, "long text 40"),
        ("short id 11", None),
    ]
    assert get_accepted_seqs(spark, pairs, task_rows=31) == get_expected_accepted_seqs(
        pairs
    )


def test_dense_key_overlap_resolves_over_multiple_passes(spark):
    rng = random.Random(7)
    key_values = [None, *map(str, range(40))]
    pairs = [(rng.choice(key_values), rng.choice(key_values)) for _ in range(600)]
    assert get_accepted_seqs(spark, pairs, task_rows=5) == get_expected_accepted_seqs(
        pairs
    )


def test_incremental_runs_with_seen_keys_match_single_run(spark):
    rng = random.Random(11)
    events = make_events(
        (f"p{rng.randrange(60)}", f"t{rng.randrange(60)}") for _ in range(150)
    )
    seen_df = table(spark, SEEN_KEYS, [])
    flagged_rows = []
    for batch in (events[:40], events[40:]):
        accepted_df = duplicates.find_accepted_keys(
            create_keyed_df(spark, batch), seen_df
        )
        flagged_rows += collect_dicts(
            duplicates.flag_duplicates(
                create_keyed_df(spark, batch), accepted_df, seen_df
            ).select("seq", "reason")
        )
        seen_df = seen_df.unionByName(duplicates.explode_keys(accepted_df))
    assert_same_rows(
        flagged_rows,
        [rules.select_columns(event, "seq reason") for event in rules.judged(events)],
    )


def test_batch_above_broadcast_threshold_gives_same_result(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(duplicates, "NAMED_ROWS", 0)
    seen_df = table(
        spark,
        SEEN_KEYS,
        [
            {"kind": "id", "seen_key": "a"},
            {"kind": "hash", "seen_key": rules.sha256("z")},
        ],
    )
    assert get_accepted_seqs(
        spark, [("a", "x"), ("b", "x"), ("c", "z"), ("c", "y")], seen=seen_df
    ) == [2, 4]
    keyed_df = create_keyed_df(spark, make_events([("a", "x"), ("b", "x"), ("c", "z")]))
    accepted_df = duplicates.filter_accepted(
        keyed_df, duplicates.find_accepted_keys(keyed_df)
    )
    assert sorted(row.id for row in accepted_df.collect()) == ["a", "c"]


@pytest.mark.parametrize(
    ("named_rows", "narrowing"),
    [(250, r"PushedFilters: .*In\(seen_key"), (0, "block_no")],
)
def test_seen_keys_are_prefiltered_before_flagging_duplicates(
    spark, monkeypatch, capsys, named_rows, narrowing
):
    monkeypatch.setattr(duplicates, "NAMED_ROWS", named_rows)
    seen_df = materialize(
        spark.range(1_000).selectExpr("'id' AS kind", "string(id) AS seen_key")
    )
    keyed_df = create_keyed_df(spark, make_events([("7", "x"), ("new", "x")]))
    flagged_df = duplicates.flag_duplicates(
        keyed_df, duplicates.find_accepted_keys(keyed_df, seen_df), seen_df
    )
    flagged_df.explain("formatted")
    assert re.search(narrowing, capsys.readouterr().out)
    assert sorted(flagged_df.select("seq", "reason").collect()) == [
        (1, "id"),
        (2, None),
    ]
