"""Tests that the approximate jobs stay within their documented error bounds."""

from collections import Counter

import pytest
import regex

from postpulse.operators import sketches
from postpulse.plans.estimates import jobs
from postpulse.sources.tables import load
from tests.support import rules
from tests.support.compare import collect_dicts, collect_sorted_tuples


def assert_frequent_terms(estimates_df, posts):
    estimates = {
        (label, term): count
        for label, term, count in collect_sorted_tuples(estimates_df)
    }
    labelled_posts = [
        post for post in posts if post["emotion_label"] in rules.EMOTION_LABELS
    ]
    label_counts = Counter(post["emotion_label"] for post in labelled_posts)
    exact_counts = Counter(
        (post["emotion_label"], term)
        for post in labelled_posts
        for term in set(regex.findall(r"\p{L}{3,}", (post["text"] or "").lower()))
    )
    assert {
        key for key, count in exact_counts.items() if count * 50 >= label_counts[key[0]]
    } <= set(estimates)
    for (label, term), estimate in estimates.items():
        assert exact_counts[label, term] >= 0.015 * label_counts[label]
        assert abs(estimate - exact_counts[label, term]) <= 0.005 * label_counts[label]


def test_unique_posts(spark, data_dir, tables):
    submissions_by_period = rules.group_rows(
        tables["submissions"], lambda row: str(row["ingest_ts"].date())
    )
    submissions_by_period["all"] = tables["submissions"]
    estimates = collect_dicts(jobs.approx_unique_posts(spark, data_dir))
    assert sorted(row["period"] for row in estimates) == sorted(submissions_by_period)
    for row in estimates:
        submissions = submissions_by_period[row["period"]]
        assert row["sightings"] == len(submissions)
        values_by_column = {
            "approx_ids": [post["id"] for post in submissions],
            "approx_texts": map(rules.cleaned, submissions),
        }
        for column, values in values_by_column.items():
            exact_count = len(set(filter(None, values)))
            assert row[column] == pytest.approx(
                exact_count, rel=0.05, abs=2 if exact_count else 0
            )


def test_engagement_quantiles(spark, data_dir, tables):
    posts = [
        post for post in tables["stored_posts"] if post["engagement_score"] is not None
    ]
    posts_by_subreddit = rules.group_rows(posts, "subreddit")
    estimates = collect_dicts(jobs.approx_engagement_quantiles(spark, data_dir))
    assert len(estimates) == len(posts_by_subreddit)
    for row in estimates:
        scores = sorted(
            post["engagement_score"] for post in posts_by_subreddit[row["subreddit"]]
        )
        assert row["posts"] == len(scores)
        for percentile in (50, 90, 99):
            ranks = [
                rank
                for rank, score in enumerate(scores, 1)
                if score == row[f"p{percentile}"]
            ]
            assert (
                min(abs(rank - percentile * len(scores) / 100) for rank in ranks)
                <= len(scores) / 1_000 + 1
            )


def test_quantiles_for_group_much_larger_than_sketch(spark):
    posts_df = spark.range(1, 1_000_001, numPartitions=8).selectExpr(
        "'hot' AS subreddit", "id AS engagement_score"
    )
    assert sketches.estimate_score_quantiles(posts_df).first()[2:] == pytest.approx(
        (500_000, 900_000, 990_000), abs=1_000
    )


def test_frequent_terms(spark, data_dir, tables):
    assert_frequent_terms(
        jobs.approx_frequent_terms(spark, data_dir), tables["stored_posts"]
    )


@pytest.mark.parametrize(
    "tracked", [4_096, 16], ids=["sketch overflows", "sketch too small to trust"]
)
def test_frequent_terms_for_vocabulary_larger_than_sketch(spark, tracked):
    digits_expr = "concat_ws(' ', 1000 + id, 100 + int(log2(id + 1)), 200 + id % 50)"
    text_expr = f"translate({digits_expr}, '0123456789', 'abcdefghij') AS text"
    posts_df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "'joy' AS emotion_label", text_expr
    )
    assert_frequent_terms(
        sketches.estimate_frequent_terms(posts_df, tracked=tracked),
        collect_dicts(posts_df),
    )


def test_seen_filter(spark, data_dir, tables):
    seen_ids = {
        key
        for kind, key in rules.get_cached_keys(tables["dedup_caches"])
        if kind == "id"
    }
    flagged_rows = collect_dicts(jobs.approx_seen_filter(spark, data_dir))
    id_counts = Counter(row["id"] for row in tables["submissions"] if row["id"])
    assert sorted((row["id"], row["sightings"]) for row in flagged_rows) == sorted(
        id_counts.items()
    )
    assert all(row["maybe_seen"] for row in flagged_rows if row["id"] in seen_ids)
    unseen_id_flags = [
        row["maybe_seen"] for row in flagged_rows if row["id"] not in seen_ids
    ]
    assert sum(unseen_id_flags) <= len(unseen_id_flags) / 100 + 3


def test_large_bloom_filter_stores_no_ids_and_has_few_false_positives(spark):
    ids_df = spark.range(400_000).selectExpr("string(id) AS id", "id < 200000 AS seen")
    bloom_df = sketches.build_bloom_filter(ids_df.filter("seen"))
    assert {sql_type for _, sql_type in bloom_df.dtypes} == {"bigint"}
    positive_counts = dict(
        sketches.with_maybe_seen(ids_df, bloom_df)
        .filter("maybe_seen")
        .groupBy("seen")
        .count()
        .collect()
    )
    assert positive_counts[True] == 200_000
    assert positive_counts[False] < 600


def test_empty_bloom_filter_matches_no_ids(spark, supplied):
    ids_df = load(spark, supplied, "submissions").select("id")
    flagged_df = sketches.with_maybe_seen(
        ids_df, sketches.build_bloom_filter(ids_df.filter("false"))
    )
    assert collect_sorted_tuples(flagged_df.select("maybe_seen").distinct()) == [
        (False,)
    ]
