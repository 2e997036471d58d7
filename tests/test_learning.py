"""Tests for the ML jobs: quality on held-out posts, invariants and degenerate training data."""

import math
import random
from collections import Counter
from statistics import fmean

import pytest

from postpulse import schemas
from postpulse.models import moods
from postpulse.sources.tables import load
from tests.support import rules
from tests.support.compare import collect_dicts
from tests.support.rows import table

SHARE_COLUMNS = [f"p_{name}" for name in rules.EMOTION_LABELS]


def read_report(spark, output_dir):
    return collect_dicts(spark.read.parquet(f"{output_dir}/report"))


def filter_trainable_posts(posts):
    return [
        post
        for post in posts
        if post["text"] and post["emotion_label"] in rules.EMOTION_LABELS
    ]


def get_majority_label(posts):
    return Counter(post["emotion_label"] for post in posts).most_common(1)[0][0]


def assert_clusters_converged(subreddits, num_clusters):
    clusters = rules.group_rows(subreddits, "cluster_no")
    assert sorted(clusters) == list(range(num_clusters))
    centroids = {
        cluster_no: [
            fmean([row[column] for row in rows], [row["posts"] for row in rows])
            for column in SHARE_COLUMNS
        ]
        for cluster_no, rows in clusters.items()
    }
    for row in subreddits:
        distances = {
            cluster_no: math.dist([row[column] for column in SHARE_COLUMNS], centroid)
            for cluster_no, centroid in centroids.items()
        }
        assert row["distance"] == pytest.approx(distances[row["cluster_no"]], abs=1e-9)
        assert row["distance"] <= min(distances.values()) + 1e-6


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_cluster_count_is_capped_by_distinct_profiles(spark, profiles):
    posts = [
        {"subreddit": f"{label} {suffix}", "emotion_label": label}
        for label in rules.EMOTION_LABELS[:profiles]
        for suffix in "ab"
    ]
    clustered_df = moods.cluster_profiles(
        moods.build_mood_profiles(table(spark, schemas.POSTS, posts))
    )
    assert_clusters_converged(collect_dicts(clustered_df), min(profiles, 4))
