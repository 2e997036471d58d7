"""K-means clustering of subreddits by their emotion distributions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.posts import filter_known_labels
from postpulse.runtime import materialize
from postpulse.schemas import CLASSES

SHARE_COLUMNS = tuple(f"p_{name}" for name in CLASSES)
_MAX_KMEANS_ATTEMPTS = 50


def build_mood_profiles(posts: DataFrame) -> DataFrame:
    """Return each subreddit's labelled post count and the share of those posts in each class."""
    share_aggs = (
        F.expr(f"count_if(emotion_label = '{name}') / count(*) AS p_{name}")
        for name in CLASSES
    )
    labelled_df = filter_known_labels(posts).filter("subreddit IS NOT NULL")
    return labelled_df.groupBy("subreddit").agg(
        F.count("*").alias("posts"), *share_aggs
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add ``cluster_no`` and the ``distance`` to its centroid, using k-means weighted by post count."""
    profiles = materialize(profiles)
    distances_sql = ", ".join(
        "sqrt("
        + " + ".join(
            f"pow({column} - {value!r}D, 2)"
            for column, value in zip(SHARE_COLUMNS, centroid)
        )
        + ")"
        for centroid in sorted(_fit_centroids(profiles, num_clusters))
    )
    return profiles.selectExpr(
        "*", f"CAST(array({distances_sql}) AS ARRAY<DOUBLE>) AS distances"
    ).selectExpr(
        *profiles.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS cluster_no",
        "array_min(distances) AS distance",
    )


def _fit_centroids(profiles: DataFrame, num_clusters: int) -> list[list[float]]:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    distinct_df = materialize(
        profiles.groupBy(F.array(*SHARE_COLUMNS).alias("shares")).agg(
            F.sum("posts").alias("posts")
        )
    )
    first_rows = distinct_df.take(num_clusters + 1)
    if len(first_rows) <= num_clusters:
        return [row.shares for row in first_rows]
    features_df = distinct_df.select(
        array_to_vector("shares").alias("features"), "posts"
    )
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        model = KMeans(
            k=num_clusters, weightCol="posts", seed=seed, tol=1e-12, maxIter=1_000
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"None of {_MAX_KMEANS_ATTEMPTS} starts gave {num_clusters} non-empty clusters."
    )
