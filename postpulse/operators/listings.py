"""Subreddit listing and search queries, evaluated against the ingested submissions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.expressions import is_non_empty, to_sql_literals
from postpulse.functions.text import title_and_body
from postpulse.operators.groups import top_n_per_group


def enabled_subreddits(watchlist: DataFrame) -> DataFrame:
    """Return the ``subreddit`` names from all configs whose source is enabled."""
    return watchlist.filter("is_enabled").select("subreddit")


def subreddits_from_names(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create a DataFrame with a single ``subreddit`` column from ``names``."""
    return spark.sql(
        f"SELECT explode(CAST(array({to_sql_literals(names)}) AS ARRAY<STRING>)) AS subreddit"
    )


def filter_by_subreddits(submissions: DataFrame, subreddits: DataFrame) -> DataFrame:
    """Filter submissions to the given subreddits. Names are entered manually, so matching is case-insensitive."""
    normalized_names = subreddits.selectExpr("lower(subreddit) AS wanted")
    return submissions.join(
        normalized_names, F.expr("lower(subreddit) = wanted"), "left_semi"
    )


def coverage(watchlist: DataFrame, submissions: DataFrame) -> DataFrame:
    """Report the collection status of every configured or polled subreddit, keyed by lowercase name."""
    normalized_name = F.lower("subreddit").alias("subreddit")
    config_stats = watchlist.groupBy(normalized_name).agg(
        F.expr("count(DISTINCT config_name) AS listed_in"),
        F.expr("count(DISTINCT config_name) FILTER (WHERE is_enabled) AS enabled_in"),
    )
    poll_stats = submissions.groupBy(normalized_name).agg(
        F.count("*").alias("sightings"), F.max("ingest_ts").alias("last_fetch")
    )
    status = """
        CASE WHEN listed_in = 0 THEN 'unlisted'
             WHEN enabled_in = 0 THEN 'disabled'
             WHEN sightings = 0 THEN 'silent'
             ELSE 'collected'
        END AS status
    """
    return (
        config_stats.join(poll_stats, "subreddit", "full")
        .filter("subreddit IS NOT NULL")
        .fillna(0)
        .selectExpr("*", status)
    )


def search_latest_posts(
    submissions: DataFrame, query: str = "", limit: int = 10
) -> DataFrame:
    """Return each subreddit's newest posts whose latest version contains every term of ``query``.

    An empty query matches all posts. The match is evaluated before the shuffle, so a boolean flag is
    shuffled instead of the post body.
    """
    matches = F.lit(True)
    text = F.lower(title_and_body())
    for term in query.lower().split():
        matches &= text.contains(term)
    version = F.struct(
        "title", "created_utc", "score", "num_comments", matches.alias("matches")
    )
    latest_versions = (
        submissions.filter(is_non_empty("id") & F.isnotnull("subreddit"))
        .select("subreddit", "id", "seq", version.alias("version"))
        .groupBy("subreddit", "id")
        .agg(F.max_by("version", "seq").alias("version"))
    )
    matching_posts = (
        latest_versions.select("subreddit", "id", "version.*")
        .filter("matches")
        .drop("matches")
    )
    newest_first = F.nanvl("created_utc", F.lit(None)).desc_nulls_last()
    return top_n_per_group(matching_posts, ["subreddit"], [newest_first, "id"], limit)
