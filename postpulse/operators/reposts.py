"""Analysis of reposts and crossposts across subreddits, which deduplication would otherwise hide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import is_non_empty
from postpulse.operators.components import MAX_EDGES_PER_TASK, connected_components
from postpulse.operators.events import with_clean_text
from postpulse.operators.groups import find_hot_keys, salted_lookup_join
from postpulse.runtime import materialize


def find_crossposts(submissions: DataFrame) -> DataFrame:
    """Find cleaned texts posted under at least two ids, with their first post and occurrence counts.

    The first post is joined back on ``seq`` afterwards, so the min and max aggregates need no string columns.
    """
    crosspost_stats = (
        _with_content_hash(submissions.filter(is_non_empty("id")))
        .filter(is_non_empty("text"))
        .groupBy("content_hash")
        .agg(
            F.count_distinct("id").alias("posts"),
            F.count_distinct("subreddit").alias("subreddits"),
            F.count("*").alias("sightings"),
            F.min("seq").alias("seq"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
        .filter("posts >= 2")
    )
    return crosspost_stats.join(
        submissions.select("seq", "id", "subreddit"), "seq"
    ).selectExpr(
        "lower(hex(content_hash)) AS content_hash",
        "posts",
        "subreddits",
        "sightings",
        "id AS first_id",
        "subreddit AS first_subreddit",
        "first_seen",
        "last_seen",
    )


def compute_crosspost_flows(submissions: DataFrame) -> DataFrame:
    """Count the texts crossposted from their original subreddit to each other subreddit, with the mean delay."""
    first_occurrences = materialize(
        _with_content_hash(submissions.filter("subreddit IS NOT NULL"))
        .filter(is_non_empty("text"))
        .groupBy("content_hash", "subreddit")
        .agg(F.min(F.struct("ingest_ts", "seq")).alias("arrival"))
    )
    sources = first_occurrences.groupBy("content_hash").agg(
        F.min(F.struct("arrival", "subreddit")).alias("source")
    )
    delay_sec = F.unix_seconds("arrival.ingest_ts") - F.unix_seconds(
        "source.arrival.ingest_ts"
    )
    return (
        salted_lookup_join(
            first_occurrences,
            sources,
            ["content_hash"],
            hot=find_hot_keys(first_occurrences, "content_hash"),
        )
        .filter("subreddit != source.subreddit")
        .groupBy(
            F.col("source.subreddit").alias("source_subreddit"),
            F.col("subreddit").alias("target_subreddit"),
        )
        .agg(F.count("*").alias("contents"), F.avg(delay_sec).alias("mean_delay_sec"))
    )


def assign_repost_families(
    submissions: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Assign each post to a family: the connected component of posts linked by copies and edits.

    Graph nodes are content hashes, and edges only connect versions of the same edited post. A text
    copied under many ids is therefore a single node rather than a clique.
    """
    versions = materialize(
        _with_content_hash(submissions.filter(is_non_empty("id")))
        .select("id", "content_hash")
        .distinct()
    )
    hot_keys = find_hot_keys(versions, "id", "content_hash")
    post_nodes = materialize(
        versions.groupBy("id").agg(F.min("content_hash").alias("node"))
    )
    edges = (
        salted_lookup_join(versions, post_nodes, ["id"], hot=hot_keys)
        .selectExpr("content_hash AS source", "node AS target")
        .dropna()
    )
    members = materialize(
        salted_lookup_join(
            post_nodes,
            connected_components(edges, max_edges_per_task),
            ["node"],
            "left",
            hot_keys,
        ).selectExpr(
            "id", "coalesce(component, node, binary(concat('post ', id))) AS family"
        )
    )
    family_stats = members.groupBy("family").agg(
        F.min("id").alias("family_id"), F.count("*").alias("family_size")
    )
    return salted_lookup_join(
        members, family_stats, ["family"], hot=find_hot_keys(members, "family")
    ).drop("family")


def _with_content_hash(submissions: DataFrame) -> DataFrame:
    content_hash = F.when(is_non_empty("text"), F.unhex(F.sha2("text", 256)))
    return with_clean_text(submissions).withColumn("content_hash", content_hash)
