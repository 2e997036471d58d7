"""Reconciliation of posts across the cache, archive and table, and of archive files against their listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import is_non_empty
from postpulse.operators.archived import (
    archive_sort_key,
    event_field_columns,
    with_parsed_json,
)
from postpulse.sources.archive import DATA_SUFFIXES


def reconcile_posts(
    seen_ids: DataFrame, lines: DataFrame, posts: DataFrame
) -> DataFrame:
    """Report which sources contain each post id and whether its latest archived line matches the posts table.

    ``seen_ids`` must have an ``id`` column. The three sources are combined in a single shuffle, with texts replaced by hashes.
    """
    text_hash = F.unhex(F.sha2("text", 256)).alias("digest")
    events = with_parsed_json(lines).select(
        archive_sort_key().alias("line"),
        *event_field_columns("id", "text", "emotion_label"),
    )
    archived = events.select(
        F.col("id").alias("post_id"),
        F.struct("line", text_hash, "emotion_label").alias("archived"),
    )
    stored = posts.select(
        "post_id", F.struct(text_hash, "emotion_label").alias("stored")
    )
    combined = (
        seen_ids.selectExpr("id AS post_id", "true AS cached")
        .unionByName(archived, allowMissingColumns=True)
        .unionByName(stored, allowMissingColumns=True)
        .groupBy("post_id")
        .agg(
            *(
                F.max(source).alias(source)
                for source in ("cached", "archived", "stored")
            )
        )
    )
    return combined.filter(is_non_empty("post_id")).selectExpr(
        "post_id",
        "cached IS NOT NULL AS in_cache",
        "archived IS NOT NULL AS in_archive",
        "stored IS NOT NULL AS in_table",
        """
        CASE WHEN archived IS NULL AND stored IS NULL THEN 'lost'
             WHEN stored IS NULL THEN 'not_loaded'
             WHEN archived IS NULL THEN 'not_archived'
             WHEN archived.digest IS DISTINCT FROM stored.digest THEN 'text_differs'
             WHEN archived.emotion_label IS NULL OR archived.emotion_label = stored.emotion_label THEN 'same'
             ELSE 'label_differs'
        END AS status
        """,
    )


def audit_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare the archive's file listing with the lines read, returning a status for each file in either."""
    line_stats = lines.groupBy("file_path").agg(
        F.count("*").alias("lines"), F.max("line_no").alias("last_line")
    )
    data_file_patterns = ", ".join(f"'%.{suffix}'" for suffix in DATA_SUFFIXES)
    return files.join(line_stats, "file_path", "full").selectExpr(
        "file_path",
        "size_bytes",
        "coalesce(lines, 0) AS lines_read",
        "coalesce(last_line - lines, 0) AS lines_missing",
        f"""
        CASE WHEN size_bytes IS NULL THEN 'unlisted'
             WHEN NOT file_path ILIKE ANY ({data_file_patterns}) THEN 'stray'
             WHEN lines IS NULL THEN if(size_bytes = 0, 'empty', 'unread')
             WHEN last_line > lines THEN 'incomplete'
             ELSE 'ok'
        END AS status
        """,
    )
