"""Compaction pipeline: write a deduplicated copy of the archive, partitioned by post date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.archived import field, get_latest_line_per_id, with_parsed_json
from postpulse.runtime import materialize, run_concurrently, scratch
from postpulse.sources import filesystem
from postpulse.sources.archive import Archive

UNDATED_PARTITION = "undated"


def compact(lines: DataFrame, target: Archive, quarantine_path: str) -> None:
    """Write the latest line for each post, unchanged, to the new archive ``target``.

    Lines that are malformed or have no id are written to a new Parquet table at ``quarantine_path``.
    """
    if filesystem.exists(target.spark, target.root):
        raise FileExistsError(
            f"The compact archive needs a new folder, but {target.root} exists."
        )
    keyed_lines = with_parsed_json(lines).select(
        *lines.columns,
        F.nullif(field("id"), F.lit("")).alias("id"),
        F.coalesce(target.folder_at(field("event_ts")), F.lit(UNDATED_PARTITION)).alias(
            "folder"
        ),
    )
    with scratch(lines.sparkSession):
        parsed = materialize(keyed_lines)
        run_concurrently(
            lines.sparkSession,
            lambda: target.append_lines(
                get_latest_line_per_id(
                    parsed.filter("id IS NOT NULL"), "folder", "line_text"
                )
            ),
            lambda: parsed.filter("id IS NULL")
            .select(*lines.columns)
            .write.parquet(quarantine_path),
        )
