"""Read directories of text files, such as archives and logs, as DataFrames of lines or file metadata."""

from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from postpulse.operators.running import OrderedGroups, total
from postpulse.sources import filesystem

# Split on line feeds only, so that all other characters are preserved in the line.
_TEXT_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}
# By default, a file stream silently skips files more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "3650000d"


def read_text(
    spark: SparkSession, root: str, pattern: str, subdirs: list[str] | None = None
) -> DataFrame:
    """Read matching files under ``root`` as ``file_path``, ``split_start`` and ``line_text``.

    If ``subdirs`` is given, only those directories under the root are listed and read.
    """
    lines_df = spark.read.text(
        [root] if subdirs is None else subdirs, pathGlobFilter=pattern, **_TEXT_OPTIONS
    )
    return _select_with_file_metadata(lines_df, root)


def build_file_stream_reader(spark: SparkSession, **options: str) -> DataStreamReader:
    """Build a stream reader that discovers files recursively, regardless of their age."""
    return spark.readStream.options(
        maxFileAge=_UNLIMITED_FILE_AGE, recursiveFileLookup=True
    ).options(**options)


def read_text_stream(
    spark: SparkSession, root: str, pattern: str, **options: str
) -> DataFrame:
    """Stream the same rows as ``read_text``, adding ``file_bytes``. ``options`` are passed to Spark's file source.

    Each file is read only once, so it must be complete when it appears.
    """
    lines_df = build_file_stream_reader(spark, **options).text(
        root, pathGlobFilter=pattern, **_TEXT_OPTIONS
    )
    return _select_with_file_metadata(lines_df, root, file_bytes())


def read_checkpointed_files(
    spark: SparkSession, checkpoint: str, root: str
) -> DataFrame:
    """Return the ``file_path`` of every file consumed by a stream over ``root``, including empty files.

    Paths may be duplicated. The checkpoint's source log stores them as JSON lines after a version header.
    """
    source_log_df = spark.read.schema("path STRING").json(f"{checkpoint}/sources/0")
    return source_log_df.dropna().select(relative_path(spark, root, "path"))


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no``. The input must come directly from ``read_text`` or ``read_text_stream``.

    Large files are read in multiple splits. Lines are numbered within each split, then offset by the
    line counts of the preceding splits.
    """
    file_groups = OrderedGroups(["file_path"], ["read_order"])
    splits = file_groups.slice_at(
        lines_df.withColumn("read_order", F.monotonically_increasing_id()),
        F.col("split_start"),
    )
    return file_groups.running(splits, line_no=total(F.lit(1))).select(
        "file_path", "line_no", "line_text"
    )


def list_files(spark: SparkSession, root: str, with_empty: bool = True) -> DataFrame:
    """Return ``file_path``, ``size_bytes``, ``modified_at`` and ``uri`` for all files without opening them.

    The scan returns no rows for empty files, so ``with_empty`` adds them from the file listing, which is slower.
    """
    files_df = spark.read.load(
        [root] if filesystem.exists(spark, root) else [],
        "binaryFile",
        recursiveFileLookup=True,
    )
    metadata_df = files_df.selectExpr(
        "length AS size_bytes",
        "modificationTime AS modified_at",
        "_metadata.file_path AS uri",
    )
    if with_empty and len(all_uris := files_df.inputFiles()) > metadata_df.count():
        non_empty_paths = {
            _uri_path(uri) for (uri,) in metadata_df.select("uri").collect()
        }
        empty_files = [
            (filesystem.get_modified_millis(spark, uri), uri)
            for uri in all_uris
            if _uri_path(uri) not in non_empty_paths
        ]
        empty_files_df = spark.createDataFrame(empty_files, "millis BIGINT, uri STRING")
        metadata_df = metadata_df.union(
            empty_files_df.selectExpr("0L", "timestamp_millis(millis)", "uri")
        )
    return metadata_df.select(relative_path(spark, root, "uri"), "*")


def file_bytes() -> Column:
    """Return a column with the size in bytes of each row's source file."""
    return F.col("_metadata.file_size").alias("file_bytes")


def _select_with_file_metadata(
    lines_df: DataFrame, root: str, *extra_cols: Column
) -> DataFrame:
    return lines_df.select(
        relative_path(lines_df.sparkSession, root),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
        *extra_cols,
    )


def relative_path(
    spark: SparkSession, root: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Return the file path relative to ``root``, reducing partition directories like ``year=2025`` to their values."""
    root_prefix_regex = (
        rf"\A[^/]*(?://[^/]*)?+(?:/[^/]+){{{filesystem.depth(spark, root)}}}/"
    )
    path = _url_decode_path(F.regexp_replace(uri_col, root_prefix_regex, ""))
    normalized_path = _url_decode_path(
        F.regexp_replace(path, r"(?<![^/])[a-z]+=(?:__HIVE_DEFAULT_PARTITION__/)?", "")
    )
    return (
        F.when(path.rlike(r"\A[a-z]+="), normalized_path)
        .otherwise(path)
        .alias("file_path")
    )


def _url_decode_path(path: Column) -> Column:
    return F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _uri_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)
