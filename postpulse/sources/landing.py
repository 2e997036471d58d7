"""Read and write the collectors' JSON landing files: poll results and saved key caches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.sources.text_files import (
    file_bytes,
    build_file_stream_reader,
    relative_path,
)

# Preserve microsecond precision, and fail on malformed files instead of producing nulls.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
    "mode": "FAILFAST",
}


def append_json_lines(df: DataFrame, folder: str) -> None:
    """Append rows to a directory in JSON Lines format."""
    df.write.options(**_JSON_OPTIONS).mode("append").json(folder)


def read_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all poll results in a landing directory."""
    return (
        spark.read.schema(schemas.SUBMISSIONS)
        .options(**_JSON_OPTIONS)
        .json(folder, recursiveFileLookup=True)
    )


def read_submissions_stream(
    spark: SparkSession, folder: str, **options: str
) -> DataFrame:
    """Stream poll results from a directory, oldest file first, adding ``file_path`` and ``file_bytes``.

    ``options`` are passed to Spark's file source.
    """
    submissions_df = (
        build_file_stream_reader(spark, **_JSON_OPTIONS, **options)
        .schema(schemas.SUBMISSIONS)
        .json(folder)
    )
    return submissions_df.select("*", relative_path(spark, folder), file_bytes())


def read_key_caches(spark: SparkSession, folder: str) -> DataFrame:
    """Read key caches from JSON Lines files. A missing ``cache_id`` defaults to a hash of the file path."""
    caches_df = (
        spark.read.schema(schemas.KEY_CACHES).options(**_JSON_OPTIONS).json(folder)
    )
    return caches_df.withColumn(
        "cache_id", F.coalesce("cache_id", F.xxhash64("_metadata.file_path"))
    )
