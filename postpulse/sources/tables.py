"""Readers for the input tables, each stored as a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas
from postpulse.operators.duplicates import distinct_cached_keys
from postpulse.sources import filesystem

# Single files in this size range benefit from repartitioning. For smaller files the shuffle costs
# more than it saves, and larger files have enough row groups to be read in parallel.
_REPARTITION_BYTES_RANGE = range(1 << 19, 1 << 27)
# Columns that identify a row, used as repartition keys.
_ROW_KEYS = ("seq", "post_id", "cache_id", "file_path", "line_no")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(_table_path(data_dir, name))


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning a single small file across all cores."""
    df = load(spark, data_dir, name)
    if (
        filesystem.get_file_size(spark, _table_path(data_dir, name)) or 0
    ) in _REPARTITION_BYTES_RANGE:
        partition_keys = [key for key in _ROW_KEYS if key in df.columns]
        return df.repartition(spark.sparkContext.defaultParallelism, *partition_keys)
    return df


def load_saved_keys(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Return the distinct keys in the ``dedup_caches`` table, or ``None`` if it does not exist."""
    if not filesystem.exists(spark, _table_path(data_dir, "dedup_caches")):
        return None
    return distinct_cached_keys(load(spark, data_dir, "dedup_caches"))


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
