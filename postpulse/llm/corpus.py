"""Row key, column and join helpers shared by the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.groups import find_hot_keys, salted_lookup_join

# Maximum row count for broadcasting a table with a few fixed-width columns.
BROADCAST_ROWS = 1_000_000
_MAX_DOC_ID = 2**63 - 1
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_sort_key() -> Column:
    """Return ``doc_id`` as a sort key with nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))


def row_key() -> Column:
    """Build a join key from the id and text hash, so results join to the right row even when ids are duplicated."""
    return F.struct(
        document_sort_key().alias("id"), F.xxhash64(text_or_empty()).alias("digest")
    ).alias("row_key")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. ``lower`` is much faster, but is equivalent only for pure ASCII text."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_results(
    df: DataFrame, results_df: DataFrame, join_key: Column | None = None
) -> DataFrame:
    """Left join ``results_df``, which must have at most one row per ``row_key``. Unmatched rows get nulls."""
    left_key = temp_column_name()
    right_key = temp_column_name()
    values_col = temp_column_name()
    fields = [name for name in results_df.columns if name != "row_key"]
    results_df = results_df.select(
        F.col("row_key").alias(right_key), F.struct(*fields).alias(values_col)
    )
    keyed_df = df.withColumn(left_key, row_key() if join_key is None else join_key)
    joined_df = keyed_df.join(results_df, F.col(left_key) == F.col(right_key), "left")
    return expand_struct(joined_df, F.col(values_col)).drop(
        left_key, right_key, values_col
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join to a narrow, materialized ``lookup_df``, broadcasting it if small and salting hot keys otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, how)
    return salted_lookup_join(
        df, lookup_df, [join_key], how, find_hot_keys(df, join_key)
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of row keys or ids if it is small, to avoid shuffling the text."""
    return F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a narrow, materialized table is small enough to broadcast."""
    return df.count() <= BROADCAST_ROWS


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def require(condition: bool, message: str) -> None:
    """Raise ``ValueError`` if ``condition`` is false. Used to validate parameters before any job starts."""
    if not condition:
        raise ValueError(message)
