"""Skew-tolerant joins and rankings, for data in which one key may hold a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.runtime import limit_partitions

# A key is hot if it has enough rows to fill an average shuffle partition, and at least this many.
HOT_KEY_MIN_ROWS = 1_000
# For task counts in this range, a top-k sketch finds the hot keys. Above it, the partial sketches would be too
# large to merge, so the keys are counted in a sample of about _SAMPLED_ROWS_PER_TASK rows per task.
_SKETCH_TASK_RANGE = range(100, 1_001)
_SAMPLED_ROWS_PER_TASK = 100
# Up to this limit, Spark's WindowGroupLimit optimization keeps only each group's top rows before the shuffle.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1_000
_NUM_SALTS = 1_024


def find_hot_keys(df: DataFrame, *columns: str) -> list[int]:
    """Return the hashes of the hot keys in any of ``columns``."""
    return count_with_hot_keys(df, *columns)[1]


def count_with_hot_keys(df: DataFrame, *columns: str) -> tuple[int, list[int]]:
    """Return the row count and the hot key hashes. Hot keys only affect the query plan, so an estimate is enough."""
    num_tasks = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _SKETCH_TASK_RANGE.start,
    )
    if num_tasks in _SKETCH_TASK_RANGE:
        sketches = (
            f"approx_top_k(xxhash64({name}), {num_tasks}, {20 * num_tasks})"
            for name in columns
        )
        row_count, *top_k_per_column = (
            limit_partitions(df).selectExpr("count(*)", *sketches).first()
        )
        threshold = max(row_count / num_tasks, HOT_KEY_MIN_ROWS)
        return row_count, [
            key
            for top_k in top_k_per_column
            for key, count in top_k
            if count >= threshold
        ]

    row_count = df.count()
    threshold = max(row_count / num_tasks, HOT_KEY_MIN_ROWS)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / threshold)
    sampled_keys = df.sample(fraction, seed=0).select(
        F.explode(F.array(*map(F.xxhash64, columns))).alias("key")
    )
    frequent_keys = (
        sampled_keys.groupBy("key")
        .count()
        .filter(F.col("count") >= fraction * threshold)
    )
    return row_count, [key for key, _ in frequent_keys.collect()]


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] = (),
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key. The join is null-safe: null keys match.

    ``hot`` holds the ``find_hot_keys`` hashes of the first join key. Their rows are salted across many
    tasks, and their lookup row is replicated for each salt. Milder skew is left to adaptive query
    execution, which splits a key only if both sides come directly from a shuffle. A null-safe join
    always has that plan shape, even when ``lookup_df`` was just grouped by the same keys.
    """
    if hot:
        is_hot = F.xxhash64(join_keys[0]).isin(list(hot))
        df = df.withColumn(
            "_salt", F.when(is_hot, _deterministic_salt(df)).otherwise(0)
        )
        lookup_df = lookup_df.withColumn(
            "_salt",
            F.explode(
                F.sequence(F.lit(0), F.when(is_hot, _NUM_SALTS - 1).otherwise(0))
            ),
        )
        join_keys = [*join_keys, "_salt"]
    aliases = {key: f"_looked_up_{key}" for key in join_keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        "_salt", *aliases.values()
    )


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``place``."""

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", rank).filter(F.col("place") <= limit)

    if limit > _WINDOW_GROUP_LIMIT_THRESHOLD:
        df = take_top_n(df, *group_keys, _deterministic_salt(df))
    return take_top_n(df, *group_keys)


def _deterministic_salt(df: DataFrame) -> Column:
    """Derive a salt from the row's hash, so a retried task sends every row to the same partition."""
    return F.pmod(F.hash(*df.columns), F.lit(_NUM_SALTS))
