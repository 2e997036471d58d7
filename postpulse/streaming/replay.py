"""Replay a stored table through a streaming query to reprocess historical data."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.sources import filesystem
from postpulse.sources.text_files import build_file_stream_reader

REPLAY_BATCHES = 3
_SAMPLE_ROWS = 1_000


def stage_batches(
    df: DataFrame,
    order_column: str,
    work_dir: str,
    num_batches: int = REPLAY_BATCHES,
    text_column: str | None = None,
) -> Iterator[str]:
    """Stage all rows in an input directory in up to ``num_batches`` batches, yielding its path after each.

    Batches cover ascending ranges of ``order_column`` and have similar row counts.
    Files are written as Parquet, or as plain text if ``text_column`` is given.
    """
    spark = df.sparkSession
    staging_dir = f"{work_dir}/waiting"
    input_dir = f"{work_dir}/inbox"
    batched_df = df.withColumn("delivery", _range_index(df, order_column, num_batches))
    if text_column:
        batched_df.select(text_column, "delivery").write.partitionBy("delivery").text(
            staging_dir
        )
    else:
        batched_df.write.partitionBy("delivery").parquet(staging_dir)

    for batch_index in range(num_batches):
        if filesystem.exists(spark, f"{staging_dir}/delivery={batch_index}"):
            filesystem.move(
                spark,
                f"{staging_dir}/delivery={batch_index}",
                f"{input_dir}/{batch_index:06d}",
            )
            yield input_dir


def replay_as_stream(
    df: DataFrame,
    order_column: str,
    work_dir: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay all rows in ascending ranges of ``order_column`` through ``start_query(stream_df, checkpoint)``.

    The query terminates after each batch and restarts from its checkpoint for the next.
    """
    for input_dir in stage_batches(df, order_column, work_dir, num_batches):
        stream_df = (
            build_file_stream_reader(df.sparkSession)
            .schema(df.schema)
            .parquet(input_dir)
        )
        start_query(stream_df, f"{work_dir}/checkpoint").awaitTermination()


def split_into_ranges(
    df: DataFrame, order_column: str, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split all rows into ``num_batches`` ascending ranges of ``order_column``, for writers that take batches directly."""
    range_index = _range_index(df, order_column, num_batches)
    return [df.filter(range_index == batch_index) for batch_index in range(num_batches)]


def _range_index(df: DataFrame, order_column: str, num_ranges: int) -> Column:
    return sum(
        (
            (F.col(order_column) >= bound).cast("int")
            for bound in _sample_range_bounds(df.select(order_column), num_ranges)
        ),
        F.lit(0),
    )


def _sample_range_bounds(values_df: DataFrame, num_ranges: int) -> set:
    """Estimate the bounds that split a column into ``num_ranges`` ranges. Sampling only sets the bounds; it drops no rows."""
    fraction = min(1.0, _SAMPLE_ROWS / max(values_df.count(), 1))
    sample = sorted(
        {value for (value,) in values_df.sample(fraction, seed=0).collect()}
    )
    return (
        {sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)}
        if sample
        else set()
    )
