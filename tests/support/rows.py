"""Helpers for building small test DataFrames by specifying only the relevant columns."""

import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse import schemas

NOON = datetime.datetime(2025, 1, 1, 12, tzinfo=datetime.UTC)


def seconds_after_noon(seconds: float) -> datetime.datetime:
    return NOON + datetime.timedelta(seconds=seconds)


def create_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def table(spark: SparkSession, schema: str, rows: list[dict], **defaults) -> DataFrame:
    """Create a DataFrame. By default ``seq`` counts from 1, ``ingest_ts`` and ``created_at`` are noon, and other columns are null."""
    defaults = {"ingest_ts": NOON, "created_at": NOON} | defaults
    records = [{"seq": seq} | defaults | row for seq, row in enumerate(rows, 1)]
    return spark.createDataFrame(create_arrow_table(schema, records))


def create_submissions_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a submissions DataFrame from ``(seq, id, title)`` tuples."""
    records = [dict(zip(("seq", "id", "title"), row)) for row in rows]
    return table(spark, schemas.SUBMISSIONS, records, subreddit="News", fetch_id=1)


def lines(
    spark: SparkSession, *texts: str, file_path: str = "2025/01/01/a.jsonl"
) -> DataFrame:
    records = [
        {"line_no": line_no, "line_text": text} for line_no, text in enumerate(texts, 1)
    ]
    return table(spark, schemas.LINES, records, file_path=file_path)
