"""Readers for the corpus tables, each stored as a Parquet file or directory under one data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.corpus import document_sort_key
from postpulse.sources import filesystem

# A single file in this size range has too few row groups to use multiple cores, but enough text to need them.
_REPARTITION_BYTES_RANGE = range(1 << 22, 1 << 27)
_NUM_FOLDS = 5
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a size.

    By default a batch holds up to 64 MB of text, and each task keeps several copies of it off-heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``embeddings``, ``benchmark`` or ``labels``, and limit the session's Arrow batch size."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for expensive per-text processing, repartitioning a single small file across all cores."""
    documents = load(spark, data_dir, "documents")
    if (
        filesystem.get_file_size(spark, f"{data_dir}/documents.parquet") or 0
    ) in _REPARTITION_BYTES_RANGE:
        return documents.repartition(
            spark.sparkContext.defaultParallelism, document_sort_key()
        )
    return documents


def held_out() -> Column:
    """Return a predicate for the holdout set: the 20% of ids whose labels are reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return load(spark, data_dir, "labels").filter(~held_out())
