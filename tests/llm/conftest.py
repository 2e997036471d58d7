import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpora


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return corpora.write(
        tmp_path_factory.mktemp("odd-corpus"), corpora.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpora.write(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["supplied", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def corpus(corpus_dir):
    return {
        name: pq.read_table(os.path.join(corpus_dir, f"{name}.parquet")).to_pylist()
        for name in corpora.SCHEMAS
    }


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from texts, with ids from 0. Keyword arguments add constant columns."""

    def make_documents(*texts, **extra_columns):
        columns = {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
        return spark.createDataFrame(
            pa.table(
                columns
                | {name: [value] * len(texts) for name, value in extra_columns.items()}
            )
        )

    return make_documents
