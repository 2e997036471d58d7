import os

import pytest

from postpulse.models.lexicon import LexiconScorer
from postpulse.runtime import build_session
from postpulse.schemas import LEXICON
from tests.support import datasets, rows


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a non-UTC time zone to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return datasets.write_dataset(
        tmp_path_factory.mktemp("awkward"), datasets.EdgeCaseGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["supplied", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def tables(data_dir):
    return datasets.read_tables(data_dir)


@pytest.fixture(scope="session")
def scorer(spark):
    lexicon_rows = [
        {"word": "happy", "emotion": "joy"},
        {"word": "sad", "emotion": "sadness"},
    ]
    return LexiconScorer(rows.table(spark, LEXICON, lexicon_rows))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
