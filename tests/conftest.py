"""Spark session and test data fixtures. TEST_DATA_DIR must contain sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from newsflow.inputs import InputReader
from newsflow.operators.sentiment import LexiconScorer
from newsflow.session import build_session
from tests import awkward, made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a half-hour UTC offset and DST to expose time zone dependencies."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return InputReader(spark, sample_dir)


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory):
    """Write a copy of the sf0.001 tables with hot keys, nulls, ties and malformed values added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def scorer(spark):
    return LexiconScorer(made_up.lexicon(spark))
