"""One local Spark session for the tests of the corpus operators."""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="llm-tests-")))
    session = SparkSession.getActiveSession() or builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def docs(spark):
    """Makes a documents table; the extra columns clash with names that operators use."""
    def make(rows):
        return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, line int, token string")
    return make
