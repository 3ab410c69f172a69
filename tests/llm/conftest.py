"""Shared DataFrame fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame

from tests.builders import make_df
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    make_df(spark, make_edge_case_rows(), DOCUMENT_SCHEMA).repartition(3).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return make_df(spark, [], DOCUMENT_SCHEMA)
