import os

import pytest

from gridbook.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4, app="gridbook-llm-tests")
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(scope="session")
def small(tmp_path_factory):
    """The folder of the smallest snapshot."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def texts_of(spark, folder):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
