import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from linework.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4, app="linework-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


def lines_df(spark, lines, with_ids=True):
    """A line table built from Python strings (ids in order, one file)."""
    rows = [(i + 1, "/f/a.txt", i * 10, s) for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, path string, byte_offset bigint, line string")
