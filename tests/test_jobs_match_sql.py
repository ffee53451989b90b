"""Check that each job with a reference SQL query matches its result on sample, dirty and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.awkward_data import make_dirty_tables
from tests.support import LARGE_DATA_CONF, assert_same_rows, write_tables
from tripmart.plans.catalogue import JOBS
from tripmart.plans.sql import list_statement_names
from tripmart.session import overridden_settings
from tripmart.sources.tables import SCHEMAS

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in list_statement_names()]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, spark, data_dir, tmp_path_factory) -> Iterator[str]:
    if request.param == "sample":
        yield data_dir
    elif request.param == "empty":
        yield write_tables(
            tmp_path_factory.mktemp("empty"), **{table: [] for table in SCHEMAS}
        )
    else:
        with overridden_settings(spark, LARGE_DATA_CONF):
            yield write_tables(
                tmp_path_factory.mktemp("awkward"), **make_dirty_tables()
            )


@pytest.fixture(scope="module")
def results(spark, tables) -> Iterator[dict[str, Future]]:
    """Run the jobs concurrently, since query planning dominates their runtime on small tables."""
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, tables).toArrow(), JOBS[name])
            for name in JOBS_WITH_REFERENCE_SQL
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "other",
    [
        {"n": [1, 3], "x": [0.5, None]},
        {"n": [1, 2], "x": [0.5001, None]},
        {"n": [1, 2], "x": [0.5, 0.0]},
        {"n": [1], "x": [0.5]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"n": [1, 2], "x": [0.5, None]}), pa.table(other))
