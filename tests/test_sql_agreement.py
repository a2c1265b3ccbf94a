"""Tests that every job with an exact result matches its DuckDB reference query."""

import pytest

from gapscope.cli import JOBS
from tests import awkward_tables
from tests.support import assert_matches_sql, get_reference_sql, write_tables

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def awkward_dir(spark, small_dir, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        small_dir,
        **awkward_tables.make_all_tables()
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)
