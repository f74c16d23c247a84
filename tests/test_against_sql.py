"""Check that each job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from modelyard.cli import JOBS
from modelyard.sources.inputs import SCHEMAS
from modelyard.sql_checks import list_sql_jobs
from tests.support import assert_matches_sql, make_data_dir

STATIC_TABLES = ("saved_models", "class_names")


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    empty_tables = {name: [] for name in SCHEMAS if name not in STATIC_TABLES}
    return make_data_dir(
        tmp_path_factory.mktemp("empty"), *STATIC_TABLES, **empty_tables
    )


@pytest.mark.parametrize("job", list_sql_jobs())
def test_matches_sql_on_edge_case_data(spark, awkward, job):
    assert_matches_sql(JOBS[job](spark, awkward), job, awkward)


@pytest.mark.parametrize(
    "job",
    [
        "publication_lineage",
        "outcome_coverage",
    ],
)
def test_matches_sql_when_groups_span_many_chunks(spark, awkward, many_chunks, job):
    assert_matches_sql(JOBS[job](spark, awkward), job, awkward)
