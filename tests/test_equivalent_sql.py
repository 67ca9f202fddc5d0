"""Compare each exact query with its equivalent SQL on sample, edge-case and empty datasets."""

from functools import partial

import pytest

from swapmill.queries import all_queries
from swapmill.queries.sql import equivalent_sql, has_equivalent_sql
from swapmill.session import run_in_parallel
from tests.compare import assert_same_table, run_sql

QUERIES = all_queries()


def run_query_on_datasets(spark, name, *data_dirs):
    def run_query(data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    return run_in_parallel(
        spark, *[partial(run_query, data_dir) for data_dir in data_dirs]
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if has_equivalent_sql(name)])
def test_query_matches_equivalent_sql(spark, name, sample_dir, awkward_dir, empty_dir):
    data_dirs = (sample_dir, awkward_dir, empty_dir)
    for data_dir, result in zip(
        data_dirs, run_query_on_datasets(spark, name, *data_dirs)
    ):
        assert result.num_rows or data_dir == empty_dir
        assert_same_table(result, run_sql(equivalent_sql(name), data_dir))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_equivalent_sql(name)]
)
def test_query_without_sql_handles_edge_case_and_empty_tables(
    spark, name, awkward_dir, empty_dir
):
    edge_case_result, empty_result = run_query_on_datasets(
        spark, name, awkward_dir, empty_dir
    )
    assert edge_case_result.num_rows > 0
    assert empty_result.num_rows == 0
    assert (empty_result.column_names, empty_result.schema.types) == (
        edge_case_result.column_names,
        edge_case_result.schema.types,
    )
