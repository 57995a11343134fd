"""Test the built-in queries against their reference SQL."""

import pyarrow.parquet as pq
import pytest

from tests.support import create_arrow_table, assert_same_rows, run_sql
from tiltbook.queries.directory import discover_queries, get_reference_sql
from tiltbook.sources.tables import TABLE_SCHEMAS

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        pq.write_table(create_arrow_table(name, []), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["small_dir", "hostile_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    query = QUERIES[name]
    expected = run_sql(get_reference_sql(query), data_dir)
    assert expected.num_rows > 0 or tables == "small_dir"
    assert_same_rows(query(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_edge_case_input_produces_no_nans(spark, hostile_dir, name):
    rows = QUERIES[name](spark, hostile_dir).collect()
    assert all(value == value for row in rows for value in row)


@pytest.mark.parametrize(
    "name",
    [
        *WITHOUT_SQL,
        "check_copies",
        "report_sink",
        "overlap_families",
        "stream_late_exports",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
