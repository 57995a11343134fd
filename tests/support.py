"""Test helpers for building small input tables and comparing results."""

import csv
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tiltbook.sources.tables import TABLE_SCHEMAS

AS_OF = date(2024, 3, 31)
DELIVERED_AT = datetime(2024, 4, 2, 8, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_table(
    spark: SparkSession, name: str, columns: str, rows: list, **shared
) -> DataFrame:
    """Build an input DataFrame, defaulting to one portfolio, date and delivery. Rows may be scalars."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    defaults = {
        "portfolio_id": 1,
        "as_of": AS_OF,
        "exported_at": DELIVERED_AT,
        **shared,
    }
    records = [
        {
            "row_no": row_no,
            "modified_at": DELIVERED_AT,
            **defaults,
            **dict(zip(columns.split(), row)),
        }
        for row_no, row in enumerate(rows)
    ]
    return spark.createDataFrame(create_arrow_table(name, records))


def values(rows: DataFrame, columns: str) -> list[tuple]:
    """Collect the space-separated columns as sorted tuples, nulls first."""
    collected = map(tuple, rows.select(*columns.split()).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each input table registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order, with a 1e-12 tolerance for doubles."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    fields_doubles_last = sorted(
        actual.schema, key=lambda field: field.type == pa.float64()
    )
    sort_keys = [(field.name, "ascending") for field in fields_doubles_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name].cast(field.type)
        if field.type == pa.float64():
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=1e-12, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def to_local_path(uri: str) -> Path:
    """Convert a directory URI returned by Spark to a local path."""
    return Path(uri.removeprefix("file:"))


def read_csv_files(directory: Path) -> list[list[list[str]]]:
    """Return the rows of each part file under a directory, parsed with Python's csv module."""
    rows_by_file = []
    for path in sorted(directory.rglob("part-*")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows_by_file.append(list(csv.reader(csv_file)))
    return rows_by_file
