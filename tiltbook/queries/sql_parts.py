"""DuckDB SQL fragments shared by several of the ``*_SQL`` statements."""

from collections.abc import Iterable

from tiltbook.terms import STYLE_COLUMNS

EXPOSURE_COLUMNS_SQL = ", ".join(STYLE_COLUMNS)

PRIMARY_BENCHMARKS_SQL = """(
    SELECT * FROM benchmark_members
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY priority, benchmark_name) = 1)"""


def percent_sql(column: str) -> str:
    """Return SQL that parses a percentage string into an exact decimal fraction."""
    return f"(TRY_CAST(rtrim(trim({column}, ' '), '%') AS DECIMAL(18, 8))::DECIMAL(28, 8) * 0.01)"


def percent_columns_sql(columns: Iterable[str]) -> str:
    """Return a select list that parses percentage columns as doubles, keeping their names."""
    return ", ".join(f"{percent_sql(name)}::DOUBLE AS {name}" for name in columns)


def percent_sum_sql(column: str, condition: str = "true") -> str:
    """Return SQL for the exact sum of a percentage column, defaulting to 0."""
    return f"coalesce(sum({percent_sql(column)}) FILTER ({condition}), 0)"


def finite_number_sql(column: str) -> str:
    """Return SQL that casts a column to a double, or null if it is not a finite number."""
    return f"if(isfinite(TRY_CAST({column} AS DOUBLE)), TRY_CAST({column} AS DOUBLE), NULL)"


def iso_date_sql(column: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd date, or null for any other value."""
    return rf"if(regexp_full_match({column}, '\d{{4}}-\d\d-\d\d'), TRY_CAST({column} AS DATE), NULL)"


def latest_delivery_sql(
    table: str, partition_keys: str = "portfolio_id, as_of, report"
) -> str:
    """Return a subquery for the deduplicated rows of each export's latest delivery."""
    return f"""(
        SELECT DISTINCT * FROM {table}
        QUALIFY exported_at = max(exported_at) OVER (PARTITION BY {partition_keys}))"""


def first_row_by_label_sql(report: str, label: str) -> str:
    """Return a subquery for the first row matching ``label`` in each export of a summary report."""
    return f"""(
        SELECT portfolio_id, as_of, row_no, cell_text FROM summary_rows
        WHERE report = '{report}' AND row_label = '{label}'
        QUALIFY row_number() OVER (PARTITION BY portfolio_id, as_of ORDER BY row_no) = 1)"""


def dated_rows_sql(report: str) -> str:
    """Return a subquery for the rows of a daily report whose label is a valid date."""
    return f"""(
        SELECT *, {iso_date_sql("row_label")} AS obs_date FROM daily_rows
        WHERE report = '{report}' AND obs_date IS NOT NULL)"""
