"""Assign portfolios to the benchmarks they are measured against."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.skew import join_summary


def get_primary_benchmarks(members: DataFrame) -> DataFrame:
    """Return each portfolio's benchmark with the lowest ``priority`` value, with ties by name."""
    primary_expr = F.expr("min(struct(priority, benchmark_name)) AS first")
    primary_benchmarks = members.groupBy("portfolio_id").agg(primary_expr)
    return primary_benchmarks.selectExpr(
        "portfolio_id", "first.benchmark_name", "first.priority"
    )


def assign_benchmarks(portfolios: DataFrame, members: DataFrame) -> DataFrame:
    """Join catalog portfolios to their primary benchmark, dropping those without one."""
    portfolio_names = portfolios.select("portfolio_id", "portfolio_name")
    return portfolio_names.join(get_primary_benchmarks(members), "portfolio_id")


def add_benchmark_name(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add the primary ``benchmark_name`` of each row's portfolio, or null if it has none."""
    return join_summary(
        df, get_primary_benchmarks(members).drop("priority"), ["portfolio_id"], "left"
    )


def benchmark_folder_sql(name_sql: str) -> str:
    """Return SQL that replaces slashes in a benchmark name so it can be used in a path."""
    return f"replace({name_sql}, '/', '_')"


# SQL expression for the output table name of a benchmark's country comparison.
COUNTRY_TABLE_SQL = (
    f"concat('Country_', {benchmark_folder_sql('benchmark_name')}) AS table"
)
