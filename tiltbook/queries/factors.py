"""Factor attribution queries."""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.operators import factors
from tiltbook.queries.sql_parts import percent_sql
from tiltbook.sources.tables import read_table


def _attribution(factor_group: str, parent_node: str, factor_alias: str) -> str:
    return f"""
    SELECT r.portfolio_id, r.as_of, r.row_no, r.factor AS {factor_alias}, r.active_exposure,
           {percent_sql("r.contribution")}::DOUBLE AS return_contribution,
           {percent_sql("k.contribution")}::DOUBLE AS risk_contribution
    FROM factor_rows r
    LEFT JOIN factor_rows k
      ON k.report = '{factor_group}_risk' AND k.parent_node = r.parent_node
     AND k.portfolio_id = r.portfolio_id AND k.as_of = r.as_of
     AND k.factor IS NOT DISTINCT FROM r.factor
    WHERE r.report = '{factor_group}_factor' AND r.parent_node = '{parent_node}'
    """


def industry_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposure, return contribution and risk contribution by industry sector."""
    return factors.build_industry_attribution(
        read_table(spark, data_dir, "factor_rows")
    )


INDUSTRY_ATTRIBUTION_SQL = _attribution("industry", "/Industry", "sector")


def style_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposure, return contribution and risk contribution by style factor."""
    return factors.build_style_attribution(read_table(spark, data_dir, "factor_rows"))


STYLE_ATTRIBUTION_SQL = _attribution("style", "/Risk Indices", "factor")


def country_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposure and return and risk contributions by country for benchmark members."""
    factor_rows = read_table(spark, data_dir, "factor_rows")
    benchmark_members = read_table(spark, data_dir, "benchmark_members")
    return factors.country_attribution(factor_rows, benchmark_members)


COUNTRY_ATTRIBUTION_SQL = f"""
SELECT * FROM ({_attribution("country", "/Country", "country")})
WHERE portfolio_id IN (SELECT portfolio_id FROM benchmark_members)
"""
