"""Queries on the holdings report."""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.analytics import sketches
from tiltbook.operators import holdings
from tiltbook.queries.inputs import read_holdings
from tiltbook.queries.sql_parts import percent_sum_sql, percent_columns_sql
from tiltbook.sources.tables import read_table
from tiltbook.terms import HOLDINGS_PERCENT_COLUMNS

HOLDING_LINES = """(
    SELECT * REPLACE (coalesce(sector, 'Cash & Others') AS sector),
           CASE WHEN periods_in_benchmark = 0 THEN 'Out of Bmk Stock'
                WHEN periods_in_portfolio = 0 THEN 'Bmk Stock Not Held'
                ELSE 'Bmk Stock Held' END AS status
    FROM asset_rows WHERE report = 'specific' AND asset_name NOT LIKE '%Total%')"""


def holdings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return asset rows with percentages as fractions, null sectors filled and a holding status."""
    return read_holdings(spark, data_dir)


HOLDINGS_CLEAN_SQL = f"""
SELECT portfolio_id, as_of, row_no, asset_id, asset_name, sector,
       periods_in_portfolio, periods_in_benchmark, {percent_columns_sql(HOLDINGS_PERCENT_COLUMNS)}, status
FROM {HOLDING_LINES}
"""


def stock_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock-specific return contributions by sector and holding status."""
    return holdings.stock_selection(read_holdings(spark, data_dir)).drop("line_count")


STOCK_SELECTION_WITH_COUNTS_SQL = f"""
SELECT portfolio_id, as_of, sector, count(*) AS line_count,
       {percent_sum_sql("specific_contrib", "status = 'Bmk Stock Held'")}::DOUBLE AS held,
       {percent_sum_sql("specific_contrib", "status = 'Bmk Stock Not Held'")}::DOUBLE AS not_held,
       {percent_sum_sql("specific_contrib", "status = 'Out of Bmk Stock'")}::DOUBLE AS out_of_benchmark,
       {percent_sum_sql("specific_contrib")}::DOUBLE AS grand_total
FROM {HOLDING_LINES} GROUP BY ALL
"""
STOCK_SELECTION_SQL = (
    f"SELECT * EXCLUDE (line_count) FROM ({STOCK_SELECTION_WITH_COUNTS_SQL})"
)


def attribution_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active weight and each source of active return by sector."""
    portfolios = read_table(spark, data_dir, "portfolios")
    return holdings.build_attribution_matrix(read_holdings(spark, data_dir), portfolios)


ATTRIBUTION_MATRIX_SQL = f"""
SELECT portfolio_id, as_of, sector,
       {percent_sum_sql("active_weight")}::DOUBLE AS active_weight,
       {percent_sum_sql("country_contrib")}::DOUBLE AS country_contrib,
       {percent_sum_sql("industry_contrib")}::DOUBLE AS industry_contrib,
       {percent_sum_sql("style_contrib")}::DOUBLE AS style_contrib,
       {percent_sum_sql("specific_contrib")}::DOUBLE AS specific_contrib,
       if(profile = 'domestic', NULL, {percent_sum_sql("currency_contrib")})::DOUBLE AS currency_contrib,
       if(profile = 'domestic', NULL, {percent_sum_sql("world_contrib")})::DOUBLE AS world_contrib,
       {percent_sum_sql("active_contrib")}::DOUBLE AS total_active
FROM {HOLDING_LINES} LEFT JOIN portfolios USING (portfolio_id)
GROUP BY portfolio_id, as_of, sector, profile
"""


def holdings_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's holdings turnover since its previous report date."""
    return holdings.compute_turnover(read_holdings(spark, data_dir))


HOLDINGS_TURNOVER_SQL = f"""
WITH weights AS (
    SELECT portfolio_id, as_of, asset_id, {percent_sum_sql("portfolio_weight")} AS weight
    FROM {HOLDING_LINES} WHERE asset_id IS NOT NULL GROUP BY ALL HAVING weight > 0
), steps AS (
    SELECT *, lag(as_of) OVER (PARTITION BY portfolio_id ORDER BY as_of) AS prior_as_of
    FROM (SELECT DISTINCT portfolio_id, as_of FROM weights) QUALIFY prior_as_of IS NOT NULL
), moves AS (
    SELECT s.portfolio_id, s.as_of, prior_as_of, asset_id,
           coalesce(sum(weight) FILTER (w.as_of = s.as_of), 0) AS now,
           coalesce(sum(weight) FILTER (w.as_of = prior_as_of), 0) AS before
    FROM steps s
    JOIN weights w ON w.portfolio_id = s.portfolio_id AND w.as_of IN (s.as_of, prior_as_of)
    GROUP BY ALL
)
SELECT portfolio_id, as_of, prior_as_of,
       count(*) FILTER (before = 0) AS entered, count(*) FILTER (now = 0) AS exited,
       count(*) FILTER (now > 0 AND before > 0) AS kept,
       sum(abs(now - before))::DOUBLE / 2 AS turnover
FROM moves GROUP BY ALL
"""


def contribution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of stock-specific contributions by date and sector."""
    return sketches.approx_contribution_quantiles(read_holdings(spark, data_dir))


def distinct_assets_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct assets held by each benchmark's portfolios."""
    held_assets = holdings.get_held_assets(read_table(spark, data_dir, "asset_rows"))
    return sketches.distinct_assets(
        held_assets, read_table(spark, data_dir, "benchmark_members")
    )
