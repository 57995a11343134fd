"""Queries on the lot-level contribution report."""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.operators import contributors
from tiltbook.queries.sql_parts import percent_sum_sql
from tiltbook.sources.tables import read_table

_STOCK_LOTS = """(
    SELECT * FROM asset_rows
    WHERE report = 'factors_top_bottom_by_factor' AND asset_id IS NOT NULL
      AND asset_name NOT LIKE '%Total%' AND sector <> 'Cash')"""


def _load_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return contributors.asset_contributions(read_table(spark, data_dir, "asset_rows"))


def asset_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contributions by asset, portfolio and date, excluding cash."""
    return _load_contributions(spark, data_dir)


ASSET_CONTRIBUTIONS_SQL = f"""
SELECT portfolio_id, as_of, asset_id, asset_name, sector,
       coalesce(sum(periods_in_portfolio), 0)::BIGINT AS periods_in_portfolio,
       coalesce(sum(periods_in_benchmark), 0)::BIGINT AS periods_in_benchmark,
       {percent_sum_sql("active_weight")}::DOUBLE AS active_weight,
       {percent_sum_sql("specific_contrib")}::DOUBLE AS selection,
       {percent_sum_sql("active_contrib")}::DOUBLE AS total_contrib
FROM {_STOCK_LOTS} GROUP BY ALL
"""


def _top_ten_sql(direction: str) -> str:
    return f"""
    SELECT portfolio_id, as_of,
           row_number() OVER (PARTITION BY portfolio_id, as_of
                              ORDER BY total_contrib {direction}, asset_id, asset_name, sector
           )::INT AS rank_no,
           * EXCLUDE (portfolio_id, as_of)
    FROM ({ASSET_CONTRIBUTIONS_SQL}) QUALIFY rank_no <= 10
    """


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten assets by active return contribution for each portfolio and date."""
    return contributors.top_contributors(_load_contributions(spark, data_dir))


TOP_CONTRIBUTORS_SQL = _top_ten_sql("DESC")


def bottom_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten assets by active return contribution for each portfolio and date."""
    return contributors.get_bottom_contributors(_load_contributions(spark, data_dir))


BOTTOM_CONTRIBUTORS_SQL = _top_ten_sql("ASC")


def firmwide_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date's ten best and ten worst assets over all portfolios."""
    return contributors.firmwide_contributors(read_table(spark, data_dir, "asset_rows"))


FIRMWIDE_CONTRIBUTORS_SQL = f"""
WITH assets AS (
    SELECT as_of, asset_id, max(asset_name) AS asset_name,
           count(DISTINCT portfolio_id) AS portfolio_count,
           {percent_sum_sql("specific_contrib")}::DOUBLE AS selection,
           {percent_sum_sql("active_contrib")}::DOUBLE AS total_contrib
    FROM {_STOCK_LOTS} GROUP BY as_of, asset_id
)
SELECT as_of, 'top' AS side,
       row_number() OVER (PARTITION BY as_of ORDER BY total_contrib DESC, asset_id)::INT AS rank_no,
       * EXCLUDE (as_of)
FROM assets QUALIFY rank_no <= 10
UNION ALL
SELECT as_of, 'bottom',
       row_number() OVER (PARTITION BY as_of ORDER BY total_contrib, asset_id)::INT AS rank_no,
       * EXCLUDE (as_of)
FROM assets QUALIFY rank_no <= 10
"""


def contributor_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets in a portfolio's top or bottom ten for at least three consecutive months."""
    return contributors.find_contributor_streaks(_load_contributions(spark, data_dir))


CONTRIBUTOR_STREAKS_SQL = f"""
WITH months AS (
    SELECT portfolio_id, side, asset_id, date_trunc('month', as_of) AS month,
           min(as_of) AS first_as_of, max(as_of) AS last_as_of, min(rank_no) AS best_rank
    FROM (SELECT *, 'top' AS side FROM ({TOP_CONTRIBUTORS_SQL})
          UNION ALL SELECT *, 'bottom' FROM ({BOTTOM_CONTRIBUTORS_SQL}))
    GROUP BY ALL
), starts AS (
    SELECT *, month - INTERVAL 1 MONTH IS DISTINCT FROM lag(month) OVER listing AS starts
    FROM months WINDOW listing AS (PARTITION BY portfolio_id, side, asset_id ORDER BY month)
), streaks AS (
    SELECT *, sum(starts::INT) OVER listing AS streak
    FROM starts WINDOW listing AS (PARTITION BY portfolio_id, side, asset_id ORDER BY month)
)
SELECT portfolio_id, side, asset_id, min(first_as_of) AS first_as_of,
       max(last_as_of) AS last_as_of, count(*)::INT AS month_count, min(best_rank) AS best_rank
FROM streaks GROUP BY portfolio_id, side, asset_id, streak HAVING count(*) >= 3
"""
