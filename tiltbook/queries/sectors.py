"""Sector queries."""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.operators import sectors
from tiltbook.queries.holdings import HOLDING_LINES
from tiltbook.queries.inputs import read_holdings, read_positioning
from tiltbook.queries.sql_parts import (
    latest_delivery_sql,
    percent_sql,
    percent_columns_sql,
)
from tiltbook.sources.tables import read_table
from tiltbook.terms import SECTOR_PERCENT_COLUMNS

DELIVERED_SECTORS = latest_delivery_sql("sector_rows", "portfolio_id, as_of")


def sector_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portfolio, benchmark and active exposure by sector from the latest delivery."""
    return read_positioning(spark, data_dir)


SECTOR_POSITIONING_SQL = f"""
SELECT portfolio_id, as_of, row_no, sector, {percent_columns_sql(SECTOR_PERCENT_COLUMNS)} FROM {DELIVERED_SECTORS}
"""


def sector_restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each restated sector export against the previous delivery."""
    return sectors.diff_restatements(read_table(spark, data_dir, "sector_rows"))


SECTOR_RESTATEMENT_DIFF_SQL = f"""
WITH steps AS (
    SELECT *, lag(exported_at) OVER (PARTITION BY portfolio_id, as_of ORDER BY exported_at) AS prior
    FROM (SELECT DISTINCT portfolio_id, as_of, exported_at FROM sector_rows)
    QUALIFY prior IS NOT NULL
), stated AS (
    SELECT portfolio_id, as_of, exported_at AS stamp, sector,
           first({percent_sql("active_exposure")} ORDER BY row_no)::DOUBLE AS exposure
    FROM sector_rows WHERE sector IS NOT NULL GROUP BY ALL
), sides AS (SELECT * FROM steps JOIN stated USING (portfolio_id, as_of))
SELECT portfolio_id, as_of, exported_at, sector,
       CASE WHEN o.stamp IS NULL THEN 'added' WHEN n.stamp IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       o.exposure AS old_exposure, n.exposure AS new_exposure
FROM (FROM sides WHERE stamp = prior) o
FULL JOIN (FROM sides WHERE stamp = exported_at) n USING (portfolio_id, as_of, exported_at, sector)
WHERE change_kind <> 'changed' OR o.exposure IS DISTINCT FROM n.exposure
"""


def sector_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join positioning with holdings and industry attribution by portfolio, date and sector."""
    return sectors.build_sector_page(
        read_positioning(spark, data_dir),
        read_holdings(spark, data_dir),
        read_table(spark, data_dir, "factor_rows"),
    )


SECTOR_DASHBOARD_SQL = f"""
WITH positions AS (
    SELECT portfolio_id, as_of, sector, sum({percent_sql("active_exposure")})::DOUBLE AS active_exposure
    FROM {DELIVERED_SECTORS} WHERE sector IS NOT NULL GROUP BY ALL
), held AS (
    SELECT portfolio_id, as_of, sector,
           sum({percent_sql("active_weight")})::DOUBLE AS average_active_weight,
           sum({percent_sql("specific_contrib")})::DOUBLE AS selection,
           sum({percent_sql("active_contrib")})::DOUBLE AS total_active
    FROM {HOLDING_LINES} GROUP BY ALL
), industries AS (
    SELECT portfolio_id, as_of, factor AS sector,
           (sum(share) FILTER (report = 'industry_factor'))::DOUBLE AS industry_return,
           (sum(share) FILTER (report = 'industry_risk'))::DOUBLE AS industry_risk
    FROM (SELECT *, {percent_sql("contribution")} AS share FROM factor_rows)
    WHERE parent_node = '/Industry' AND factor IS NOT NULL
      AND report IN ('industry_factor', 'industry_risk')
    GROUP BY ALL
)
SELECT * FROM positions
FULL JOIN held USING (portfolio_id, as_of, sector)
FULL JOIN industries USING (portfolio_id, as_of, sector)
"""
