"""Queries on holdings overlap between portfolios."""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.analytics import overlap
from tiltbook.operators.holdings import get_held_assets
from tiltbook.sources.tables import read_table

_HELD = """(
    SELECT *, count(*) OVER (PARTITION BY portfolio_id, as_of) AS size
    FROM (SELECT DISTINCT portfolio_id, as_of, asset_id FROM asset_rows
          WHERE report = 'specific' AND periods_in_portfolio > 0 AND asset_id IS NOT NULL
            AND sector IS NOT NULL AND asset_name NOT LIKE '%Total%'))"""


def portfolio_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find portfolio pairs whose held assets have a Jaccard similarity of at least 0.6."""
    return overlap.find_overlapping_pairs(
        get_held_assets(read_table(spark, data_dir, "asset_rows"))
    )


PORTFOLIO_OVERLAP_SQL = f"""
SELECT a.as_of, a.portfolio_id, b.portfolio_id AS other_id, count(*) AS shared_assets,
       a.size + b.size - shared_assets AS all_assets, shared_assets / all_assets AS overlap
FROM {_HELD} a
JOIN {_HELD} b ON a.as_of = b.as_of AND a.asset_id = b.asset_id AND a.portfolio_id < b.portfolio_id
GROUP BY 1, 2, 3, a.size, b.size HAVING 5 * shared_assets >= 3 * all_assets
"""


def overlap_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster portfolios into the connected components of the holdings overlap graph."""
    return overlap.overlap_families(
        get_held_assets(read_table(spark, data_dir, "asset_rows"))
    )


OVERLAP_FAMILIES_SQL = f"""
WITH RECURSIVE pairs AS ({PORTFOLIO_OVERLAP_SQL}), links AS (
    SELECT as_of, portfolio_id AS near, other_id AS far FROM pairs
    UNION ALL SELECT as_of, other_id, portfolio_id FROM pairs
), reached AS (
    SELECT DISTINCT portfolio_id, as_of, portfolio_id AS near FROM {_HELD}
    UNION SELECT portfolio_id, as_of, far FROM reached JOIN links USING (as_of, near)
)
SELECT portfolio_id, as_of, min(near) AS family_id, count(*) AS family_size
FROM reached GROUP BY ALL
"""
