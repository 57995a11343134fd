"""Queries that validate the exports before dashboards are published."""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.analytics.anomalies import profile_deliveries, score_deliveries
from tiltbook.operators import audit
from tiltbook.queries.holdings import HOLDING_LINES
from tiltbook.queries.sql_parts import (
    dated_rows_sql,
    first_row_by_label_sql,
    percent_sql,
    percent_sum_sql,
)
from tiltbook.sources.tables import read_table
from tiltbook.storage.editions import publish_table
from tiltbook.storage.scratch import new_scratch_path
from tiltbook.terms import HOLDINGS_PERCENT_COLUMNS, LOT_PERCENT_COLUMNS


def percent_cell_audit(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Count null, bare (no % sign) and unparseable percent cells; quarantine unparseable ones."""
    asset_rows = read_table(spark, data_dir, "asset_rows")
    quarantine_path = quarantine_dir or new_scratch_path(spark, "unreadable-cells")
    return audit.count_percent_cells(
        asset_rows,
        publish_table(audit.find_unparseable_cells(asset_rows), quarantine_path),
    )


PERCENT_CELL_AUDIT_SQL = f"""
WITH cells AS (
    SELECT portfolio_id, as_of, report, unnest({list(HOLDINGS_PERCENT_COLUMNS)}) AS column_name,
           unnest([{", ".join(HOLDINGS_PERCENT_COLUMNS)}]) AS cell
    FROM asset_rows
), kinds AS (
    SELECT *, CASE WHEN cell IS NULL THEN 'null' WHEN {percent_sql("cell")} IS NULL THEN 'unreadable'
                   WHEN contains(cell, '%') THEN 'percent' ELSE 'bare' END AS kind
    FROM cells
    WHERE report = 'specific'
       OR (report = 'factors_top_bottom_by_factor' AND column_name IN {LOT_PERCENT_COLUMNS})
)
SELECT as_of, report, column_name, count(*) FILTER (kind = 'null') AS null_cells,
       count(*) FILTER (kind = 'percent') AS percent_cells,
       count(*) FILTER (kind = 'bare') AS bare_cells,
       count(*) FILTER (kind = 'unreadable') AS unreadable_cells,
       count(DISTINCT portfolio_id) FILTER (kind = 'unreadable') AS portfolios_affected
FROM kinds GROUP BY ALL
"""


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported sector totals against the asset rows that remain after cleaning."""
    return audit.reconcile_subtotals(read_table(spark, data_dir, "asset_rows"))


SUBTOTAL_RECONCILIATION_SQL = f"""
WITH subtotals AS (
    SELECT portfolio_id, as_of, sector, {percent_sum_sql("active_contrib")} AS said
    FROM asset_rows WHERE report = 'specific' AND asset_name = sector || ' Total' GROUP BY ALL
), assets AS (
    SELECT portfolio_id, as_of, sector, count(*) AS lines, {percent_sum_sql("active_contrib")} AS found
    FROM asset_rows WHERE report = 'specific' AND asset_name NOT LIKE '%Total%' GROUP BY ALL
)
SELECT portfolio_id, as_of, sector, coalesce(lines, 0) AS asset_lines, said::DOUBLE AS stated,
       coalesce(found, 0)::DOUBLE AS computed, (coalesce(found, 0) - said)::DOUBLE AS difference,
       abs(coalesce(found, 0) - said) > 0.0001 AS is_break
FROM subtotals LEFT JOIN assets USING (portfolio_id, as_of, sector)
"""


def assets_taken_for_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets that the reports drop as total rows because their name contains "Total"."""
    return audit.find_misclassified_totals(read_table(spark, data_dir, "asset_rows"))


ASSETS_TAKEN_FOR_TOTALS_SQL = f"""
SELECT as_of, asset_id, asset_name, count(DISTINCT portfolio_id) AS portfolio_count,
       {percent_sum_sql("portfolio_weight")}::DOUBLE AS lost_weight,
       {percent_sum_sql("active_contrib")}::DOUBLE AS lost_contrib
FROM asset_rows
WHERE report = 'specific' AND asset_id IS NOT NULL AND asset_name LIKE '%Total%'
  AND trim(asset_name, ' ') <> 'Total' AND trim(asset_name, ' ') IS DISTINCT FROM sector || ' Total'
GROUP BY ALL
"""


def active_return_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the year's active return across holdings, return table and daily decomposition."""
    table_names = ("asset_rows", "summary_rows", "daily_rows")
    dfs = (read_table(spark, data_dir, table_name) for table_name in table_names)
    return audit.reconcile_active_return(*dfs)


ACTIVE_RETURN_RECONCILIATION_SQL = f"""
WITH figures AS (
    SELECT portfolio_id, as_of, 'holdings' AS source, sum({percent_sql("active_contrib")}) AS figure
    FROM {HOLDING_LINES} GROUP BY ALL
    UNION ALL
    SELECT portfolio_id, as_of, 'table', {percent_sql("cell_text")}
    FROM {first_row_by_label_sql("as_return_table", "Total Active")}
    UNION ALL
    SELECT portfolio_id, as_of, 'daily', last({percent_sql("active_cum")} ORDER BY obs_date, row_no)
    FROM {dated_rows_sql("factors_return_decomp_by_factor")} GROUP BY ALL
)
SELECT portfolio_id, as_of,
       (max(figure) FILTER (source = 'holdings'))::DOUBLE AS from_holdings,
       (max(figure) FILTER (source = 'table'))::DOUBLE AS from_return_table,
       (max(figure) FILTER (source = 'daily'))::DOUBLE AS from_daily,
       if(count(*) > 1, max(figure) - min(figure), NULL)::DOUBLE AS spread,
       max(figure) - min(figure) > 0.0005 AS is_break
FROM figures WHERE figure IS NOT NULL GROUP BY ALL
"""


def export_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's anomaly score against its portfolio's baseline, with the reason."""
    table_names = ("asset_rows", "sector_rows", "country_rows", "summary_rows")
    dfs = (read_table(spark, data_dir, table_name) for table_name in table_names)
    return score_deliveries(profile_deliveries(*dfs))
