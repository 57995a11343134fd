"""Streaming jobs exposed as queries. Each processes all available input and returns its table."""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.operators.history import get_manual_sector_history
from tiltbook.queries import file_sql
from tiltbook.queries.histories import KEPT_SECTORS
from tiltbook.queries.holdings import STOCK_SELECTION_WITH_COUNTS_SQL
from tiltbook.queries.sectors import DELIVERED_SECTORS
from tiltbook.queries.sql_parts import (
    EXPOSURE_COLUMNS_SQL,
    percent_sql,
    percent_columns_sql,
)
from tiltbook.sources.tables import read_table, stream_table
from tiltbook.storage.scratch import new_scratch_path
from tiltbook.streaming import ingest, monitors, reports


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the file stream and return each export's current file with its row and cell counts."""
    files_stream = stream_table(spark, data_dir, "export_files")
    portfolios_df = read_table(spark, data_dir, "portfolios")
    return ingest.start_export_ingest(
        files_stream, portfolios_df, new_scratch_path(spark, "ingest")
    ).when_done()


STREAM_EXPORT_INGEST_SQL = f"""
WITH {file_sql.SHEET_CTES}
SELECT portfolio_id, as_of, report, file_path, count(row_no) AS row_count,
       coalesce(sum(len(list_filter(cells, lambda c: {file_sql.cell_value_sql("c")} IS NOT NULL))),
                0)::BIGINT AS filled_cells
FROM (SELECT portfolio_id, as_of, report, file_path FROM details)
LEFT JOIN detail_rows USING (portfolio_id, as_of, report, file_path)
GROUP BY ALL
"""


def stream_sector_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the sector history incrementally, handling deliveries, restatements and replays."""
    stream_job = reports.start_sector_history_stream(
        stream_table(spark, data_dir, "sector_rows"),
        read_table(spark, data_dir, "portfolios"),
        get_manual_sector_history(read_table(spark, data_dir, "exposure_history")),
        new_scratch_path(spark, "sector-history"),
    )
    return stream_job.when_done()


STREAM_SECTOR_HISTORY_SQL = f"""
WITH streamed AS (
    SELECT portfolio_id, as_of, sector, {percent_columns_sql(["active_exposure"])}, exported_at
    FROM {DELIVERED_SECTORS} JOIN portfolios USING (portfolio_id) WHERE sector_history
)
SELECT * FROM streamed
UNION ALL
SELECT *, NULL FROM {KEPT_SECTORS} ANTI JOIN streamed USING (portfolio_id, as_of)
"""


def stream_latest_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest style exposures for each portfolio."""
    style_stream = stream_table(spark, data_dir, "style_rows")
    return reports.live_latest_style(
        style_stream, new_scratch_path(spark, "style-board")
    ).when_done()


STREAM_LATEST_STYLE_SQL = f"""
SELECT portfolio_id, as_of, exported_at, {EXPOSURE_COLUMNS_SQL}
FROM style_rows WHERE report = 'facs' AND asset_name IS NULL
QUALIFY row_number() OVER (
    PARTITION BY portfolio_id ORDER BY as_of DESC, exported_at DESC, row_no) = 1
"""


def stream_stock_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stock selection table incrementally from the holdings stream."""
    asset_stream = stream_table(spark, data_dir, "asset_rows")
    return reports.live_stock_selection(
        asset_stream, new_scratch_path(spark, "stock-selection")
    ).when_done()


STREAM_STOCK_SELECTION_SQL = STOCK_SELECTION_WITH_COUNTS_SQL


def stream_factor_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join factor returns to factor risks as the two exports arrive."""
    factor_stream = stream_table(spark, data_dir, "factor_rows")
    return reports.live_factor_attribution(
        factor_stream, new_scratch_path(spark, "factor-pairs")
    ).when_done()


STREAM_FACTOR_ATTRIBUTION_SQL = f"""
SELECT portfolio_id, as_of, factor_group, r.row_no AS return_row_no, k.row_no AS risk_row_no,
       r.factor, r.active_exposure, {percent_sql("r.contribution")}::DOUBLE AS return_contribution,
       {percent_sql("k.contribution")}::DOUBLE AS risk_contribution
FROM factor_rows r
JOIN factor_rows k USING (portfolio_id, as_of, parent_node)
JOIN (VALUES ('industry', '/Industry'), ('style', '/Risk Indices'), ('country', '/Country'))
    kinds (factor_group, parent_node) USING (parent_node)
WHERE r.report = factor_group || '_factor' AND k.report = factor_group || '_risk'
  AND r.factor IS NOT DISTINCT FROM k.factor
"""


def stream_report_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether and when all six factor exports arrived for each portfolio and date."""
    factor_stream = stream_table(spark, data_dir, "factor_rows")
    return monitors.live_readiness(
        factor_stream, new_scratch_path(spark, "readiness")
    ).when_done()


STREAM_REPORT_READINESS_SQL = f"""
WITH arrivals AS (
    SELECT portfolio_id, as_of, report, min(exported_at) AS arrived
    FROM factor_rows WHERE report IN {monitors.ATTRIBUTION_REPORTS} GROUP BY ALL
), gathered AS (
    SELECT portfolio_id, as_of, count(*)::INT AS reports_arrived, min(arrived) AS first_arrival,
           if(count(*) = 6, max(arrived), NULL) AS ready_at, list(report) AS present
    FROM arrivals GROUP BY ALL
)
SELECT * EXCLUDE (present), coalesce(array_to_string(list_filter(
           {monitors.ATTRIBUTION_REPORTS}, lambda r: r NOT IN present), ','), '') AS missing_reports
FROM gathered
"""


def stream_late_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exposure feed's deliveries, late deliveries and replayed rows per day."""
    style_stream = stream_table(spark, data_dir, "style_rows")
    return monitors.live_feed_days(
        style_stream, new_scratch_path(spark, "feed-days")
    ).when_done()


STREAM_LATE_EXPORTS_SQL = """
WITH deliveries AS (
    SELECT report, make_timestamp(epoch_us(exported_at))::DATE AS delivery_date,
           delivery_date - as_of AS delay, count(DISTINCT row_no) AS lines, count(*) AS copies
    FROM style_rows GROUP BY portfolio_id, as_of, report, exported_at
)
SELECT delivery_date, report, count(*) AS deliveries,
       count(*) FILTER (delay > 7) AS late_deliveries, max(delay)::INT AS max_delay_days,
       sum(lines)::BIGINT AS row_count, sum(copies - lines)::BIGINT AS replayed_rows
FROM deliveries GROUP BY ALL
"""
