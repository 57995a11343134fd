"""Queries on the style and sector histories."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiltbook.analytics import drift
from tiltbook.operators import history
from tiltbook.plans.histories import Histories
from tiltbook.plans.publishing import publish_csv
from tiltbook.queries.holdings import HOLDING_LINES
from tiltbook.queries.inputs import read_holdings, read_positioning
from tiltbook.queries.sectors import SECTOR_POSITIONING_SQL
from tiltbook.queries.sql_parts import EXPOSURE_COLUMNS_SQL, percent_sum_sql
from tiltbook.queries.styles import STYLE_EXPOSURE_SNAPSHOT_SQL, style_exposure_snapshot
from tiltbook.sources.tables import read_table
from tiltbook.storage.scratch import new_scratch_path
from tiltbook.terms import PORTFOLIO_DATE_KEY, STYLE_TO_COLUMN

PATCH_DATE = date(2023, 3, 31)

CHART_SECTORS = (
    "Power",
    "Mining",
    "Machinery",
    "Leisure Goods",
    "Food, Drink",
    "Medicine",
    "Banking",
    "Software",
    "Media & Telecom",
    "Waterworks",
    "Property",
    "Cash",
    "Space Transport",
)

KEPT_SECTORS = """(
    SELECT portfolio_id, as_of, item_name AS sector, exposure AS active_exposure
    FROM exposure_history WHERE history_kind = 'sector')"""


def _read_manual_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exposure_history")


def _pivot_exposures_sql(columns: dict[str, str]) -> str:
    return ", ".join(
        f"max(exposure) FILTER (item_name = '{item}') AS {name}"
        for item, name in columns.items()
    )


def style_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivered date into the stored style history and return the result."""
    store = Histories.at(spark, new_scratch_path(spark, "histories")).styles
    store.start_from(
        history.get_manual_style_history(_read_manual_history(spark, data_dir))
    )
    store.upsert(
        history.build_style_history_rows(style_exposure_snapshot(spark, data_dir))
    )
    return store.read()


STYLE_HISTORY_UPSERT_SQL = f"""
WITH incoming AS (
    SELECT portfolio_id, as_of, unnest({list(STYLE_TO_COLUMN)}) AS style, unnest([{EXPOSURE_COLUMNS_SQL}]) AS exposure
    FROM ({STYLE_EXPOSURE_SNAPSHOT_SQL})
)
SELECT * FROM incoming
UNION ALL
SELECT portfolio_id, as_of, item_name, exposure
FROM exposure_history ANTI JOIN incoming USING (portfolio_id, as_of) WHERE history_kind = 'style'
"""


def sector_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivered date into the stored sector history and return the result."""
    portfolios = read_table(spark, data_dir, "portfolios")
    store = Histories.at(spark, new_scratch_path(spark, "histories")).sectors
    store.start_from(
        history.get_manual_sector_history(_read_manual_history(spark, data_dir))
    )
    store.upsert(
        history.build_sector_history_rows(read_positioning(spark, data_dir), portfolios)
    )
    return store.read()


SECTOR_HISTORY_UPSERT_SQL = f"""
WITH incoming AS (
    SELECT portfolio_id, as_of, sector, active_exposure
    FROM ({SECTOR_POSITIONING_SQL}) JOIN portfolios USING (portfolio_id) WHERE sector_history
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM {KEPT_SECTORS} ANTI JOIN incoming USING (portfolio_id, as_of)
"""


def sector_history_patch(
    spark: SparkSession, data_dir: str, as_of: date = PATCH_DATE
) -> DataFrame:
    """Return the sector histories with one date recomputed from the holdings report."""
    manual_history = history.get_manual_sector_history(
        _read_manual_history(spark, data_dir)
    )
    return history.patch_sectors(manual_history, read_holdings(spark, data_dir), as_of)


SECTOR_HISTORY_PATCH_SQL = f"""
WITH patch AS (
    SELECT portfolio_id, as_of, sector, {percent_sum_sql("active_weight")}::DOUBLE AS active_exposure
    FROM {HOLDING_LINES} SEMI JOIN {KEPT_SECTORS} USING (portfolio_id, as_of)
    WHERE as_of = '{PATCH_DATE}' GROUP BY ALL
)
SELECT *, true AS patched FROM patch
UNION ALL
SELECT *, false FROM {KEPT_SECTORS} ANTI JOIN patch USING (portfolio_id, as_of)
"""


def style_history_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the style history to one column per style and publish it as CSV for charting."""
    wide_df = history.pivot_style_history(
        history.get_manual_style_history(_read_manual_history(spark, data_dir))
    )
    return publish_csv(
        wide_df, new_scratch_path(spark, "style-chart"), PORTFOLIO_DATE_KEY
    )


STYLE_HISTORY_WIDE_SQL = f"""
SELECT portfolio_id, as_of, {_pivot_exposures_sql(STYLE_TO_COLUMN)}
FROM exposure_history WHERE history_kind = 'style' GROUP BY ALL
"""


def sector_history_wide(
    spark: SparkSession, data_dir: str, sectors: Sequence[str] = CHART_SECTORS
) -> DataFrame:
    """Pivot the sector history to one column per given sector and publish it as CSV for charting."""
    wide_df = history.pivot_sector_history(
        history.get_manual_sector_history(_read_manual_history(spark, data_dir)),
        sectors,
    )
    return publish_csv(
        wide_df, new_scratch_path(spark, "sector-chart"), PORTFOLIO_DATE_KEY
    )


SECTOR_HISTORY_WIDE_SQL = f"""
SELECT portfolio_id, as_of, {_pivot_exposures_sql(history.get_sector_column_names(CHART_SECTORS))},
       count(*) FILTER (item_name IS NULL OR item_name NOT IN {CHART_SECTORS}) AS unlisted_rows
FROM exposure_history WHERE history_kind = 'sector' GROUP BY ALL
"""


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month ends that are missing from each history and need a backfill."""
    return history.find_history_gaps(_read_manual_history(spark, data_dir))


HISTORY_GAPS_SQL = """
WITH dates AS (SELECT DISTINCT portfolio_id, history_kind, as_of FROM exposure_history),
calendar AS (
    SELECT portfolio_id, history_kind,
           last_day(unnest(generate_series(date_trunc('month', first), last, INTERVAL 1 MONTH)))
               AS month_end
    FROM (SELECT portfolio_id, history_kind, min(as_of) AS first, max(as_of) AS last
          FROM dates GROUP BY ALL)
)
SELECT portfolio_id, history_kind, month_end, max(as_of) AS last_known
FROM calendar JOIN dates USING (portfolio_id, history_kind)
WHERE as_of <= month_end GROUP BY 1, 2, 3 HAVING last_known < month_end
"""


def style_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each style exposure's drift from the portfolio's mean over the prior 12 months."""
    updates = history.build_style_history_rows(style_exposure_snapshot(spark, data_dir))
    manual_history = history.get_manual_style_history(
        _read_manual_history(spark, data_dir)
    )
    return drift.compute_style_drift(history.upsert_by_date(manual_history, updates))


STYLE_DRIFT_SQL = f"""
WITH dates AS (
    SELECT portfolio_id, as_of, style, avg(exposure) AS exposure FROM ({STYLE_HISTORY_UPSERT_SQL})
    WHERE style IS NOT NULL AND exposure IS NOT NULL GROUP BY ALL
)
SELECT d.portfolio_id, d.as_of, d.style, d.exposure, count(b.as_of)::INT AS baseline_dates,
       avg(b.exposure) AS baseline_mean, stddev_samp(b.exposure) AS baseline_sd,
       d.exposure - baseline_mean AS drift
FROM dates d
LEFT JOIN dates b ON b.portfolio_id = d.portfolio_id AND b.style = d.style
    AND date_diff('month', b.as_of, d.as_of) BETWEEN 1 AND 12
GROUP BY 1, 2, 3, 4
"""
