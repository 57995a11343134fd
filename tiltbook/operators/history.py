"""Style and sector histories in long format: one row per portfolio, date and style or sector."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.aggregates import total
from tiltbook.functions.literals import literal, format_sql_literals
from tiltbook.functions.months import month_ends
from tiltbook.operators.reshape import build_pivot_aggregates, unpivot
from tiltbook.skew import join_summary
from tiltbook.terms import PORTFOLIO_DATE_KEY, STYLE_TO_COLUMN


def get_manual_style_history(exposure_history: DataFrame) -> DataFrame:
    """Return the style rows of the manually maintained history."""
    style_rows = exposure_history.filter("history_kind = 'style'")
    return style_rows.selectExpr(*PORTFOLIO_DATE_KEY, "item_name AS style", "exposure")


def get_manual_sector_history(exposure_history: DataFrame) -> DataFrame:
    """Return the sector rows of the manually maintained history."""
    sector_rows = exposure_history.filter("history_kind = 'sector'")
    return sector_rows.selectExpr(
        *PORTFOLIO_DATE_KEY, "item_name AS sector", "exposure AS active_exposure"
    )


def build_style_history_rows(snapshot: DataFrame) -> DataFrame:
    """Unpivot each style snapshot row into eight history rows, one per style."""
    return unpivot(snapshot, PORTFOLIO_DATE_KEY, STYLE_TO_COLUMN, "style", "exposure")


def build_sector_history_rows(
    positioning: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Build history rows from sector positioning for portfolios with ``sector_history`` enabled."""
    tracked_rows = positioning.join(
        portfolios.filter("sector_history"), "portfolio_id", "left_semi"
    )
    return tracked_rows.select(*PORTFOLIO_DATE_KEY, "sector", "active_exposure")


def upsert_by_date(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the history, replacing all rows of a matching portfolio and date."""
    update_keys = updates.select(*PORTFOLIO_DATE_KEY).distinct()
    return join_summary(
        history, update_keys, PORTFOLIO_DATE_KEY, "left_anti"
    ).unionByName(updates)


def patch_sectors(history: DataFrame, holdings: DataFrame, as_of: date) -> DataFrame:
    """Overwrite one date of the sector history with active weights summed from the holdings.

    Only portfolios with both history and holdings on that date are updated and marked ``patched``.
    """
    date_filter = f"as_of = {literal(as_of)}"
    sector_weights = (
        holdings.filter(date_filter)
        .groupBy(*PORTFOLIO_DATE_KEY, "sector")
        .agg(total("active_weight", "active_exposure"))
    )
    existing_keys = history.filter(date_filter).select(*PORTFOLIO_DATE_KEY).distinct()
    updates = sector_weights.join(existing_keys, list(PORTFOLIO_DATE_KEY))
    return upsert_by_date(
        history.selectExpr("*", "false AS patched"),
        updates.selectExpr("*", "true AS patched"),
    )


def pivot_style_history(history: DataFrame) -> DataFrame:
    """Pivot the style history to one column per style."""
    return history.groupBy(*PORTFOLIO_DATE_KEY).agg(
        *build_pivot_aggregates("style", "exposure", STYLE_TO_COLUMN)
    )


def get_sector_column_names(sectors: Sequence[str]) -> dict[str, str]:
    """Map each sector to a column name, e.g. ``Food, Drink`` to ``food_drink_weight``."""
    columns = {
        name: "_".join([*re.findall(r"\w+", name.lower()), "weight"])
        for name in sectors
    }
    if len(set(columns.values())) < len(sectors):
        raise ValueError(f"Some of these sectors would share a column: {list(sectors)}")
    return columns


def pivot_sector_history(history: DataFrame, sectors: Sequence[str]) -> DataFrame:
    """Pivot the sector history to one column per listed sector, plus a count of unlisted rows."""
    return history.groupBy(*PORTFOLIO_DATE_KEY).agg(
        *build_pivot_aggregates(
            "sector", "active_exposure", get_sector_column_names(sectors)
        ),
        F.expr(
            f"count_if((sector IN ({format_sql_literals(sectors)})) IS NOT TRUE) AS unlisted_rows"
        ),
    )


def find_history_gaps(exposure_history: DataFrame) -> DataFrame:
    """Find the month ends missing from each history, from its first month through its last."""
    series_keys = ("portfolio_id", "history_kind")
    next_date_sql = (
        f"lead(as_of) OVER (PARTITION BY {', '.join(series_keys)} ORDER BY as_of)"
    )
    intervals = (
        exposure_history.select(*series_keys, "as_of")
        .distinct()
        .selectExpr(
            *series_keys,
            "as_of",
            f"coalesce({next_date_sql}, last_day(as_of) + 1) AS resumes",
        )
    )
    return (
        intervals.withColumn("month_end", F.explode(month_ends("as_of", "resumes")))
        .filter("month_end > as_of AND month_end < resumes")
        .selectExpr(*series_keys, "month_end", "as_of AS last_known")
    )
