"""Asset-level and portfolio-level style exposures. Portfolio-level rows have a null asset name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.terms import (
    ACTIVE_STYLE_REPORT,
    EXPORT_KEY,
    PORTFOLIO_DATE_KEY,
    STYLE_COLUMNS,
    STYLE_REPORT,
)


def asset_exposures(style_rows: DataFrame) -> DataFrame:
    """Return all rows of both exposure reports without asset IDs. Expects one delivery per export."""
    exposures_df = style_rows.filter(
        f"report IN ('{STYLE_REPORT}', '{ACTIVE_STYLE_REPORT}')"
    )
    return exposures_df.selectExpr(*EXPORT_KEY, "row_no", "asset_name", *STYLE_COLUMNS)


def get_portfolio_level_rows(style_rows: DataFrame) -> DataFrame:
    """Return the portfolio-level rows of the style report. A delivery may have zero or more."""
    return style_rows.filter(f"report = '{STYLE_REPORT}' AND asset_name IS NULL")


def build_style_snapshot(style_rows: DataFrame) -> DataFrame:
    """Return portfolio-level exposures by portfolio and date. Expects one delivery per export."""
    return get_portfolio_level_rows(style_rows).selectExpr(
        *PORTFOLIO_DATE_KEY, "row_no", *STYLE_COLUMNS
    )


def build_style_vectors(style_rows: DataFrame) -> DataFrame:
    """Return at most one complete exposure vector per portfolio and date.

    A single aggregation selects the first portfolio-level row of the latest delivery. The row is
    dropped if any exposure is missing.
    """
    row_sql = f"struct(asset_name IS NULL AS is_own, {', '.join(STYLE_COLUMNS)})"
    sort_key_sql = "struct(exported_at, asset_name IS NULL, -row_no)"
    return (
        style_rows.filter(f"report = '{STYLE_REPORT}'")
        .groupBy(*PORTFOLIO_DATE_KEY)
        .agg(F.expr(f"max_by({row_sql}, {sort_key_sql}) AS line"))
        .selectExpr(*PORTFOLIO_DATE_KEY, "line.*")
        .filter("is_own")
        .drop("is_own")
        .dropna(subset=STYLE_COLUMNS)
    )
