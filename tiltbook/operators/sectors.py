"""Sector positioning, restatement diffs and the combined sector metrics page."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.aggregates import exact_sum_sql
from tiltbook.functions.cells import parse_percent_columns
from tiltbook.operators.factors import INDUSTRY
from tiltbook.operators.reshape import align_with_prior_period
from tiltbook.terms import PORTFOLIO_DATE_KEY, SECTOR_PERCENT_COLUMNS

_PAGE_METRICS = (
    "active_exposure",
    "average_active_weight",
    "selection",
    "total_active",
    "industry_return",
    "industry_risk",
)


def sector_positioning(delivered: DataFrame) -> DataFrame:
    """Return portfolio, benchmark and active exposure by sector. Expects one delivery per export."""
    sectors_df = delivered.selectExpr(
        *PORTFOLIO_DATE_KEY, "row_no", "sector", *SECTOR_PERCENT_COLUMNS
    )
    return parse_percent_columns(sectors_df, SECTOR_PERCENT_COLUMNS)


def diff_restatements(sector_rows: DataFrame) -> DataFrame:
    """Return the sectors added, removed or changed between consecutive deliveries."""
    exposures_df = (
        parse_percent_columns(sector_rows, ["active_exposure"])
        .groupBy(*PORTFOLIO_DATE_KEY, "exported_at", "sector")
        .agg(F.expr("min_by(active_exposure, row_no) AS exposure"))
    )
    # Filter null sectors after aligning, so a delivery with only null sectors is still compared.
    aligned_df = align_with_prior_period(
        exposures_df, PORTFOLIO_DATE_KEY, "exported_at", ["sector"], "exposure"
    )
    is_changed = (
        "sector IS NOT NULL AND (movement != 'kept' OR NOT value <=> prior_value)"
    )
    return aligned_df.filter(is_changed).selectExpr(
        *PORTFOLIO_DATE_KEY,
        "exported_at",
        "sector",
        """CASE movement WHEN 'entered' THEN 'added' WHEN 'exited' THEN 'removed'
                         ELSE 'changed' END AS change_kind""",
        "prior_value AS old_exposure",
        "value AS new_exposure",
    )


def build_sector_page(
    positioning: DataFrame, holdings: DataFrame, factor_rows: DataFrame
) -> DataFrame:
    """Combine positioning, holdings attribution and industry attribution by sector.

    The three sources are unioned and aggregated once, which avoids joins and row fan-out.
    """
    industries_df = factor_rows.filter(f"""parent_node = '{INDUSTRY.parent_node}'
            AND report IN ('{INDUSTRY.return_report}', '{INDUSTRY.risk_report}')""")
    source_dfs = [
        positioning.selectExpr(*PORTFOLIO_DATE_KEY, "sector", "active_exposure"),
        holdings.selectExpr(
            *PORTFOLIO_DATE_KEY,
            "sector",
            "active_weight AS average_active_weight",
            "specific_contrib AS selection",
            "active_contrib AS total_active",
        ),
        parse_percent_columns(industries_df, ["contribution"]).selectExpr(
            *PORTFOLIO_DATE_KEY,
            "factor AS sector",
            f"if(report = '{INDUSTRY.return_report}', contribution, NULL) AS industry_return",
            f"if(report = '{INDUSTRY.risk_report}', contribution, NULL) AS industry_risk",
        ),
    ]
    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    )
    return (
        unioned_df.filter("sector IS NOT NULL")
        .groupBy(*PORTFOLIO_DATE_KEY, "sector")
        .agg(*(F.expr(f"{exact_sum_sql(name)} AS {name}") for name in _PAGE_METRICS))
    )
