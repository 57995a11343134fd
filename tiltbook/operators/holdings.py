"""Holdings report transformations: asset row cleaning, stock selection and attribution matrix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.aggregates import exact_sum_sql, total
from tiltbook.functions.cells import parse_percent_columns
from tiltbook.functions.literals import literal
from tiltbook.operators.reshape import align_with_prior_period
from tiltbook.terms import HOLDINGS_PERCENT_COLUMNS, HOLDINGS_REPORT, PORTFOLIO_DATE_KEY

# Marker for total rows, default sector for unclassified rows, and holding status values.
TOTAL_MARKER = "Total"
UNCLASSIFIED_SECTOR = "Cash & Others"
HELD = "Bmk Stock Held"
NOT_HELD = "Bmk Stock Not Held"
OUT_OF_BENCHMARK = "Out of Bmk Stock"

_MATRIX_COLUMNS = (
    "active_weight",
    "country_contrib",
    "industry_contrib",
    "style_contrib",
    "specific_contrib",
)
_INTERNATIONAL_COLUMNS = ("currency_contrib", "world_contrib")


def is_asset_row_sql(total_mark: str = TOTAL_MARKER) -> str:
    """Return a SQL predicate matching non-null asset names that do not contain ``total_mark``.

    Exports identify totals only by name, so a real asset whose name contains the marker is also
    excluded.
    """
    return f"NOT contains(asset_name, {literal(total_mark)})"


def filter_asset_rows(
    asset_rows: DataFrame, report: str = HOLDINGS_REPORT, total_mark: str = TOTAL_MARKER
) -> DataFrame:
    """Return the rows of one report, excluding totals and rows with a null asset name."""
    return asset_rows.filter(
        f"report = {literal(report)} AND {is_asset_row_sql(total_mark)}"
    )


def holding_status() -> Column:
    """Classify an asset as out of benchmark, not held or held, in that order of precedence.

    A null period count is not treated as 0.
    """
    return F.expr(f"""CASE WHEN periods_in_benchmark = 0 THEN '{OUT_OF_BENCHMARK}'
                 WHEN periods_in_portfolio = 0 THEN '{NOT_HELD}'
                 ELSE '{HELD}' END""")


def clean_holdings(asset_rows: DataFrame, total_mark: str = TOTAL_MARKER) -> DataFrame:
    """Return holdings asset rows with percentages parsed, null sectors filled and a ``status``."""
    assets_df = filter_asset_rows(asset_rows, HOLDINGS_REPORT, total_mark).selectExpr(
        *PORTFOLIO_DATE_KEY,
        "row_no",
        "asset_id",
        "asset_name",
        f"coalesce(sector, '{UNCLASSIFIED_SECTOR}') AS sector",
        "periods_in_portfolio",
        "periods_in_benchmark",
        *HOLDINGS_PERCENT_COLUMNS,
    )
    return parse_percent_columns(assets_df, HOLDINGS_PERCENT_COLUMNS).withColumn(
        "status", holding_status()
    )


def get_held_assets(asset_rows: DataFrame) -> DataFrame:
    """Return the IDs of the stocks each portfolio held, without deduplicating.

    Cash is excluded by its null sector.
    """
    is_held = "periods_in_portfolio > 0 AND sector IS NOT NULL AND asset_id IS NOT NULL"
    return (
        filter_asset_rows(asset_rows)
        .filter(is_held)
        .select(*PORTFOLIO_DATE_KEY, "asset_id")
    )


def stock_selection(holdings: DataFrame) -> DataFrame:
    """Sum stock-specific return by sector and holding status. Supports streaming input."""
    return holdings.groupBy(*PORTFOLIO_DATE_KEY, "sector").agg(
        F.expr("count(*) AS line_count"),
        total("specific_contrib", "held", where=f"status = '{HELD}'"),
        total("specific_contrib", "not_held", where=f"status = '{NOT_HELD}'"),
        total(
            "specific_contrib",
            "out_of_benchmark",
            where=f"status = '{OUT_OF_BENCHMARK}'",
        ),
        total("specific_contrib", "grand_total"),
    )


def build_attribution_matrix(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Aggregate active weight and each source of active return by sector.

    Currency and world contributions are null for domestic portfolios.
    """
    sector_totals_df = holdings.groupBy(*PORTFOLIO_DATE_KEY, "sector").agg(
        *map(total, _MATRIX_COLUMNS + _INTERNATIONAL_COLUMNS),
        total("active_contrib", "total_active"),
    )
    domestic_df = portfolios.filter("profile = 'domestic'").selectExpr(
        "portfolio_id", "true AS domestic"
    )
    return sector_totals_df.join(domestic_df, "portfolio_id", "left").selectExpr(
        *PORTFOLIO_DATE_KEY,
        "sector",
        *_MATRIX_COLUMNS,
        *(f"if(domestic, NULL, {name}) AS {name}" for name in _INTERNATIONAL_COLUMNS),
        "total_active",
    )


def compute_turnover(holdings: DataFrame) -> DataFrame:
    """Compute each portfolio's entries, exits and one-way turnover since its prior report date."""
    weights_df = (
        holdings.filter("asset_id IS NOT NULL")
        .groupBy(*PORTFOLIO_DATE_KEY, "asset_id")
        .agg(total("portfolio_weight", "weight"))
        .filter("weight > 0")
    )
    aligned_df = align_with_prior_period(
        weights_df, ["portfolio_id"], "as_of", ["asset_id"], "weight"
    )
    traded_weight_sql = exact_sum_sql(
        "abs(coalesce(value, 0) - coalesce(prior_value, 0))"
    )
    return aligned_df.groupBy(
        *PORTFOLIO_DATE_KEY, F.expr("prior_period AS prior_as_of")
    ).agg(
        F.expr("count_if(movement = 'entered') AS entered"),
        F.expr("count_if(movement = 'exited') AS exited"),
        F.expr("count_if(movement = 'kept') AS kept"),
        F.expr(f"{traded_weight_sql} / 2 AS turnover"),
    )
