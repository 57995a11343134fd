"""Rank the top and bottom assets by contribution to active return."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.aggregates import total
from tiltbook.functions.cells import parse_percent_columns
from tiltbook.functions.months import month_number
from tiltbook.operators.holdings import filter_asset_rows
from tiltbook.operators.ranking import top_n_per_group
from tiltbook.terms import LOT_PERCENT_COLUMNS, LOTS_REPORT, PORTFOLIO_DATE_KEY

CASH_SECTOR = "Cash"
DEFAULT_TOP_N = 10

_ASSET_KEYS = ("asset_id", "asset_name", "sector")


def get_stock_lots(asset_rows: DataFrame) -> DataFrame:
    """Return non-cash lots with an asset ID, name and sector, parsing percentages to fractions."""
    lots = filter_asset_rows(asset_rows, LOTS_REPORT)
    stocks = lots.filter(f"asset_id IS NOT NULL AND sector != '{CASH_SECTOR}'")
    return parse_percent_columns(stocks, LOT_PERCENT_COLUMNS)


def asset_contributions(asset_rows: DataFrame) -> DataFrame:
    """Aggregate lots to one row per portfolio, date and asset."""
    return (
        get_stock_lots(asset_rows)
        .groupBy(*PORTFOLIO_DATE_KEY, *_ASSET_KEYS)
        .agg(
            F.expr("coalesce(sum(periods_in_portfolio), 0) AS periods_in_portfolio"),
            F.expr("coalesce(sum(periods_in_benchmark), 0) AS periods_in_benchmark"),
            total("active_weight"),
            total("specific_contrib", "selection"),
            total("active_contrib", "total_contrib"),
        )
    )


def top_contributors(contributions: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the highest contributions per portfolio and date, even if they are negative."""
    return _rank_contributions(contributions, "total_contrib DESC", top_n)


def get_bottom_contributors(
    contributions: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the lowest contributions per portfolio and date, ranked worst first."""
    return _rank_contributions(contributions, "total_contrib", top_n)


def firmwide_contributors(
    asset_rows: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Each date's top and bottom assets, summed over all portfolios with equal weight.

    Holders are counted only for the assets that make a list, so lots are never shuffled in full.
    """
    lots = get_stock_lots(asset_rows)
    asset_date_keys = ["as_of", "asset_id"]
    asset_totals = lots.groupBy(*asset_date_keys).agg(
        total("active_contrib", "total_contrib", firmwide=True)
    )
    # Safe to broadcast: at most 2 * top_n rows per date, for any number of portfolios and assets.
    ranked = F.broadcast(
        _rank_top_and_bottom(asset_totals, ["as_of"], ["asset_id"], top_n)
    )
    return (
        lots.join(ranked, asset_date_keys)
        .groupBy("as_of", "side", "rank_no", "asset_id")
        .agg(
            F.expr("max(asset_name) AS asset_name"),
            F.expr("count(DISTINCT portfolio_id) AS portfolio_count"),
            total("specific_contrib", "selection", firmwide=True),
            total("active_contrib", "total_contrib", firmwide=True),
        )
    )


def find_contributor_streaks(
    contributions: DataFrame, min_months: int = 3, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Find runs of at least ``min_months`` consecutive months in a portfolio's top or bottom N."""
    streak_keys = ("portfolio_id", "side", "asset_id")
    ranked = _rank_top_and_bottom(contributions, PORTFOLIO_DATE_KEY, _ASSET_KEYS, top_n)
    # Gaps and islands: the month number minus its dense rank is constant within a run.
    run_id_sql = f"month - dense_rank() OVER (PARTITION BY {', '.join(streak_keys)} ORDER BY month)"
    return (
        ranked.withColumn("month", month_number("as_of"))
        .selectExpr("*", f"{run_id_sql} AS run")
        .groupBy(*streak_keys, "run")
        .agg(
            F.expr("min(as_of) AS first_as_of"),
            F.expr("max(as_of) AS last_as_of"),
            F.expr("max(month) - min(month) + 1 AS month_count"),
            F.expr("min(rank_no) AS best_rank"),
        )
        .filter(f"month_count >= {min_months}")
        .drop("run")
    )


def _rank_contributions(
    contributions: DataFrame, order_by: str, top_n: int
) -> DataFrame:
    ranked = top_n_per_group(
        contributions, PORTFOLIO_DATE_KEY, ", ".join([order_by, *_ASSET_KEYS]), top_n
    )
    return ranked.selectExpr(
        *PORTFOLIO_DATE_KEY, "rank_no", "* EXCEPT (portfolio_id, as_of, rank_no)"
    )


def _rank_top_and_bottom(
    contributions: DataFrame,
    group_keys: Sequence[str],
    tiebreakers: Sequence[str],
    top_n: int,
) -> DataFrame:
    """Rank the top and bottom contributors in a single pass, labelled by the ``side`` column."""
    with_side = contributions.selectExpr("*", "explode(array('top', 'bottom')) AS side")
    order_by = ", ".join(
        ["if(side = 'top', -total_contrib, total_contrib)", *tiebreakers]
    )
    return top_n_per_group(with_side, [*group_keys, "side"], order_by, top_n)
