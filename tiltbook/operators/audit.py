"""Data quality checks for unparseable values and consistency within and across exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.aggregates import exact_arithmetic_sql, exact_sum_sql, total
from tiltbook.functions.cells import parse_percent, parse_percent_columns
from tiltbook.functions.literals import format_sql_literals
from tiltbook.operators.daily import get_dated_rows
from tiltbook.operators.holdings import TOTAL_MARKER, clean_holdings, is_asset_row_sql
from tiltbook.operators.ranking import top_n_per_group
from tiltbook.operators.reshape import unpivot
from tiltbook.operators.scorecard import extract_headline_metrics
from tiltbook.terms import (
    DAILY_CONTRIBUTION_REPORT,
    EXPORT_KEY,
    HOLDINGS_PERCENT_COLUMNS,
    HOLDINGS_REPORT,
    LOT_PERCENT_COLUMNS,
    LOTS_REPORT,
    PORTFOLIO_DATE_KEY,
)

# Absolute tolerances, as fractions, that allow for rounding in the exports.
SUBTOTAL_TOLERANCE = 0.0001
RETURN_TOLERANCE = 0.0005

_AUDITED_CELL_FILTER = f"""report = '{HOLDINGS_REPORT}'
    OR (report = '{LOTS_REPORT}' AND column_name IN ({format_sql_literals(LOT_PERCENT_COLUMNS)}))"""


def find_unparseable_cells(
    asset_rows: DataFrame, id_columns: Sequence[str] = EXPORT_KEY
) -> DataFrame:
    """Return the non-null percent cells in the holdings and lots reports that fail to parse."""
    columns = {name: name for name in HOLDINGS_PERCENT_COLUMNS}
    cells = unpivot(
        asset_rows, [*id_columns, "row_no"], columns, "column_name", "cell_text"
    )
    audited_cells = cells.filter(f"cell_text IS NOT NULL AND ({_AUDITED_CELL_FILTER})")
    return audited_cells.filter(F.isnull(parse_percent("cell_text")))


def count_percent_cells(
    asset_rows: DataFrame, unparseable_cells: DataFrame
) -> DataFrame:
    """Count null, percent, plain numeric and unparseable cells per date, report and column.

    ``unparseable_cells`` is the output of ``find_unparseable_cells``. Subtracting its counts from
    the overall counts avoids parsing the numbers a second time.
    """
    group_keys = ["as_of", "report", "column_name"]
    count_structs = ", ".join(
        f"""struct('{name}' AS column_name, count_if({name} IS NULL) AS null_cells,
                   count_if(contains({name}, '%')) AS signed,
                   count_if(NOT contains({name}, '%')) AS unsigned)"""
        for name in HOLDINGS_PERCENT_COLUMNS
    )
    cell_counts = (
        asset_rows.groupBy("as_of", "report")
        .agg(F.expr(f"array({count_structs}) AS tallies"))
        .selectExpr("as_of", "report", "inline(tallies)")
        .filter(_AUDITED_CELL_FILTER)
    )
    unparseable_counts = unparseable_cells.groupBy(*group_keys).agg(
        F.expr("count_if(contains(cell_text, '%')) AS bad_signed"),
        F.expr("count_if(NOT contains(cell_text, '%')) AS bad_unsigned"),
        F.expr("count(DISTINCT portfolio_id) AS portfolios"),
    )
    return cell_counts.join(unparseable_counts, group_keys, "left").selectExpr(
        *group_keys,
        "null_cells",
        "signed - coalesce(bad_signed, 0) AS percent_cells",
        "unsigned - coalesce(bad_unsigned, 0) AS bare_cells",
        "coalesce(bad_signed + bad_unsigned, 0) AS unreadable_cells",
        "coalesce(portfolios, 0) AS portfolios_affected",
    )


def reconcile_subtotals(asset_rows: DataFrame) -> DataFrame:
    """Compare each sector subtotal in the holdings report with the sum of its asset rows."""
    sector_rows = asset_rows.filter(
        f"report = '{HOLDINGS_REPORT}' AND sector IS NOT NULL"
    ).selectExpr(
        "*",
        f"asset_name = concat(sector, ' {TOTAL_MARKER}') AS is_subtotal",
        f"{is_asset_row_sql()} AS is_asset",
    )
    sector_totals = (
        parse_percent_columns(sector_rows, ["active_contrib"])
        .groupBy(*PORTFOLIO_DATE_KEY, "sector")
        .agg(
            F.expr("any(is_subtotal) AS has_subtotal"),
            F.expr("count_if(is_asset) AS asset_lines"),
            total("active_contrib", "stated", where="is_subtotal"),
            total("active_contrib", "computed", where="is_asset"),
        )
    )
    difference_sql = exact_arithmetic_sql("computed - stated")
    return sector_totals.filter("has_subtotal").selectExpr(
        "* EXCEPT (has_subtotal)",
        f"{difference_sql} AS difference",
        f"abs({difference_sql}) > {SUBTOTAL_TOLERANCE} AS is_break",
    )


def find_misclassified_totals(asset_rows: DataFrame) -> DataFrame:
    """Find assets that cleaning drops as total rows, with the weight and contribution lost.

    These rows have an asset ID and a name that contains ``TOTAL_MARKER`` but does not match a
    grand total or sector subtotal label.
    """
    total_labels = f"'{TOTAL_MARKER}', concat_ws(' ', sector, '{TOTAL_MARKER}')"
    misclassified_rows = asset_rows.filter(
        f"""report = '{HOLDINGS_REPORT}' AND asset_id IS NOT NULL
            AND NOT ({is_asset_row_sql()}) AND trim(asset_name) NOT IN ({total_labels})"""
    )
    return (
        parse_percent_columns(
            misclassified_rows, ["portfolio_weight", "active_contrib"]
        )
        .groupBy("as_of", "asset_id", "asset_name")
        .agg(
            F.expr("count(DISTINCT portfolio_id) AS portfolio_count"),
            total("portfolio_weight", "lost_weight", firmwide=True),
            total("active_contrib", "lost_contrib", firmwide=True),
        )
    )


def reconcile_active_return(
    asset_rows: DataFrame, summary_rows: DataFrame, daily_rows: DataFrame
) -> DataFrame:
    """Compare year-to-date active return across holdings, return table and daily decomposition."""
    keys = list(PORTFOLIO_DATE_KEY)
    holdings_returns = (
        clean_holdings(asset_rows)
        .groupBy(*keys)
        .agg(F.expr(f"{exact_sum_sql('active_contrib')} AS from_holdings"))
    )
    summary_returns = extract_headline_metrics(summary_rows).selectExpr(
        *keys, "active_return AS from_return_table"
    )
    dated_rows = get_dated_rows(daily_rows, DAILY_CONTRIBUTION_REPORT)
    cumulative_returns = top_n_per_group(
        dated_rows, keys, "obs_date DESC, row_no DESC"
    ).select(*keys, parse_percent("active_cum").alias("from_daily"))
    non_null_returns_sql = (
        "array_compact(array(from_holdings, from_return_table, from_daily))"
    )
    spread_sql = exact_arithmetic_sql("array_max(figures) - array_min(figures)")
    return (
        holdings_returns.join(summary_returns, keys, "full")
        .join(cumulative_returns, keys, "full")
        .selectExpr("*", f"{non_null_returns_sql} AS figures")
        .filter("size(figures) > 0")
        .selectExpr(
            "* EXCEPT (figures)",
            f"if(size(figures) > 1, {spread_sql}, NULL) AS spread",
        )
        .selectExpr("*", f"coalesce(spread > {RETURN_TOLERANCE}, false) AS is_break")
    )
