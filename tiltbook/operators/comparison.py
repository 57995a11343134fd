"""Country tables for a benchmark's portfolios, aligned to the same rows and sorted for display.

A table has at most one row per listed region and country name in the lookup. This bound is
independent of the number of portfolios, so a table's labels can safely be collected into a single
array or map.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.aggregates import exact_arithmetic_sql, total
from tiltbook.functions.csv_text import format_csv_line_sql
from tiltbook.functions.literals import literal, format_sql_literals
from tiltbook.operators.ranking import assign_sheet_positions
from tiltbook.skew import join_summary

# Regions included in reports, in display order. All other regions are excluded.
REGION_ORDER = (
    "United States of America",
    "China",
    "Developed Asia",
    "Emerging Markets",
    "Europe",
    "Others",
    "Canada",
)

MEMBERS_PER_SHEET = 20

SHEET_KEYS = ("benchmark_name", "sheet_no")
_SHEET_ROW_KEYS = (*SHEET_KEYS, "sort_no", "region", "country", "is_subtotal")


def filter_regions(
    exposure: DataFrame, regions: Sequence[str] = REGION_ORDER
) -> DataFrame:
    """Keep only the rows whose region is in ``regions``."""
    return exposure.filter(f"region IN ({format_sql_literals(regions)})")


def add_region_subtotals(
    df: DataFrame,
    group_keys: Sequence[str],
    measures: Sequence[str],
    regions: Sequence[str] = REGION_ORDER,
) -> DataFrame:
    """Add a subtotal row per listed region to each group, and number its rows as ``sort_no``.

    Rows are ordered by region, subtotal first, then by country. Subtotal rows use the region name
    as their ``country``.
    """
    # Groups are small, so one shuffle on the group keys serves both the aggregation and the window.
    exploded = (
        filter_regions(df, regions)
        .repartition(*group_keys)
        .selectExpr("*", "explode(array(true, false)) AS is_subtotal")
    )
    country_label = F.expr("if(is_subtotal, region, country) AS country")
    aggregated = exploded.groupBy(
        *group_keys, "region", country_label, "is_subtotal"
    ).agg(*map(total, measures))
    order_by = f"array_position(array({format_sql_literals(regions)}), region), is_subtotal DESC, country"
    sort_no_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY {order_by})"
    )
    return aggregated.selectExpr(
        *group_keys,
        f"{sort_no_sql} AS sort_no",
        "region",
        "country",
        "is_subtotal",
        *measures,
    )


def build_country_matrix(
    exposure: DataFrame, assignments: DataFrame, regions: Sequence[str] = REGION_ORDER
) -> DataFrame:
    """Align a benchmark's members to the same countries per date, with null for missing weights."""
    weight_maps = _collect_measures(
        filter_regions(exposure, regions), ["portfolio_id", "as_of"], ["active_weight"]
    )
    members = weight_maps.join(
        assignments.select("portfolio_id", "benchmark_name"), "portfolio_id"
    )
    return _align_to_group_labels(members, ["benchmark_name", "as_of"]).select(
        "benchmark_name", "portfolio_id", "as_of", "region", "country", "active_weight"
    )


def get_keys_on_all_dates(
    df: DataFrame, dates: Sequence[date], keys: Sequence[str]
) -> DataFrame:
    """Return the distinct ``keys`` that have rows on every date in ``dates``."""
    return (
        df.filter(f"as_of IN ({format_sql_literals(dates)})")
        .groupBy(*keys)
        .agg(
            F.expr(" AND ".join(f"any(as_of = {literal(d)})" for d in dates)).alias(
                "on_all"
            )
        )
        .filter("on_all")
        .select(*keys)
    )


def compare_dates(
    exposure: DataFrame,
    assignments: DataFrame,
    as_of: date,
    prior_as_of: date,
    regions: Sequence[str] = REGION_ORDER,
) -> DataFrame:
    """Compute each member's active weights and their change since ``prior_as_of``, with subtotals.

    Every portfolio in ``assignments`` gets a row for each country that any member of its benchmark
    has on either date. Missing weights are treated as 0.
    """
    is_current = f"as_of = {literal(as_of)}"
    is_prior = f"as_of = {literal(prior_as_of)}"
    measures = ["active_weight", "weight_change"]
    changes = (
        filter_regions(exposure, regions)
        .filter(f"{is_current} OR {is_prior}")
        .repartition("portfolio_id")
        .groupBy("portfolio_id", "region", "country")
        .agg(
            total("active_weight", where=is_current),
            total("active_weight", "prior", where=is_prior),
        )
        .selectExpr(
            "*", f"{exact_arithmetic_sql('active_weight - prior')} AS weight_change"
        )
    )
    members = assignments.select("portfolio_id", "benchmark_name").join(
        _collect_measures(changes, ["portfolio_id"], measures), "portfolio_id", "left"
    )
    group_keys = ["benchmark_name", "portfolio_id"]
    with_subtotals = add_region_subtotals(
        _align_to_group_labels(members, ["benchmark_name"]),
        group_keys,
        measures,
        regions,
    )
    return with_subtotals.selectExpr(
        *group_keys, "region", "country", "is_subtotal", "sort_no", *measures
    )


def comparison_sheets(
    comparison: DataFrame,
    portfolios: DataFrame,
    members_per_sheet: int = MEMBERS_PER_SHEET,
) -> DataFrame:
    """Split the comparison into sheets with one row per country and a ``members`` array.

    Members are sorted by name. Large benchmarks are paginated across sheets, so row size stays
    bounded regardless of the number of portfolios.
    """
    members = comparison.filter("sort_no = 1").join(portfolios, "portfolio_id")
    positions = assign_sheet_positions(members, ["benchmark_name"], members_per_sheet)
    with_positions = comparison.join(positions, ["benchmark_name", "portfolio_id"])
    member_struct = (
        "struct(position, title, portfolio_id, active_weight, weight_change)"
    )
    return with_positions.groupBy(*_SHEET_ROW_KEYS).agg(
        F.expr(f"sort_array(collect_list({member_struct})) AS members")
    )


def pivot_comparison_sheets(
    sheets: DataFrame, members_per_sheet: int = MEMBERS_PER_SHEET
) -> DataFrame:
    """Pivot sheets to wide format, with title, weight and change columns per member position."""
    prefix_to_field = {
        "member": "title",
        "weight": "active_weight",
        "change": "weight_change",
    }
    columns = (
        f"get(members, {position}).{field} AS {prefix}_{position + 1:02d}"
        for position in range(members_per_sheet)
        for prefix, field in prefix_to_field.items()
    )
    return sheets.selectExpr(*_SHEET_ROW_KEYS, *columns)


def format_comparison_lines(sheets: DataFrame) -> DataFrame:
    """Format CSV lines for ``write_sheets``, with ``<member>`` and ``<member> Change`` headers."""
    titles_sql = (
        "flatten(transform(members, m -> array(m.title, concat(m.title, ' Change'))))"
    )
    values_sql = (
        "flatten(transform(members, m -> array(m.active_weight, m.weight_change)))"
    )
    header = sheets.filter("sort_no = 1").selectExpr(
        *SHEET_KEYS,
        "0 AS line_no",
        f"array('Region', 'Country') || {titles_sql} AS cells",
    )
    body = sheets.selectExpr(
        *SHEET_KEYS,
        "sort_no AS line_no",
        f"array(region, country) || CAST({values_sql} AS array<string>) AS cells",
    )
    return header.unionByName(body).withColumn(
        "line", F.expr(format_csv_line_sql("cells"))
    )


def _collect_measures(
    df: DataFrame, group_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Collect each group's measures into a ``figures`` map keyed by region and country."""
    map_entry = f"struct(struct(region, country), struct({', '.join(measures)}))"
    return df.groupBy(*group_keys).agg(
        F.expr(f"map_from_entries(collect_list({map_entry})) AS figures")
    )


def _align_to_group_labels(members: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Expand each member to one row per group label. Map lookups avoid joining the full grid."""
    labels = (
        members.selectExpr(*group_keys, "explode(map_keys(figures)) AS label")
        .groupBy(*group_keys)
        .agg(F.expr("collect_set(label) AS labels"))
    )
    grid = join_summary(members, labels, group_keys).selectExpr(
        "*", "explode(labels) AS label"
    )
    return grid.selectExpr("*", "figures[label] AS own").selectExpr(
        "* EXCEPT (figures, labels, label, own)", "label.*", "own.*"
    )
