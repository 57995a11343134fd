"""Active weights by region and country, from each portfolio's flattened country tree."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.aggregates import exact_arithmetic_sql, total
from tiltbook.functions.cells import parse_percent_columns
from tiltbook.functions.literals import literal, format_sql_literals
from tiltbook.operators.reshape import align_with_prior_period
from tiltbook.skew import join_summary, unpartitioned
from tiltbook.terms import PORTFOLIO_DATE_KEY

# Matches the root, or a top-level region whose name contains only ASCII letters and spaces.
_TOP_LEVEL_PATH_PATTERN = r"^/[a-zA-Z ]*\z"


@dataclass(frozen=True)
class RegionRules:
    """Rules for mapping regions in the country tree to reporting regions.

    ``whole_regions`` are read from their region row and reported as one country under a new name.
    ``own_regions`` are countries that are reported as standalone regions.
    """

    whole_regions: Mapping[str, str] = field(default_factory=dict)
    own_regions: Sequence[str] = ()


REGION_RULES = RegionRules(
    whole_regions={"U.S.": "United States of America"}, own_regions=("China",)
)


def get_top_level_rows(country_rows: DataFrame) -> DataFrame:
    """Return region rows and their direct children, with ``region`` added and weights parsed.

    The first row of each export is assumed to be the grand total and is excluded.
    """
    top_level_rows = country_rows.filter(
        f"row_no != 0 AND parent_node RLIKE r'{_TOP_LEVEL_PATH_PATTERN}'"
    )
    region_sql = "if(parent_node = '/', asset_id, substring(parent_node, 2))"
    return parse_percent_columns(
        top_level_rows.selectExpr("*", f"{region_sql} AS region"),
        ["weight", "active_weight"],
    )


def add_country_names(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country`` by looking up ``asset_id`` as an alpha-3 code. Unmatched rows get null."""
    country_names = countries.selectExpr(
        "alpha3 AS asset_id", "trim(country_name) AS country"
    )
    return df.join(country_names, "asset_id", "left")


def apply_region_rules(df: DataFrame, rules: RegionRules = REGION_RULES) -> DataFrame:
    """Map ``region`` and ``country`` to the labels used in reports."""
    for region, display_name in rules.whole_regions.items():
        df = df.withColumns(
            {
                column: F.expr(
                    f"if(region = {literal(region)}, {literal(display_name)}, {column})"
                )
                for column in ("region", "country")
            }
        )
    if rules.own_regions:
        region_sql = f"if(country IN ({format_sql_literals(rules.own_regions)}), country, region)"
        df = df.withColumn("region", F.expr(region_sql))
    return df


def country_exposure(
    country_rows: DataFrame, countries: DataFrame, rules: RegionRules = REGION_RULES
) -> DataFrame:
    """Sum active weight per portfolio, date, region and country name.

    Region subtotals, unknown codes and rows missing either weight are excluded.
    """
    labelled_rows = apply_region_rules(
        add_country_names(get_top_level_rows(country_rows), countries), rules
    )
    return (
        labelled_rows.dropna(subset=["region", "country", "weight", "active_weight"])
        .groupBy(*PORTFOLIO_DATE_KEY, "region", "country")
        .agg(total("active_weight"))
    )


def compute_period_changes(exposure: DataFrame) -> DataFrame:
    """Compute each country's change in active weight since the portfolio's previous report date."""
    with_prior = align_with_prior_period(
        exposure, ["portfolio_id"], "as_of", ["region", "country"], "active_weight"
    )
    return with_prior.selectExpr(
        *PORTFOLIO_DATE_KEY,
        "region",
        "country",
        "prior_period AS prior_as_of",
        "coalesce(value, 0) AS active_weight",
        "coalesce(prior_value, 0) AS prior_weight",
        f"{exact_arithmetic_sql('coalesce(value, 0) - coalesce(prior_value, 0)')} AS weight_change",
        "movement",
    )


def find_unknown_codes(country_rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Find country codes missing from the lookup, with the weight dropped from the reports."""
    rows_with_code = get_top_level_rows(country_rows).filter(
        "parent_node != '/' AND asset_id IS NOT NULL"
    )
    unmatched_rows = rows_with_code.join(
        countries.selectExpr("alpha3 AS asset_id"), "asset_id", "left_anti"
    )
    return unmatched_rows.groupBy("as_of", F.expr("asset_id AS unknown_code")).agg(
        F.expr("count(*) AS line_count"),
        F.expr("count(DISTINCT portfolio_id) AS portfolio_count"),
        total("weight", "lost_weight", firmwide=True),
        total("abs(active_weight)", "gross_active_weight", firmwide=True),
    )


def roll_up_tree(country_rows: DataFrame) -> DataFrame:
    """Compare each inner node's stated weight with the sum of its descendant leaves.

    A row's path lists all of its ancestors, so neither recursion nor a prefix join is needed.
    """
    node_keys = [*PORTFOLIO_DATE_KEY, "node_path"]
    tree_rows = country_rows.filter(
        "asset_id IS NOT NULL AND startswith(parent_node, '/')"
    )
    nodes = parse_percent_columns(tree_rows, ["weight"]).selectExpr(
        *PORTFOLIO_DATE_KEY,
        "row_no",
        "weight",
        "parent_node",
        "concat(if(parent_node = '/', '', parent_node), '/', asset_id) AS node_path",
    )
    child_counts = nodes.groupBy(*PORTFOLIO_DATE_KEY, "parent_node").count()
    descendant_counts = (
        _explode_ancestors(child_counts)
        .groupBy(*node_keys)
        .agg(F.expr("sum(count) AS lines_below"))
    )
    # A blank name under the root has the same path as its parent, so it counts as its own child.
    is_inner = "coalesce(lines_below, 0) > int(node_path = parent_node)"
    classified_nodes = join_summary(
        nodes, descendant_counts, node_keys, "left"
    ).selectExpr("*", f"{is_inner} AS is_inner")
    leaf_totals_by_parent = (
        classified_nodes.filter("NOT is_inner")
        .groupBy(*PORTFOLIO_DATE_KEY, "parent_node")
        .agg(F.expr("count(*) AS leaves"), total("weight"))
    )
    subtree_totals = (
        _explode_ancestors(leaf_totals_by_parent)
        .groupBy(*node_keys)
        .agg(F.expr("sum(leaves) AS leaves"), total("weight", "summed"))
    )
    return join_summary(
        unpartitioned(classified_nodes.filter("is_inner")),
        subtree_totals,
        node_keys,
        "left",
    ).selectExpr(
        *PORTFOLIO_DATE_KEY,
        "row_no",
        "node_path",
        "coalesce(leaves, 0) AS leaf_count",
        "coalesce(summed, 0) AS leaf_weight",
        "weight AS stated_weight",
        f"{exact_arithmetic_sql('coalesce(summed, 0) - weight')} AS difference",
    )


def _explode_ancestors(df: DataFrame) -> DataFrame:
    ancestors_sql = """transform(
        split(substring(parent_node, 2), '/'),
        (_, i) -> substring_index(parent_node, '/', i + 2))"""
    return df.selectExpr("*", f"explode({ancestors_sql}) AS node_path")
