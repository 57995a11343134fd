"""Tests for country exposure, date comparisons and the country tree, using hand-computed cases."""

from datetime import date

import pytest

from tests.support import AS_OF, values
from tiltbook.operators import comparison, countries
from tiltbook.operators.benchmarks import assign_benchmarks

PRIOR_AS_OF = date(2023, 12, 31)
USA = "United States of America"
EMERGING = "Emerging Markets"
TREE_COLUMNS = "parent_node asset_id weight active_weight"


@pytest.fixture
def lookup(table):
    country_names = {
        "USA": USA,
        "CHN": "China",
        "CHX": "China ",
        "BRA": "Brazil",
        "IND": "India",
        "MEX": "M",
    }
    return table("country_codes", "alpha3 country_name", list(country_names.items()))


@pytest.fixture
def trees(table):
    current_rows = [
        ("/", "U.S.", "100%", "9%"),
        ("/", "U.S.", "40%", "2%"),
        ("/U.S.", "USA", "40%", "2%"),
        ("/", EMERGING, "60%", "-2%"),
        (f"/{EMERGING}", "CHN", "20%", "-3%"),
        (f"/{EMERGING}", "CHX", "10%", "0.5%"),
        (f"/{EMERGING}", "BRA", "25%", "1%"),
        (f"/{EMERGING}", "ZZZ", "5%", "-1%"),
        (f"/{EMERGING}", "MEX", None, "0.5%"),
        (f"/{EMERGING}/BRA", "X1", "24%", "1%"),
    ]
    prior_rows = [
        (None,),
        (f"/{EMERGING}", "BRA", "1%", "0.4%"),
        (f"/{EMERGING}", "IND", "1%", "2%"),
    ]
    return table("country_rows", TREE_COLUMNS, current_rows).union(
        table("country_rows", TREE_COLUMNS, prior_rows, as_of=PRIOR_AS_OF)
    )


def test_comparison_includes_entries_exits_and_subtotals_in_order(table, trees, lookup):
    members_df = table(
        "benchmark_members", "portfolio_id", [1, 2], benchmark_name="World"
    )
    result_df = comparison.compare_dates(
        countries.country_exposure(trees, lookup), members_df, AS_OF, PRIOR_AS_OF
    )
    columns = "sort_no region country is_subtotal active_weight weight_change"
    expected = [
        (1, USA, USA, True, 0.02, 0.02),
        (2, USA, USA, False, 0.02, 0.02),
        (3, "China", "China", True, -0.025, -0.025),
        (4, "China", "China", False, -0.025, -0.025),
        (5, EMERGING, EMERGING, True, 0.01, -0.014),
        (6, EMERGING, "Brazil", False, 0.01, 0.006),
        (7, EMERGING, "India", False, 0, -0.02),
    ]
    assert values(result_df.filter("portfolio_id = 1"), columns) == expected
    assert values(result_df.filter("portfolio_id = 2"), columns) == [
        (*row[:4], 0, 0) for row in expected
    ]


def test_region_rules_are_configurable(trees, lookup):
    rules = countries.RegionRules(own_regions=["Brazil"])
    exposure_df = countries.country_exposure(
        trees.filter(f"as_of = '{AS_OF}'"), lookup, rules
    )
    assert values(exposure_df, "region country") == [
        ("Brazil", "Brazil"),
        (EMERGING, "China"),
    ]


def test_unknown_codes_report_unmatched_weight(trees, lookup):
    unknown_df = countries.find_unknown_codes(trees, lookup)
    assert values(unknown_df, "unknown_code lost_weight gross_active_weight") == [
        ("ZZZ", 0.05, 0.01)
    ]


def test_assigns_first_benchmark_by_priority_then_name(table):
    member_rows = [
        (1, "Zed", 1),
        (1, "Abe", 2),
        (2, "Zed", 1),
        (2, "Yan", 1),
        (9, "Zed", 1),
    ]
    members_df = table(
        "benchmark_members", "portfolio_id benchmark_name priority", member_rows
    )
    assigned_df = assign_benchmarks(
        table("portfolios", "portfolio_id", [1, 2, 3]), members_df
    )
    assert values(assigned_df, "portfolio_id benchmark_name") == [
        (1, "Zed"),
        (2, "Yan"),
    ]


def test_rollup_handles_missing_levels_and_ignores_partial_prefix_matches(table):
    rows = [
        ("/", "Europe", "10%"),
        ("/Europe", "FRA", "4%"),
        ("/Europe/FRA/Main", "Large", "3%"),
        ("/Europe/DEU/Main", "Large", "6%"),
        ("/Europe East", "POL", "9%"),
    ]
    rollup_df = countries.roll_up_tree(table("country_rows", TREE_COLUMNS, rows))
    assert values(rollup_df, "node_path leaf_count leaf_weight difference") == [
        ("/Europe", 2, 0.09, -0.01),
        ("/Europe/FRA", 1, 0.03, -0.01),
    ]


def test_node_is_not_its_own_descendant(table):
    assert (
        countries.roll_up_tree(
            table("country_rows", TREE_COLUMNS, [("/", "", "1%")])
        ).collect()
        == []
    )
