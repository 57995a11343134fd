"""Tests for holdings, contributors and audit checks, with hand-calculated expected values."""

from datetime import date

from tests.support import values
from tiltbook.operators import audit, contributors, holdings
from tiltbook.terms import HOLDINGS_REPORT, LOTS_REPORT


def test_stock_selection_splits_by_status_and_drops_totals(table):
    assets_df = table(
        "asset_rows",
        "asset_name sector periods_in_portfolio periods_in_benchmark specific_contrib",
        [
            ("Alpha", "Energy", 5, 5, "1.00%"),
            ("Bravo", "Energy", 0, 5, "-0.25%"),
            ("Cedar", "Energy", 0, 0, "0.50%"),
            ("Delta TOTAL", "Energy", None, None, "0.10%"),
            ("Echo", "Energy", 5, 5, "n.m."),
            ("Dollar", None, 5, 0, "0.05%"),
            ("Energy Total", "Energy", 5, 5, "1.35%"),
            (None, "Energy", 5, 5, "9.00%"),
        ],
        report=HOLDINGS_REPORT,
    )
    result_df = holdings.stock_selection(holdings.clean_holdings(assets_df))
    assert values(result_df, "sector held not_held out_of_benchmark grand_total") == [
        ("Cash & Others", 0, 0, 0.0005, 0.0005),
        ("Energy", 0.011, -0.0025, 0.005, 0.0135),
    ]


def test_currency_contribution_is_null_only_for_domestic_portfolios(table):
    assets_df = table(
        "asset_rows",
        "portfolio_id currency_contrib",
        [(1, "0.1%"), (1, "0.2%"), (2, "0.1%"), (3, None)],
        report=HOLDINGS_REPORT,
        asset_name="Alpha",
    )
    portfolios_df = table(
        "portfolios", "portfolio_id profile", [(1, "standard"), (2, "domestic")]
    )
    matrix_df = holdings.build_attribution_matrix(
        holdings.clean_holdings(assets_df), portfolios_df
    )
    assert values(matrix_df, "portfolio_id currency_contrib") == [
        (1, 0.003),
        (2, None),
        (3, 0),
    ]


def test_turnover_skips_dates_without_holdings(table):
    january, february, march = (date(2024, month, 28) for month in (1, 2, 3))
    assets_df = table(
        "asset_rows",
        "as_of asset_id portfolio_weight",
        [
            (january, "A", "60%"),
            (january, "B", "40%"),
            (february, "A", "0%"),
            (march, "A", "30%"),
            (march, "A", "20%"),
            (march, "B", "-5%"),
            (march, "C", "50%"),
        ],
        report=HOLDINGS_REPORT,
        asset_name="Stock",
    )
    result_df = holdings.compute_turnover(holdings.clean_holdings(assets_df))
    assert values(result_df, "as_of prior_as_of entered exited kept turnover") == [
        (march, january, 1, 1, 1, 0.5)
    ]


def test_sums_lots_excluding_cash_and_null_sectors(table):
    lots_df = table(
        "asset_rows",
        "asset_id sector active_contrib periods_in_portfolio",
        [
            ("A", "Power", "1%", 2),
            ("A", "Power", "2%", None),
            ("B", "Cash", "5%", 1),
            ("C", None),
        ],
        report=LOTS_REPORT,
        asset_name="Stock",
    )
    result_df = contributors.asset_contributions(lots_df)
    assert values(
        result_df, "asset_id total_contrib selection periods_in_portfolio"
    ) == [("A", 0.03, 0, 2)]


def test_top_and_bottom_contributors_break_ties_by_asset_id(table):
    asset_ids = [f"{number:02d}" for number in range(12, 0, -1)]
    common_values = {
        "report": LOTS_REPORT,
        "asset_name": "Stock",
        "sector": "Power",
        "active_contrib": "1%",
    }
    contributions_df = contributors.asset_contributions(
        table("asset_rows", "asset_id", asset_ids, **common_values)
    )
    expected = list(enumerate(sorted(asset_ids)[:10], start=1))
    assert (
        values(contributors.top_contributors(contributions_df), "rank_no asset_id")
        == expected
    )
    assert (
        values(
            contributors.get_bottom_contributors(contributions_df), "rank_no asset_id"
        )
        == expected
    )


def test_streak_spans_year_boundary_and_ends_at_missing_month(table):
    streak_dates = [
        date(2023, 11, 30),
        date(2023, 12, 15),
        date(2023, 12, 31),
        date(2024, 1, 31),
    ]
    dates = [*streak_dates, date(2024, 3, 31), date(2024, 4, 30)]
    common_values = {
        "report": LOTS_REPORT,
        "asset_id": "A",
        "asset_name": "Stock",
        "sector": "Power",
    }
    contributions_df = contributors.asset_contributions(
        table("asset_rows", "as_of", dates, **common_values)
    )
    streaks_df = contributors.find_contributor_streaks(contributions_df)
    assert values(streaks_df, "side first_as_of last_as_of month_count") == [
        ("bottom", streak_dates[0], streak_dates[-1], 3),
        ("top", streak_dates[0], streak_dates[-1], 3),
    ]


def test_subtotal_reconciliation_flags_only_differences_above_tolerance(table):
    assets_df = table(
        "asset_rows",
        "sector asset_name active_contrib",
        [
            ("Power", "Power Total", "0.31%"),
            ("Power", "Alpha", "0.1%"),
            ("Power", "Bravo", "0.2%"),
            ("Mining", "Mining Total", "0.01000001%"),
            ("Banking", "Cedar", "1%"),
        ],
        report=HOLDINGS_REPORT,
    )
    assert values(
        audit.reconcile_subtotals(assets_df), "sector asset_lines is_break"
    ) == [
        ("Mining", 0, True),
        ("Power", 2, False),
    ]


def test_only_audited_columns_are_quarantined(table):
    assets_df = table(
        "asset_rows",
        "report active_weight world_contrib",
        [(HOLDINGS_REPORT, "1", "--"), (LOTS_REPORT, "", "--"), ("other", "--", None)],
    )
    assert values(
        audit.find_unparseable_cells(assets_df), "row_no column_name cell_text"
    ) == [
        (0, "world_contrib", "--"),
        (1, "active_weight", ""),
    ]
