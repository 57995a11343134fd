"""Hand-computed test cases for daily reports, factor attribution, scorecards and restatements."""

from datetime import date, timedelta

import pytest

from tests.support import DELIVERED_AT, values
from tiltbook.analytics import performance
from tiltbook.analytics.league import rank_within_benchmark
from tiltbook.operators import daily, factors, scorecard, sectors, styles
from tiltbook.operators.deliveries import deduplicate_latest_delivery
from tiltbook.terms import (
    DAILY_CONTRIBUTION_REPORT,
    DAILY_RETURN_REPORT,
    DAILY_RISK_REPORT,
    HEADLINE_REPORT,
    RETURN_TABLE_REPORT,
    STYLE_COLUMNS,
    STYLE_REPORT,
)

RESTATED_AT = DELIVERED_AT + timedelta(days=1)
STATISTIC_ROWS = [(name,) for name in daily.STATISTIC_LABELS]
DAILY_RETURNS = [
    ("2024-01-30", "0.10%", "0.10%"),
    ("2024-01-31", "0.20%", "0.30%"),
    ("2024-02-27", "-0.05%", "0.25%"),
]


def test_total_row_uses_cumulative_values(table):
    columns = "row_label active_pct active_cum"
    df = table(
        "daily_rows",
        columns,
        STATISTIC_ROWS + DAILY_RETURNS,
        report=DAILY_CONTRIBUTION_REPORT,
    )
    decomposition = daily.return_decomposition(df)
    assert values(decomposition, "month_start active_cum active_pct") == [
        (None, 0.0025, 0.0025),
        (date(2024, 1, 1), 0.003, 0.002),
        (date(2024, 2, 1), 0.0025, -0.0005),
    ]
    components = dict(
        values(daily.get_return_contribution(decomposition), "component contribution")
    )
    assert (len(components), components["Active"], components["World"]) == (
        7,
        0.0025,
        None,
    )


def test_latest_risk_contribution_uses_file_order(table):
    reversed_rows = STATISTIC_ROWS + DAILY_RETURNS[::-1]
    df = table(
        "daily_rows", "row_label active_pct", reversed_rows, report=DAILY_RISK_REPORT
    )
    latest_df = daily.get_latest_risk_contribution(daily.risk_decomposition(df))
    active_df = latest_df.filter("component = 'Active'")
    assert values(active_df, "month_start contribution") == [(date(2024, 1, 1), 0.002)]


def test_month_end_sampling_is_independent_of_bucket_size(table):
    labels = [
        "2024-02-05",
        "2024-01-31",
        "2024-01-30",
        "2024-01-02",
        "2024-01-31",
        "2024-02-01",
    ]
    df = table("daily_rows", "row_label", labels, report=DAILY_RISK_REPORT)
    for bucket_size in (1, 2, 100):
        sample_df = daily.sample_month_ends(
            daily.get_dated_rows(df, DAILY_RISK_REPORT), bucket_size
        )
        assert values(sample_df, "row_no is_last") == [
            (0, False),
            (1, False),
            (4, True),
        ]


def test_max_drawdown_uses_zero_baseline_and_finds_recovery_date(table):
    cum_returns = ["-1%", "2%", "-1%", "-1%", "1%", "2%", "3%"]
    rows = [
        (f"2024-01-0{day}", value) for day, value in enumerate(cum_returns, start=1)
    ]
    df = table(
        "daily_rows", "row_label active_cum", rows, report=DAILY_CONTRIBUTION_REPORT
    )
    columns = "max_drawdown trough_date peak_value recovery_date"
    assert values(performance.compute_max_drawdown(df), columns) == [
        (0.03, date(2024, 1, 3), 0.02, date(2024, 1, 6))
    ]


def test_monthly_returns_compound_latest_parseable_row_per_day(table):
    january = date(2024, 1, 31)
    february = date(2024, 2, 29)
    df = table(
        "daily_rows",
        "as_of row_label managed_pct",
        [
            (february, "2024-01-02", "10%"),
            (february, "2024-01-03", "N/A"),
            (january, "2024-01-02", "99%"),
            (january, "2024-01-03", "20%"),
        ],
        report=DAILY_RETURN_REPORT,
        benchmark_pct="0%",
    )
    assert values(
        performance.compute_monthly_returns(df), "day_count active_return"
    ) == [(2, pytest.approx(0.32))]


def test_industry_attribution_left_joins_returns_to_risk(table):
    df = table(
        "factor_rows",
        "report factor contribution",
        [
            ("industry_factor", "A", "1%"),
            ("industry_factor", "B", "2%"),
            ("industry_factor", None, "3%"),
            ("industry_risk", "A", "4%"),
            ("industry_risk", "A", "5%"),
            ("industry_risk", "C", "6%"),
            ("industry_risk", None, "7%"),
        ],
        parent_node="/Industry",
    )
    columns = "sector return_contribution risk_contribution"
    assert values(factors.build_industry_attribution(df), columns) == [
        (None, 0.03, 0.07),
        ("A", 0.01, 0.04),
        ("A", 0.01, 0.05),
        ("B", 0.02, None),
    ]


def test_scorecards_distinguish_missing_from_unparseable_effects(table):
    metrics = [
        (HEADLINE_REPORT, "Predicted Beta", "1.1"),
        (RETURN_TABLE_REPORT, "Allocation", "1%"),
        (RETURN_TABLE_REPORT, "Selection", ""),
        (RETURN_TABLE_REPORT, "Selection", "2%"),
    ]
    rows = (
        [(1, *row) for row in metrics]
        + [(2, *row) for row in metrics]
        + [(3, *metrics[0])]
    )
    df = table("summary_rows", "portfolio_id report row_label cell_text", rows)
    profiles = [(1, "standard"), (2, "aggregate"), (3, "standard"), (4, "standard")]
    result_df = scorecard.build_scorecards(
        df, table("portfolios", "portfolio_id profile", profiles)
    )
    assert values(
        result_df, "portfolio_id predicted_beta allocation selection currency"
    ) == [
        (1, 1.1, 0.01, None, 0),
        (2, 1.1, None, None, None),
        (3, 1.1, None, None, None),
    ]


def test_mean_beta_is_read_from_report_not_recomputed(table):
    rows = [("2024-01-02", 1.0), ("2024-01-03", 1.2), ("Mean", 0.9)]
    df = table("daily_rows", "row_label beta", rows, report="beta")
    betas_df = scorecard.get_mean_betas(df, table("portfolios", "portfolio_id", [2]))
    assert values(betas_df, "portfolio_name mean_beta") == [(None, 0.9)]


def test_peer_ranking_handles_ties_and_computes_exact_median(table):
    returns = [(1, "3%"), (2, "3%"), (3, "2%"), (4, "-1%"), (5, "n.m."), (6, "9%")]
    defaults = {"report": RETURN_TABLE_REPORT, "row_label": "Total Active"}
    df = table("summary_rows", "portfolio_id cell_text", returns, **defaults)
    member_ids = [1, 1, 2, 3, 4, 5]
    members_df = table(
        "benchmark_members", "portfolio_id", member_ids, benchmark_name="B", priority=1
    )
    ranked_df = rank_within_benchmark(df, members_df)
    assert values(ranked_df, "portfolio_id peer_rank") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]
    assert set(values(ranked_df, "peer_count peer_median")) == {(4, 0.025)}


def test_restatement_without_portfolio_row_produces_no_snapshot(table):
    df = table(
        "style_rows",
        "portfolio_id exported_at asset_name row_no",
        [
            (1, DELIVERED_AT, None, 0),
            (1, RESTATED_AT, "", 0),
            (2, DELIVERED_AT, None, 7),
            (2, DELIVERED_AT, None, 7),
        ],
        report=STYLE_REPORT,
        **dict.fromkeys(STYLE_COLUMNS, 0.5),
    )
    assert values(
        styles.build_style_snapshot(deduplicate_latest_delivery(df)),
        "portfolio_id row_no",
    ) == [(2, 7)]
    assert values(styles.build_style_vectors(df), "portfolio_id") == [(2,)]


def test_restatement_diff_excludes_unchanged_rows(table):
    df = table(
        "sector_rows",
        "exported_at sector active_exposure",
        [
            (DELIVERED_AT, "Same", "1%"),
            (DELIVERED_AT, "Blank", "N/A"),
            (DELIVERED_AT, "Gone", None),
            (DELIVERED_AT, "Moved", None),
            (RESTATED_AT, "Same", "+1.00"),
            (RESTATED_AT, "Same", "9%"),
            (RESTATED_AT, "Blank", "--"),
            (RESTATED_AT, "Moved", "2%"),
            (RESTATED_AT, "New", "3%"),
        ],
    )
    assert values(sectors.diff_restatements(df), "sector change_kind new_exposure") == [
        ("Gone", "removed", None),
        ("Moved", "changed", 0.02),
        ("New", "added", 0.03),
    ]
