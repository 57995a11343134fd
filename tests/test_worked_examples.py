"""Query tests on small synthetic inputs, with hand-calculated expected results."""

import json
import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.support import AS_OF, create_arrow_table, values
from tiltbook.queries.directory import discover_queries
from tiltbook.sources.tables import TABLE_SCHEMAS
from tiltbook.terms import DAILY_CONTRIBUTION_REPORT, DAILY_RETURN_REPORT, LOTS_REPORT

PRIOR_AS_OF = date(2023, 12, 31)
EARLY = datetime(2024, 4, 1)
LATE = datetime(2024, 4, 9)


@pytest.fixture
def given(table, tmp_path):
    """Return a function that writes an input table. All tables are empty by default."""
    for name in TABLE_SCHEMAS:
        pq.write_table(create_arrow_table(name, []), tmp_path / f"{name}.parquet")

    def write_table(name: str, columns: str, rows: list, **common_values) -> None:
        pq.write_table(
            table(name, columns, rows, **common_values).toArrow(),
            tmp_path / f"{name}.parquet",
        )

    return write_table


@pytest.fixture
def result(spark, given, tmp_path):
    def run_query(query: str, columns: str, **options) -> list[tuple]:
        return values(
            discover_queries()[query](spark, str(tmp_path), **options), columns
        )

    return run_query


@pytest.fixture
def countries(given):
    country_codes = [
        ("FRA", "France "),
        ("DEU", "Germany"),
        ("CHN", "China"),
        ("CHX", "China"),
    ]
    given("country_codes", "alpha3 country_name", country_codes)

    def write_country_rows(rows: list[tuple]) -> None:
        columns = "portfolio_id as_of parent_node asset_id active_weight"
        grand_total = (1, AS_OF, "/Europe", "FRA", "99%")
        given("country_rows", columns, [grand_total, *rows], weight="5%")

    return write_country_rows


def test_catalog_scan(given, result):
    report_configs = {
        "Beta": {"filename": "B", "folder_name": "All", "sub_tables": {"detail": {}}},
        "facs": {
            **{
                "filename": "F",
                "settings": "S",
                "filename_prefix": "v",
                "prefix_name": "Pre",
            },
            "sub_tables": {"detail": {"skiprows": 0}, "Top": {"end_row": -2}},
        },
    }
    given("portfolios", "reports_json", [json.dumps(report_configs)], enabled=False)
    assert result(
        "catalog_scan", "report sub_table naming settings skiprows end_row"
    ) == [
        ("Beta", "detail", "folder_name", None, None, None),
        ("facs", "Top", "prefix_name", "S", None, -2),
        ("facs", "detail", "prefix_name", "S", 0, None),
    ]


def test_missing_reports(given, result):
    reports = ("beta", "country_exposure")
    report_configs = {name: {"filename": name[0], "settings": "S"} for name in reports}
    catalog = [(1, "A", True), (2, "B", False), (3, "C", False)]
    given(
        "portfolios",
        "portfolio_id portfolio_code enabled",
        catalog,
        reports_json=json.dumps(report_configs),
    )
    given(
        "benchmark_members",
        "portfolio_id",
        [1, 1, 2],
        benchmark_name="World",
        priority=1,
    )
    folder = "exports/2024-03-31/2024-03-31_A S"
    files = [f"{folder}/2024-03-31_A_b#.csv", f"{folder}/2024-03-31_A_c#.CSV"]
    given("export_files", "file_path", files, file_text="")
    assert result(
        "missing_reports",
        "expected_folder expected_start",
        as_of=AS_OF,
        prior_as_of=PRIOR_AS_OF,
    ) == [
        ("exports/2023-12-31/2023-12-31_A S", "2023-12-31_A_c#"),
        ("exports/2023-12-31/2023-12-31_B S", "2023-12-31_B_c#"),
        (folder, "2024-03-31_A_c#"),
        ("exports/2024-03-31/2024-03-31_B S", "2024-03-31_B_c#"),
    ]


def test_report_eligibility(given, result):
    catalog = [
        (1, "aggregate", True, False),
        (2, "standard", True, True),
        (3, "domestic", True, False),
        (4, "standard", False, True),
    ]
    given("portfolios", "portfolio_id profile enabled sector_history", catalog)
    given(
        "benchmark_members",
        "portfolio_id",
        [1, 2, 2, 4],
        benchmark_name="World",
        priority=1,
    )
    rows = result("report_eligibility", "portfolio_id output_name")
    outputs = {
        portfolio_id: [name for row_id, name in rows if row_id == portfolio_id]
        for portfolio_id in (1, 2, 3, 4)
    }
    assert outputs[1] == [
        "asset_exposures",
        "port_sum",
        "portfolio_scorecard",
        "sector_positioning",
        "style_history_upsert",
    ]
    assert [len(names) for names in outputs.values()] == [5, 21, 19, 0]
    assert set(outputs[2]) - set(outputs[3]) == {
        "country_attribution",
        "sector_history_upsert",
    }


def test_risk_summary(given, result):
    rows = [
        ("World", " 1.5%"),
        ("world", "9%"),
        ("World ", "9%"),
        ("World", "n.m."),
        (None, "9%"),
    ]
    given(
        "summary_rows", "row_label cell_text", rows, report="factors_return_attribution"
    )
    assert result("risk_summary", "row_no source_of_return risk_text risk") == [
        (0, "World", " 1.5%", 0.015),
        (3, "World", "n.m.", None),
    ]


def test_return_attribution_series(given, result):
    labels = ["Mean", "2024-03-01", "2024-03-01", "Maximum", "MIN", "2024-02-30", None]
    given("daily_rows", "row_label", labels, report=DAILY_RETURN_REPORT, active_pct="2")
    assert result(
        "return_attribution_series", "row_no obs_date active_pct managed_pct"
    ) == [
        (1, date(2024, 3, 1), 0.02, None),
        (2, date(2024, 3, 1), 0.02, None),
        (4, None, 0.02, None),
        (5, None, 0.02, None),
    ]


def test_asset_exposures(given, result):
    rows = [
        ("facs", EARLY, 7, "Only in the first delivery", 9.0),
        *[("facs", LATE, 0, None, 0.5)] * 2,
        ("facs", LATE, 1, "Alpha", None),
        ("facs", LATE, 2, "Alpha", None),
        ("facs_activeExp", EARLY, 0, "Bravo", 2.0),
    ]
    given("style_rows", "report exported_at row_no asset_name size_exp", rows)
    assert result("asset_exposures", "report row_no asset_name size_exp") == [
        ("facs", 0, None, 0.5),
        ("facs", 1, "Alpha", None),
        ("facs", 2, "Alpha", None),
        ("facs_activeExp", 0, "Bravo", 2.0),
    ]


@pytest.mark.parametrize(
    "group, node, label, owners",
    [
        ("style", "/Risk Indices", "factor", [1, 2]),
        ("country", "/Country", "country", [1]),
    ],
)
def test_style_and_country_attribution(given, result, group, node, label, owners):
    returns = [
        ("A", node, "1%"),
        (None, node, "2%"),
        ("a", node, "--"),
        ("A", f"{node}/x", "9%"),
    ]
    risks = [
        ("A", node, "3%"),
        ("A", node, "4%"),
        (None, node, "5%"),
        ("B", node, "9%"),
    ]
    rows = [
        (portfolio_id, f"{group}_{report_type}", *row)
        for portfolio_id in (1, 2)
        for report_type, report_rows in (("factor", returns), ("risk", risks))
        for row in report_rows
    ]
    given("factor_rows", "portfolio_id report factor parent_node contribution", rows)
    given("benchmark_members", "benchmark_name", ["World", "Asia"], priority=1)
    expected = [
        (None, 0.02, 0.05),
        ("A", 0.01, 0.03),
        ("A", 0.01, 0.04),
        ("a", None, None),
    ]
    columns = f"portfolio_id {label} return_contribution risk_contribution"
    assert result(f"{group}_attribution", columns) == [
        (portfolio_id, *row) for portfolio_id in owners for row in expected
    ]


def test_benchmark_country_matrix(given, countries, result):
    countries(
        [
            (1, AS_OF, "/Europe", "FRA", "0%"),
            (2, AS_OF, "/Asia", "CHN", "1%"),
            (2, AS_OF, "/Asia", "CHX", "2%"),
            (3, AS_OF, "/Elsewhere", "DEU", "9%"),
            (4, AS_OF, "/Europe", "DEU", "9%"),
        ]
    )
    given("portfolios", "portfolio_id", [1, 2, 3, 4])
    given(
        "benchmark_members",
        "portfolio_id",
        [1, 2, 2, 3],
        benchmark_name="World",
        priority=1,
    )
    assert result(
        "benchmark_country_matrix", "portfolio_id region country active_weight"
    ) == [
        (1, "China", "China", None),
        (1, "Europe", "France", 0.0),
        (2, "China", "China", 0.03),
        (2, "Europe", "France", None),
    ]


def test_country_period_change(countries, result):
    countries(
        [
            (1, PRIOR_AS_OF, "/Europe", "FRA", "10%"),
            (1, PRIOR_AS_OF, "/Europe", "DEU", "1%"),
            (1, AS_OF, "/Europe", "FRA", "30%"),
            (1, AS_OF, "/Elsewhere", "DEU", "2%"),
            (2, AS_OF, "/Europe", "FRA", "9%"),
        ]
    )
    assert result(
        "country_period_change", "region country prior_as_of weight_change movement"
    ) == [
        ("Elsewhere", "Germany", PRIOR_AS_OF, 0.02, "entered"),
        ("Europe", "France", PRIOR_AS_OF, 0.2, "kept"),
        ("Europe", "Germany", PRIOR_AS_OF, -0.01, "exited"),
    ]


def test_sector_history_wide(given, result):
    rows = [("Power", -0.2), ("Power", -0.1), ("Power", None), ("Mining", None)]
    rows += [("Food, Drink", 0), ("POWER", 9), ("POWER", 9), (None, 9)]
    given("exposure_history", "item_name exposure", rows, history_kind="sector")
    columns = "power_weight mining_weight food_drink_weight cash_weight unlisted_rows"
    assert result("sector_history_wide", columns) == [(-0.1, None, 0.0, None, 3)]


def test_month_end_beta(given, result):
    labels = [
        "2024-03-28",
        "2024-03-01",
        "2024-02-28",
        "2024-02-28",
        "2024-02-30",
        "Mean",
    ]
    given(
        "daily_rows",
        "row_label beta",
        list(zip(labels, [None, 9, 1.1, 1.2, 9, 9])),
        report="beta",
    )
    assert result("month_end_beta", "month_start obs_date beta") == [
        (date(2024, 2, 1), date(2024, 2, 28), 1.1),
        (date(2024, 2, 1), date(2024, 2, 28), 1.2),
        (date(2024, 3, 1), date(2024, 3, 28), None),
    ]


def test_rolling_tracking_error(given, result):
    input_rows = [(AS_OF, "2024-01-01", "9%")]
    input_rows += [
        (AS_OF, f"2024-01-{day:02d}", f"{(-1) ** day}%") for day in range(1, 21)
    ]
    input_rows += [
        (PRIOR_AS_OF, "2024-01-02", "9%"),
        (AS_OF, "2024-01-03", "--"),
        (AS_OF, "2024-01-31", "--"),
    ]
    given(
        "daily_rows",
        "as_of row_label active_pct",
        input_rows,
        report=DAILY_RETURN_REPORT,
    )
    rows = result("rolling_tracking_error", "obs_date active_return tracking_error")
    assert [row[1] for row in rows] == [-0.01, 0.01] * 10
    expected_tracking_error = pytest.approx(0.01 * math.sqrt(20 / 19 * 252))
    assert [row[2] for row in rows] == [None] * 19 + [expected_tracking_error]


def test_risk_forecast_bias(given, result):
    forecasts = [(1, "99%"), (1, "10%"), (2, "0%"), (3, "20%")]
    returns = [(1, "9%"), (2, "2%"), (3, "-1%"), (9, "9%"), (9, "1%"), (10, "N/A")]
    rows = [
        (report, f"2024-03-{day:02d}", value)
        for report, report_rows in (
            ("factors_risk", forecasts),
            (DAILY_RETURN_REPORT, returns),
        )
        for day, value in report_rows
    ]
    given("daily_rows", "report row_label active_pct", rows)
    # The return-to-forecast ratios are 0.2, -0.1 and 0.05, with a standard deviation of 0.15.
    assert result("risk_forecast_bias", "day_count mean_forecast bias breaches") == [
        pytest.approx((3, 0.4 / 3, 0.15 * math.sqrt(252), 1))
    ]


def test_firmwide_contributors(given, result):
    lots = [
        *[(1, "b", "Bravo", "Power", "0.1%")] * 2,
        (2, "b", "bravo", "Mining", "0.1%"),
        (1, "a", "Alpha", "Power", "0.3%"),
        (1, "c", "Charlie", "Power", "n.m."),
        (1, "d", "Totalex", "Power", "9%"),
        (1, "e", "Euro", "Cash", "9%"),
        (1, "f", "Fox", None, "9%"),
    ]
    columns = "portfolio_id asset_id asset_name sector active_contrib"
    given("asset_rows", columns, lots, report=LOTS_REPORT)
    columns = "side rank_no asset_name portfolio_count total_contrib"
    assert result("firmwide_contributors", columns) == [
        ("bottom", 1, "Charlie", 1, 0.0),
        ("bottom", 2, "Alpha", 1, 0.003),
        ("bottom", 3, "bravo", 2, 0.003),
        ("top", 1, "Alpha", 1, 0.003),
        ("top", 2, "bravo", 2, 0.003),
        ("top", 3, "Charlie", 1, 0.0),
    ]


def test_sector_dashboard(given, result):
    sectors = [
        (EARLY, 5, "Gone"),
        *[(LATE, 0, "Power")] * 2,
        (LATE, 1, "Power"),
        (LATE, 2, None),
    ]
    given("sector_rows", "exported_at row_no sector", sectors, active_exposure="1%")
    assets = [*[("Alpha", "Power")] * 3, ("Power Total", "Power"), ("Euro", None)]
    given(
        "asset_rows",
        "asset_name sector",
        assets,
        report="specific",
        active_contrib="1%",
    )
    factors = [
        ("Power", "/Industry", "5%"),
        ("Mining", "/Industry", "--"),
        ("Power", "/", "9%"),
    ]
    given(
        "factor_rows",
        "factor parent_node contribution",
        factors,
        report="industry_risk",
    )
    columns = "sector active_exposure total_active selection industry_risk"
    assert result("sector_dashboard", columns) == [
        ("Cash & Others", None, 0.01, None, None),
        ("Mining", None, None, None, None),
        ("Power", 0.02, 0.03, None, 0.05),
    ]


def test_active_return_reconciliation(given, result):
    assets = [
        (1, "Alpha"),
        (1, "Alpha"),
        (1, "Total"),
        (2, "Alpha"),
        (3, "Alpha"),
        (4, None),
    ]
    given(
        "asset_rows",
        "portfolio_id asset_name",
        assets,
        report="specific",
        active_contrib="0.5%",
    )
    reported_returns = [(1, "1.05%"), (1, "9%"), (2, "0.56%"), (3, "N/A"), (3, "9%")]
    common_values = {"report": "as_return_table", "row_label": "Total Active"}
    given("summary_rows", "portfolio_id cell_text", reported_returns, **common_values)
    daily_rows = [("2024-03-28", "9%"), ("2024-03-28", "1.02%"), ("2024-03-27", "9%")]
    given(
        "daily_rows",
        "row_label active_cum",
        daily_rows,
        report=DAILY_CONTRIBUTION_REPORT,
    )
    columns = "portfolio_id from_holdings from_return_table from_daily spread is_break"
    assert result("active_return_reconciliation", columns) == [
        (1, 0.01, 0.0105, 0.0102, 0.0005, False),
        (2, 0.005, 0.0056, None, 0.0006, True),
        (3, 0.005, None, None, None, False),
    ]


def test_percent_cell_audit(given, result):
    parseable = [
        (1, None),
        (1, " 1%"),
        (1, "-1%%"),
        (3, "+1%"),
        (3, "1.25"),
        (3, "1.25"),
    ]
    unparseable = [(1, ""), (1, "NaN"), (2, "1,25%"), (2, "%")]
    given(
        "asset_rows",
        "portfolio_id active_weight",
        parseable + unparseable,
        report=LOTS_REPORT,
    )
    columns = "column_name null_cells percent_cells bare_cells unreadable_cells portfolios_affected"
    assert result("percent_cell_audit", columns) == [
        ("active_contrib", 10, 0, 0, 0, 0),
        ("active_weight", 1, 3, 2, 4, 2),
        ("specific_contrib", 10, 0, 0, 0, 0),
    ]


def test_finds_assets_misclassified_as_totals(given, result):
    misclassified = [
        (1, "7", "Totalex", "1%"),
        (1, "7", "Totalex", "2%"),
        (2, "7", "Totalex", "--"),
    ]
    other_rows = [
        (1, "8", "Power Total", "9%"),
        (1, None, "Totalex", "9%"),
        (1, "9", "TOTALEX", "9%"),
    ]
    columns = "portfolio_id asset_id asset_name portfolio_weight"
    given(
        "asset_rows",
        columns,
        misclassified + other_rows,
        report="specific",
        sector="Power",
    )
    columns = "asset_id portfolio_count lost_weight lost_contrib"
    assert result("assets_taken_for_totals", columns) == [("7", 2, 0.03, 0.0)]
