"""Tests for the exposure history tables, with hand-calculated expected values."""

from datetime import date

import pytest

from tests.support import AS_OF, values
from tiltbook.analytics.drift import compute_style_drift
from tiltbook.operators import history
from tiltbook.operators.holdings import clean_holdings
from tiltbook.plans.histories import Histories
from tiltbook.terms import HOLDINGS_REPORT

PRIOR_AS_OF = date(2024, 2, 29)
COLUMNS = "portfolio_id as_of sector active_exposure"


@pytest.fixture
def kept(table):
    rows = [
        (1, AS_OF, "Energy", 0.1),
        (1, AS_OF, "Utilities", 0.2),
        (1, PRIOR_AS_OF, "Utilities", 0.3),
        (2, AS_OF, None, None),
        (2, AS_OF, None, None),
    ]
    columns = "portfolio_id as_of item_name exposure"
    return table("exposure_history", columns, rows, history_kind="sector")


def test_upsert_replaces_only_rows_for_matching_portfolio_and_date(
    spark, kept, tmp_path
):
    histories = Histories.at(spark, str(tmp_path))
    updates_df = spark.createDataFrame(
        [(1, AS_OF, "Energy", 0.5)], histories.sectors.schema
    )
    for _ in range(2):
        histories.start_from(kept)
        histories.sectors.upsert(updates_df)
        assert values(histories.sectors.read(), COLUMNS) == [
            (1, PRIOR_AS_OF, "Utilities", 0.3),
            (1, AS_OF, "Energy", 0.5),
            (2, AS_OF, None, None),
            (2, AS_OF, None, None),
        ]


def test_patch_sectors_is_idempotent(table, kept):
    common_values = {
        "report": HOLDINGS_REPORT,
        "asset_name": "Stock",
        "active_weight": "1%",
    }
    holdings_df = clean_holdings(
        table("asset_rows", "portfolio_id", [1, 1, 3], **common_values)
    )
    patched_df = history.patch_sectors(
        history.get_manual_sector_history(kept), holdings_df, AS_OF
    )
    repatched_df = history.patch_sectors(patched_df.drop("patched"), holdings_df, AS_OF)
    assert values(patched_df.filter("patched"), COLUMNS) == [
        (1, AS_OF, "Cash & Others", 0.02)
    ]
    assert values(repatched_df, COLUMNS) == values(patched_df, COLUMNS)


def test_mid_month_row_does_not_fill_month_end_gap(table):
    dates = [date(2023, 12, 31), date(2024, 2, 10), date(2024, 3, 31), date(2024, 4, 2)]
    history_df = table("exposure_history", "as_of", dates, history_kind="style")
    assert values(history.find_history_gaps(history_df), "month_end last_known") == [
        (date(2024, 1, 31), dates[0]),
        (date(2024, 2, 29), dates[1]),
        (date(2024, 4, 30), dates[3]),
    ]


def test_drift_baseline_uses_previous_twelve_calendar_months(table):
    exposures = [
        (date(2023, 2, 28), 9.0),
        (date(2023, 3, 1), 1.0),
        (date(2024, 3, 15), 7.0),
        (AS_OF, 4.0),
    ]
    history_df = table(
        "exposure_history",
        "as_of exposure",
        exposures,
        history_kind="style",
        item_name="Size",
    )
    latest_df = compute_style_drift(
        history.get_manual_style_history(history_df)
    ).filter(f"as_of = '{AS_OF}'")
    assert values(latest_df, "baseline_dates baseline_sd drift") == [(1, None, 3.0)]


def test_rejects_sector_column_name_collisions():
    with pytest.raises(ValueError, match="share a column"):
        history.get_sector_column_names(["Food, Drink", "Food & Drink"])
