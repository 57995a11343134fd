"""Test that AQE splits skewed join partitions when one export holds a third of all rows."""

import pytest

from tests.support import AS_OF
from tiltbook.analytics.models import estimate_style_returns
from tiltbook.operators import countries, daily, history, holdings
from tiltbook.operators.benchmarks import add_benchmark_name
from tiltbook.operators.deliveries import deduplicate_latest_delivery
from tiltbook.storage.keyed_table import KeyedTable
from tiltbook.terms import PORTFOLIO_DATE_KEY, STYLE_COLUMNS

# Lower the thresholds so that a few megabytes behave like a table too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    # Use Spark's default so that the results also apply to sessions created outside this library.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def rows(spark):
    original_conf = {key: spark.conf.get(key) for key in LARGE_SCALE_CONF}
    for key, value in LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    yield spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id DIV 30 + 1) AS portfolio_id",
        f"DATE '{AS_OF}' - int(id % 30 = 0) AS as_of",
        "'specific' AS report",
        "xxhash64(id) AS row_no",
        "timestamp_seconds(0) AS exported_at",
        f"DATE '{AS_OF}' AS obs_date",
        "string(xxhash64(id)) AS asset_id",
        "0.01D AS portfolio_weight",
    )
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def is_split(capsys):
    def has_skew_join(df) -> bool:
        assert df.toArrow().num_rows > 0
        df.explain()
        return "skew=true" in capsys.readouterr().out

    return has_skew_join


def test_deduplicate_latest_delivery_uses_skew_join(rows, is_split):
    assert is_split(deduplicate_latest_delivery(rows))


def test_sample_month_ends_uses_skew_join(rows, is_split):
    assert is_split(daily.sample_month_ends(rows))


def test_turnover_uses_skew_join(rows, is_split):
    assert is_split(holdings.compute_turnover(rows))


def test_upsert_by_date_uses_skew_join(rows, is_split):
    assert is_split(history.upsert_by_date(rows, rows.filter("portfolio_id > 9")))


def test_keyed_table_read_after_upsert_uses_skew_join(rows, is_split, tmp_path):
    keyed_table = KeyedTable.shaped_like(rows, str(tmp_path), PORTFOLIO_DATE_KEY)
    keyed_table.upsert(rows)
    keyed_table.upsert(rows.filter("portfolio_id > 9"))
    assert is_split(keyed_table.read())


def test_benchmark_lookup_uses_skew_join(rows, is_split, table):
    members_df = table("benchmark_members", "benchmark_name priority", [("World", 1)])
    assert is_split(add_benchmark_name(rows, members_df))


def test_tree_rollup_with_duplicate_rows_uses_skew_join(rows, is_split):
    tree_df = rows.selectExpr(
        "* EXCEPT (asset_id)",
        "if(row_no % 9 = 0, '/Europe', '/') AS parent_node",
        "'Europe' AS asset_id",
        "'1%' AS weight",
    )
    assert is_split(countries.roll_up_tree(tree_df))


def test_estimate_style_returns_uses_skew_join(rows, is_split):
    exposure_exprs = (
        f"double(hash(row_no, '{name}')) AS {name}" for name in STYLE_COLUMNS
    )
    style_df = rows.selectExpr("* EXCEPT (report)", "'facs' AS report", *exposure_exprs)
    holdings_df = rows.selectExpr(
        "*", "0.01D AS active_weight", "0.02D AS style_contrib"
    )
    assert is_split(estimate_style_returns(holdings_df, style_df))
