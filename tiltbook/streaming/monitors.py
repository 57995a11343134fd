"""Streaming tables that monitor the health of the export feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.literals import format_sql_literals
from tiltbook.operators.deliveries import DELIVERY_KEYS, delay_days, delivery_date
from tiltbook.operators.factors import FACTOR_GROUPS
from tiltbook.skew import join_summary
from tiltbook.storage.keyed_table import KeyedTable
from tiltbook.streaming.live import (
    LiveTable,
    start_foreach_batch,
    start_upsert_stream,
    filter_to_batch_date_range,
)
from tiltbook.terms import PORTFOLIO_DATE_KEY

ATTRIBUTION_REPORTS = sorted(
    report
    for group in FACTOR_GROUPS
    for report in (group.return_report, group.risk_report)
)

_DAILY_FEED_KEY = ["delivery_date", "report"]


def live_readiness(
    factor_rows: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Track which portfolios and dates have all the exports required for attribution."""
    arrivals_df = (
        factor_rows.filter(f"report IN ({format_sql_literals(ATTRIBUTION_REPORTS)})")
        .groupBy(*PORTFOLIO_DATE_KEY)
        .agg(
            *(
                F.expr(
                    f"min(exported_at) FILTER (WHERE report = '{report}') AS {report}"
                )
                for report in ATTRIBUTION_REPORTS
            )
        )
    )
    missing_reports_sql = ", ".join(
        f"if({report} IS NULL, '{report}', NULL)" for report in ATTRIBUTION_REPORTS
    )
    readiness_df = arrivals_df.selectExpr(
        *PORTFOLIO_DATE_KEY,
        f"array_compact(array({', '.join(ATTRIBUTION_REPORTS)})) AS times",
        f"concat_ws(',', {missing_reports_sql}) AS missing_reports",
    ).selectExpr(
        *PORTFOLIO_DATE_KEY,
        "size(times) AS reports_arrived",
        "array_min(times) AS first_arrival",
        "if(missing_reports = '', array_max(times), NULL) AS ready_at",
        "missing_reports",
    )
    return start_upsert_stream(readiness_df, PORTFOLIO_DATE_KEY, folder, every)


def live_feed_days(
    rows: DataFrame, folder: str, every: str | None = None, late_after_days: int = 7
) -> LiveTable:
    """Count deliveries, late deliveries and replayed rows per day and report.

    Replayed rows are detected with a bitmap that uses one bit of state per row number. The bitmap
    is split into 64-bit blocks, which also spreads a very large delivery over many state keys.
    """
    block_counts_df = (
        rows.groupBy(*DELIVERY_KEYS, F.expr("shiftright(row_no, 6) AS block"))
        .agg(
            F.expr(
                "bit_count(bit_or(shiftleft(1L, int(row_no & 63)))) AS first_copies"
            ),
            F.expr("count(*) AS copies"),
        )
        .withColumns({"delivery_date": delivery_date(), "delay": delay_days()})
    )
    blocks_table = KeyedTable.shaped_like(
        block_counts_df, f"{folder}/blocks", ["delivery_date", *DELIVERY_KEYS, "block"]
    )

    def aggregate_daily_stats(blocks_df: DataFrame) -> DataFrame:
        deliveries_df = blocks_df.groupBy("delivery_date", *DELIVERY_KEYS, "delay").agg(
            F.expr("sum(first_copies) AS first_copies"), F.expr("sum(copies) AS copies")
        )
        return deliveries_df.groupBy(*_DAILY_FEED_KEY).agg(
            F.expr("count(*) AS deliveries"),
            F.expr(f"count_if(delay > {late_after_days}) AS late_deliveries"),
            F.expr("max(delay) AS max_delay_days"),
            F.expr("sum(first_copies) AS row_count"),
            F.expr("sum(copies - first_copies) AS replayed_rows"),
        )

    daily_table = KeyedTable.shaped_like(
        aggregate_daily_stats(blocks_table.read()), f"{folder}/table", _DAILY_FEED_KEY
    )

    def update_daily_stats(batch_df: DataFrame) -> None:
        affected_keys_df = blocks_table.upsert(batch_df).select(*_DAILY_FEED_KEY)
        in_range_df = filter_to_batch_date_range(
            affected_keys_df, blocks_table.read(), "delivery_date"
        )
        daily_table.upsert(
            aggregate_daily_stats(
                join_summary(
                    in_range_df,
                    affected_keys_df.distinct(),
                    _DAILY_FEED_KEY,
                    "left_semi",
                )
            )
        )

    return LiveTable(
        start_foreach_batch(block_counts_df, folder, every, update_daily_stats),
        daily_table.read,
    )
