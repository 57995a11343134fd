"""Report tables that are updated incrementally from streaming input rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.cells import parse_percent_columns
from tiltbook.operators.deliveries import deduplicate_latest_delivery
from tiltbook.operators.factors import FACTOR_GROUPS, join_returns_with_risks
from tiltbook.operators.holdings import clean_holdings, stock_selection
from tiltbook.operators.styles import get_portfolio_level_rows
from tiltbook.skew import join_summary
from tiltbook.storage.keyed_table import KeyedTable
from tiltbook.streaming.live import (
    LiveTable,
    start_append_stream,
    start_foreach_batch,
    start_upsert_stream,
    filter_to_batch_date_range,
)
from tiltbook.terms import PORTFOLIO_DATE_KEY, STYLE_COLUMNS


def live_stock_selection(
    asset_rows: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain the stock selection table. State is one row of sums per portfolio, date and sector."""
    selection_df = stock_selection(clean_holdings(asset_rows))
    return start_upsert_stream(
        selection_df, [*PORTFOLIO_DATE_KEY, "sector"], folder, every
    )


def live_latest_style(
    style_rows: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain each portfolio's latest style exposures. Restating an earlier date has no effect."""
    record_sql = f"struct(as_of, exported_at, {', '.join(STYLE_COLUMNS)})"
    latest_df = (
        get_portfolio_level_rows(style_rows)
        .groupBy("portfolio_id")
        .agg(
            F.expr(f"max_by({record_sql}, struct(as_of, exported_at, -row_no)) AS line")
        )
        .selectExpr("portfolio_id", "line.*")
    )
    return start_upsert_stream(latest_df, ["portfolio_id"], folder, every)


def live_factor_attribution(
    factor_rows: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Join each factor's return and risk, appending the result once both arrive, in either order."""
    joined_df = join_returns_with_risks(factor_rows, *FACTOR_GROUPS, how="inner")
    return start_append_stream(joined_df, folder, every)


def start_sector_history_stream(
    sector_rows: DataFrame,
    portfolios: DataFrame,
    initial_history: DataFrame,
    folder: str,
    every: str | None = None,
) -> LiveTable:
    """Maintain the sector history of the portfolios that have ``sector_history`` enabled.

    Each micro-batch is unioned with the stored rows for its keys and deduplicated to the latest
    delivery. This reassembles deliveries split across batches and makes stale or replayed ones no-ops.
    """
    keys = list(PORTFOLIO_DATE_KEY)
    initial_df = initial_history.selectExpr(
        "*", "timestamp(NULL) AS exported_at", "bigint(NULL) AS row_no"
    )
    history_table = KeyedTable.shaped_like(initial_df, f"{folder}/table", keys)
    history_table.start_from(initial_df)

    def merge_batch(batch_df: DataFrame) -> None:
        streamed_df = filter_to_batch_date_range(batch_df, history_table.read()).filter(
            "exported_at IS NOT NULL"
        )
        affected_df = join_summary(
            streamed_df, batch_df.select(*keys).distinct(), keys, "left_semi"
        )
        history_table.upsert(
            deduplicate_latest_delivery(affected_df.unionByName(batch_df), keys)
        )

    enabled_df = sector_rows.join(
        portfolios.filter("sector_history"), "portfolio_id", "left_semi"
    )
    updates_df = parse_percent_columns(enabled_df, ["active_exposure"]).select(
        *initial_df.columns
    )
    query = start_foreach_batch(updates_df, folder, every, merge_batch)
    return LiveTable(query, lambda: history_table.read().drop("row_no"))
