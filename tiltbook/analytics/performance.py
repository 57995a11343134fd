"""Realised performance and risk metrics computed from the daily reports.

Every series is aggregated to one row per day before any window function is applied, so window
partition size is bounded by the number of days rather than by the input row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.aggregates import exact_arithmetic_sql
from tiltbook.functions.cells import parse_percent_columns
from tiltbook.operators.daily import get_dated_rows
from tiltbook.terms import (
    DAILY_CONTRIBUTION_REPORT,
    DAILY_RETURN_REPORT,
    DAILY_RISK_REPORT,
    PORTFOLIO_DATE_KEY,
)

TRADING_DAYS_PER_YEAR = 252


def stitch_daily_returns(daily_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate overlapping exports into one daily return series per portfolio.

    Among each day's rows where all ``columns`` parse, keep the last row of the latest export.
    """
    returns_df = parse_percent_columns(
        get_dated_rows(daily_rows, DAILY_RETURN_REPORT), columns
    )
    return (
        returns_df.dropna(subset=list(columns))
        .groupBy("portfolio_id", "obs_date")
        .agg(*(F.expr(f"max_by({c}, struct(as_of, row_no)) AS {c}") for c in columns))
    )


def compute_monthly_returns(daily_rows: DataFrame) -> DataFrame:
    """Compound portfolio and benchmark returns by calendar month and derive the active return."""
    daily_df = stitch_daily_returns(daily_rows, ["managed_pct", "benchmark_pct"])
    monthly_df = daily_df.groupBy(
        "portfolio_id", F.expr("trunc(obs_date, 'month') AS month_start")
    ).agg(
        F.expr("int(count(*)) AS day_count"),
        (F.product(F.expr("1 + managed_pct")) - 1).alias("managed_return"),
        (F.product(F.expr("1 + benchmark_pct")) - 1).alias("benchmark_return"),
    )
    return monthly_df.selectExpr(
        "*", "managed_return - benchmark_return AS active_return"
    )


def compute_tracking_error(daily_rows: DataFrame, window_days: int = 20) -> DataFrame:
    """Compute annualised tracking error over a rolling window of ``window_days`` trading days.

    The result is null until the window is full.
    """
    window = f"OVER (PARTITION BY portfolio_id ORDER BY obs_date ROWS {window_days - 1} PRECEDING)"
    annualised_stddev = (
        f"stddev_samp(active_pct) {window} * sqrt({TRADING_DAYS_PER_YEAR})"
    )
    return stitch_daily_returns(daily_rows, ["active_pct"]).selectExpr(
        "portfolio_id",
        "obs_date",
        "active_pct AS active_return",
        f"if(count(*) {window} = {window_days}, {annualised_stddev}, NULL) AS tracking_error",
    )


def compute_max_drawdown(daily_rows: DataFrame) -> DataFrame:
    """Compute each export's maximum drawdown in cumulative active return, and its recovery date.

    The cumulative return starts the year at 0, which counts as the initial peak.
    """
    daily_df = (
        parse_percent_columns(
            get_dated_rows(daily_rows, DAILY_CONTRIBUTION_REPORT), ["active_cum"]
        )
        .filter("active_cum IS NOT NULL")
        .groupBy(*PORTFOLIO_DATE_KEY, "obs_date")
        .agg(F.expr("max_by(active_cum, row_no) AS level"))
    )
    partition_clause = "PARTITION BY portfolio_id, as_of"
    running_peak = (
        f"greatest(max(level) OVER ({partition_clause} ORDER BY obs_date), 0)"
    )
    trough = f"min(struct({exact_arithmetic_sql('level - peak')} AS fall, obs_date, peak)) OVER ({partition_clause})"
    drawdown_df = daily_df.selectExpr("*", f"{running_peak} AS peak").selectExpr(
        "*", f"{trough} AS low"
    )
    is_recovered = "obs_date > low.obs_date AND level >= low.peak"
    return (
        drawdown_df.groupBy(*PORTFOLIO_DATE_KEY, "low")
        .agg(F.expr(f"min(obs_date) FILTER (WHERE {is_recovered}) AS recovered"))
        .selectExpr(
            *PORTFOLIO_DATE_KEY,
            "abs(low.fall) AS max_drawdown",
            "if(low.fall < 0, low.obs_date, NULL) AS trough_date",
            "if(low.fall < 0, low.peak, NULL) AS peak_value",
            "if(low.fall < 0, recovered, NULL) AS recovery_date",
        )
    )


def compute_forecast_bias(
    daily_rows: DataFrame, breach_threshold: float = 2.0
) -> DataFrame:
    """Backtest active risk forecasts by standardising each return by the latest prior forecast.

    ``bias`` is the standard deviation of these z-scores. Above 1, risk was underestimated.
    """
    report_df = get_dated_rows(daily_rows, DAILY_RETURN_REPORT, DAILY_RISK_REPORT)
    last_value_template = (
        "max_by(active_pct, row_no) FILTER (WHERE report = '{}' AND active_pct {})"
    )
    daily_df = (
        parse_percent_columns(report_df, ["active_pct"])
        .groupBy(*PORTFOLIO_DATE_KEY, "obs_date")
        .agg(
            F.expr(
                last_value_template.format(DAILY_RETURN_REPORT, "IS NOT NULL")
            ).alias("realised"),
            F.expr(last_value_template.format(DAILY_RISK_REPORT, "> 0")).alias(
                "issued"
            ),
        )
    )
    prior_window = """OVER (PARTITION BY portfolio_id, as_of ORDER BY obs_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        daily_df.selectExpr("*", f"last(issued, true) {prior_window} AS forecast")
        .filter("realised IS NOT NULL AND forecast IS NOT NULL")
        .selectExpr(
            "*", f"realised * sqrt({TRADING_DAYS_PER_YEAR}) / forecast AS score"
        )
        .groupBy(*PORTFOLIO_DATE_KEY)
        .agg(
            F.expr("count(*) AS day_count"),
            F.expr("avg(forecast) AS mean_forecast"),
            F.expr("stddev_samp(score) AS bias"),
            F.expr(f"count_if(abs(score) > {breach_threshold}) AS breaches"),
        )
    )
