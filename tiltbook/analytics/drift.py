"""Style drift: the deviation of a portfolio's style exposures from their trailing mean."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.months import month_number
from tiltbook.terms import PORTFOLIO_DATE_KEY


def compute_style_drift(history: DataFrame, lookback_months: int = 12) -> DataFrame:
    """Compare each style exposure with its mean over the preceding calendar months."""
    exposures = (
        history.dropna(subset=["style", "exposure"])
        .groupBy(*PORTFOLIO_DATE_KEY, "style")
        .agg(F.expr("avg(exposure) AS exposure"))
        .withColumn("month", month_number("as_of"))
    )
    baseline_window = f"""OVER (PARTITION BY portfolio_id, style ORDER BY month
                         RANGE BETWEEN {lookback_months} PRECEDING AND 1 PRECEDING)"""
    return exposures.selectExpr(
        "* EXCEPT (month)",
        f"int(count(*) {baseline_window}) AS baseline_dates",
        f"avg(exposure) {baseline_window} AS baseline_mean",
        f"stddev_samp(exposure) {baseline_window} AS baseline_sd",
    ).selectExpr("*", "exposure - baseline_mean AS drift")
