"""Queries on the daily reports: decompositions, time series, realised performance and risk."""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.analytics import performance
from tiltbook.operators import daily
from tiltbook.queries.sql_parts import (
    dated_rows_sql,
    iso_date_sql,
    percent_sql,
    percent_columns_sql,
)
from tiltbook.sources.tables import read_table
from tiltbook.terms import BETA_REPORT, COMPONENT_PREFIXES, PORTFOLIO_DATE_KEY

_PERIOD_FIGURES = percent_columns_sql(
    f"{prefix}_pct" for prefix in COMPONENT_PREFIXES.values()
)
_CUMULATIVE_FIGURES = percent_columns_sql(
    f"{prefix}_cum" for prefix in COMPONENT_PREFIXES.values()
)


def _read_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_rows")


def _month_ends_sql(report: str, first_row: int = 4) -> str:
    return f"""(
        SELECT *, date_trunc('month', obs_date)::DATE AS month_start
        FROM {dated_rows_sql(report)} WHERE row_no >= {first_row}
        QUALIFY obs_date = max(obs_date) OVER (PARTITION BY portfolio_id, as_of, month_start))"""


def _last_month_end_sql(report: str) -> str:
    return f"""(
        SELECT * FROM {_month_ends_sql(report)}
        QUALIFY row_no = max(row_no) OVER (PARTITION BY portfolio_id, as_of))"""


def _unpivot_components_sql(ending: str) -> str:
    value_exprs = ", ".join(
        percent_sql(f"{prefix}_{ending}") for prefix in COMPONENT_PREFIXES.values()
    )
    return f"unnest([{value_exprs}])::DOUBLE AS contribution"


def _deduplicate_days_sql(report: str, keys: str, predicate: str) -> str:
    return f"""(
        SELECT * FROM {dated_rows_sql(report)} WHERE {predicate}
        QUALIFY row_number() OVER (
            PARTITION BY {keys}, obs_date ORDER BY as_of DESC, row_no DESC) = 1)"""


def return_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end return contributions by component, with a year-to-date total row."""
    return daily.return_decomposition(_read_daily_rows(spark, data_dir))


RETURN_DECOMPOSITION_SQL = f"""
SELECT portfolio_id, as_of, row_no, false AS is_total, month_start,
       {percent_columns_sql(["active_cum"])}, {_PERIOD_FIGURES}
FROM {_month_ends_sql("factors_return_decomp_by_factor")}
UNION ALL
SELECT portfolio_id, as_of, row_no, true, NULL, {percent_sql("active_cum")}::DOUBLE, {_CUMULATIVE_FIGURES}
FROM {_last_month_end_sql("factors_return_decomp_by_factor")}
"""


def return_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's year-to-date contribution to active return."""
    return daily.get_return_contribution(return_decomposition(spark, data_dir))


RETURN_CONTRIBUTION_SQL = f"""
SELECT portfolio_id, as_of, unnest({list(COMPONENT_PREFIXES)}) AS component, {_unpivot_components_sql("cum")}
FROM {_last_month_end_sql("factors_return_decomp_by_factor")}
"""


def risk_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-end time series of forecast active risk and its components."""
    return daily.risk_decomposition(_read_daily_rows(spark, data_dir))


RISK_DECOMPOSITION_SQL = f"""
SELECT portfolio_id, as_of, row_no, month_start, {_PERIOD_FIGURES}
FROM {_month_ends_sql("factors_risk")}
"""


def latest_risk_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's forecast active risk, one row per component."""
    return daily.get_latest_risk_contribution(risk_decomposition(spark, data_dir))


LATEST_RISK_CONTRIBUTION_SQL = f"""
SELECT portfolio_id, as_of, unnest({list(COMPONENT_PREFIXES)}) AS component, month_start,
       {_unpivot_components_sql("pct")}
FROM {_last_month_end_sql("factors_risk")}
"""


def month_end_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted beta on each month's last reported day, which the reported mean omits."""
    daily_beta = daily.get_dated_rows(_read_daily_rows(spark, data_dir), BETA_REPORT)
    month_ends = daily.sample_month_ends(daily_beta)
    return month_ends.select(
        *PORTFOLIO_DATE_KEY, "row_no", "month_start", "obs_date", "beta"
    )


MONTH_END_BETA_SQL = f"""
SELECT portfolio_id, as_of, row_no, month_start, obs_date, beta
FROM {_month_ends_sql("beta", first_row=0)}
"""


def return_attribution_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily benchmark, portfolio and active returns, excluding summary statistics rows."""
    return daily.get_return_series(_read_daily_rows(spark, data_dir))


RETURN_ATTRIBUTION_SERIES_SQL = f"""
SELECT portfolio_id, as_of, row_no, row_label, {iso_date_sql("row_label")} AS obs_date,
       {percent_columns_sql(["benchmark_pct", "managed_pct", "active_pct"])}
FROM daily_rows
WHERE report = 'time_series_return_attr' AND NOT regexp_matches(row_label, 'Mean|Std Dev|Min|Max')
"""


def linked_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each portfolio's daily returns across exports and compound them by month."""
    return performance.compute_monthly_returns(_read_daily_rows(spark, data_dir))


_BOTH_READABLE = (
    f"{percent_sql('managed_pct')} + {percent_sql('benchmark_pct')} IS NOT NULL"
)
LINKED_MONTHLY_RETURNS_SQL = f"""
SELECT portfolio_id, date_trunc('month', obs_date)::DATE AS month_start,
       count(*)::INT AS day_count,
       product(1 + {percent_sql("managed_pct")}::DOUBLE) - 1 AS managed_return,
       product(1 + {percent_sql("benchmark_pct")}::DOUBLE) - 1 AS benchmark_return,
       managed_return - benchmark_return AS active_return
FROM {_deduplicate_days_sql("time_series_return_attr", "portfolio_id", _BOTH_READABLE)}
GROUP BY 1, 2
"""


def rolling_tracking_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's realised tracking error over a rolling 20-trading-day window."""
    return performance.compute_tracking_error(_read_daily_rows(spark, data_dir))


_ACTIVE_READABLE = f"{percent_sql('active_pct')} IS NOT NULL"
ROLLING_TRACKING_ERROR_SQL = f"""
SELECT portfolio_id, obs_date, {percent_sql("active_pct")}::DOUBLE AS active_return,
       CASE WHEN row_number() OVER days >= 20
            THEN stddev_samp(active_return) OVER (days ROWS 19 PRECEDING) * sqrt(252)
       END AS tracking_error
FROM {_deduplicate_days_sql("time_series_return_attr", "portfolio_id", _ACTIVE_READABLE)}
WINDOW days AS (PARTITION BY portfolio_id ORDER BY obs_date)
"""


def active_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown and recovery date of each export's cumulative active return."""
    return performance.compute_max_drawdown(_read_daily_rows(spark, data_dir))


_LEVEL_DAYS = _deduplicate_days_sql(
    "factors_return_decomp_by_factor",
    "portfolio_id, as_of",
    f"{percent_sql('active_cum')} IS NOT NULL",
)
ACTIVE_DRAWDOWN_SQL = f"""
WITH days AS (
    SELECT portfolio_id, as_of, obs_date, {percent_sql("active_cum")} AS level,
           greatest(0, max(level) OVER (PARTITION BY portfolio_id, as_of ORDER BY obs_date)) AS peak
    FROM {_LEVEL_DAYS}
), troughs AS (
    SELECT *, peak - level AS fall FROM days
    QUALIFY row_number() OVER (PARTITION BY portfolio_id, as_of ORDER BY fall DESC, obs_date) = 1
)
SELECT portfolio_id, as_of, fall::DOUBLE AS max_drawdown,
       if(fall > 0, obs_date, NULL) AS trough_date, if(fall > 0, peak, NULL)::DOUBLE AS peak_value,
       (SELECT min(d.obs_date) FROM days d
        WHERE d.portfolio_id = t.portfolio_id AND d.as_of = t.as_of
          AND d.obs_date > t.obs_date AND d.level >= t.peak AND t.fall > 0) AS recovery_date
FROM troughs t
"""


def risk_forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest forecast active risk against subsequent active returns."""
    return performance.compute_forecast_bias(_read_daily_rows(spark, data_dir))


_ACTIVE_POSITIVE = f"{percent_sql('active_pct')} > 0"
RISK_FORECAST_BIAS_SQL = f"""
WITH scores AS (
    SELECT r.portfolio_id, r.as_of, {percent_sql("f.active_pct")}::DOUBLE AS forecast,
           {percent_sql("r.active_pct")}::DOUBLE * sqrt(252) / forecast AS score
    FROM {_deduplicate_days_sql("time_series_return_attr", "portfolio_id, as_of", _ACTIVE_READABLE)} r
    ASOF JOIN {_deduplicate_days_sql("factors_risk", "portfolio_id, as_of", _ACTIVE_POSITIVE)} f
      ON r.portfolio_id = f.portfolio_id AND r.as_of = f.as_of AND r.obs_date > f.obs_date
)
SELECT portfolio_id, as_of, count(*) AS day_count, avg(forecast) AS mean_forecast,
       stddev_samp(score) AS bias, count(*) FILTER (abs(score) > 2) AS breaches
FROM scores GROUP BY ALL
"""
