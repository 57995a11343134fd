"""Build month-end return and risk decompositions and daily return series from the daily reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.cells import day, parse_percent_columns
from tiltbook.functions.literals import format_sql_literals
from tiltbook.operators.ranking import top_n_per_group
from tiltbook.operators.reshape import unpivot
from tiltbook.skew import join_summary
from tiltbook.terms import (
    COMPONENT_PREFIXES,
    DAILY_CONTRIBUTION_REPORT,
    DAILY_RETURN_REPORT,
    DAILY_RISK_REPORT,
    PORTFOLIO_DATE_KEY,
)

# Labels of a daily report's summary statistics. The decompositions skip this many leading rows.
STATISTIC_LABELS = ("Mean", "Std Dev", "Min", "Max")

_PERIOD_COLUMNS = {name: f"{prefix}_pct" for name, prefix in COMPONENT_PREFIXES.items()}
_RETURN_COLUMNS = ("benchmark_pct", "managed_pct", "active_pct")


def get_dated_rows(daily_rows: DataFrame, *reports: str) -> DataFrame:
    """Return the rows of the given reports whose label parses as a date, added as ``obs_date``."""
    report_rows = daily_rows.filter(f"report IN ({format_sql_literals(reports)})")
    return report_rows.withColumn("obs_date", day("row_label")).filter(
        "obs_date IS NOT NULL"
    )


def sample_month_ends(
    dated_rows: DataFrame,
    bucket_size: int = 10_000,
    keys: Sequence[str] = PORTFOLIO_DATE_KEY,
) -> DataFrame:
    """Return the rows on the latest ``obs_date`` per export and month, with ``month_start`` added.

    Values are not aggregated, and all rows on that date are kept. ``is_last`` flags the last
    returned row of each file.

    Each task first drops the earlier dates within every bucket of ``bucket_size`` rows. This keeps
    the shuffle small and prevents a heavily repeated date from skewing a single task.
    """
    with_month = dated_rows.selectExpr("*", "trunc(obs_date, 'month') AS month_start")
    partition_by = ", ".join(keys)
    recency_rank_sql = f"""rank() OVER (PARTITION BY {partition_by}, month_start, row_no DIV {bucket_size}
                               ORDER BY obs_date DESC)"""
    candidates = with_month.selectExpr("*", f"{recency_rank_sql} AS recency").filter(
        "recency = 1"
    )
    last_row_no_sql = f"max(closing.row_no) OVER (PARTITION BY {partition_by})"
    month_end_dates = (
        with_month.groupBy(*keys, "month_start")
        .agg(F.expr("max(struct(obs_date, row_no)) AS closing"))
        .selectExpr(*keys, "closing.obs_date", f"{last_row_no_sql} AS last_row_no")
    )
    return join_summary(candidates, month_end_dates, [*keys, "obs_date"]).selectExpr(
        "* EXCEPT (recency, last_row_no)", "row_no = last_row_no AS is_last"
    )


def get_last_row_per_export(df: DataFrame) -> DataFrame:
    """Return each export's last row in file order: the earliest date if sorted newest first."""
    return top_n_per_group(df, PORTFOLIO_DATE_KEY, "row_no DESC").drop("rank_no")


def return_decomposition(daily_rows: DataFrame) -> DataFrame:
    """Return month-end return contributions and a year-to-date total row for each export.

    The total row holds the last row's cumulative values, so it is not the sum of the months.
    """
    is_total_sql = "explode(if(is_last, array(false, true), array(false)))"
    rows = _get_month_end_rows(daily_rows, DAILY_CONTRIBUTION_REPORT).withColumn(
        "is_total", F.expr(is_total_sql)
    )
    decomposition = rows.selectExpr(
        *PORTFOLIO_DATE_KEY,
        "row_no",
        "is_total",
        "if(is_total, NULL, month_start) AS month_start",
        "active_cum",
        *(
            f"if(is_total, {prefix}_cum, {prefix}_pct) AS {prefix}_pct"
            for prefix in COMPONENT_PREFIXES.values()
        ),
    )
    return parse_percent_columns(
        decomposition, ["active_cum", *_PERIOD_COLUMNS.values()]
    )


def get_return_contribution(decomposition: DataFrame) -> DataFrame:
    """Unpivot the total row of a return decomposition to one row per component."""
    totals = decomposition.filter("is_total")
    return unpivot(
        totals, PORTFOLIO_DATE_KEY, _PERIOD_COLUMNS, "component", "contribution"
    )


def risk_decomposition(daily_rows: DataFrame) -> DataFrame:
    """Return the forecast active risk and its components at each month end."""
    month_end_rows = _get_month_end_rows(daily_rows, DAILY_RISK_REPORT)
    decomposition = month_end_rows.selectExpr(
        *PORTFOLIO_DATE_KEY, "row_no", "month_start", *_PERIOD_COLUMNS.values()
    )
    return parse_percent_columns(decomposition, _PERIOD_COLUMNS.values())


def get_latest_risk_contribution(decomposition: DataFrame) -> DataFrame:
    """Unpivot the last row of a risk decomposition to one row per component."""
    id_columns = [*PORTFOLIO_DATE_KEY, "month_start"]
    components = unpivot(
        get_last_row_per_export(decomposition),
        id_columns,
        _PERIOD_COLUMNS,
        "component",
        "contribution",
    )
    return components.select(
        *PORTFOLIO_DATE_KEY, "component", "month_start", "contribution"
    )


def get_return_series(daily_rows: DataFrame) -> DataFrame:
    """Return daily benchmark, portfolio and active returns, excluding summary statistics rows."""
    is_not_statistic = " AND ".join(
        f"NOT contains(row_label, '{label}')" for label in STATISTIC_LABELS
    )
    return_rows = daily_rows.filter(
        f"report = '{DAILY_RETURN_REPORT}' AND {is_not_statistic}"
    )
    dated_rows = return_rows.withColumn("obs_date", day("row_label"))
    series = dated_rows.selectExpr(
        *PORTFOLIO_DATE_KEY, "row_no", "row_label", "obs_date", *_RETURN_COLUMNS
    )
    return parse_percent_columns(series, _RETURN_COLUMNS)


def _get_month_end_rows(daily_rows: DataFrame, report: str) -> DataFrame:
    return sample_month_ends(
        get_dated_rows(daily_rows.filter(f"row_no >= {len(STATISTIC_LABELS)}"), report)
    )
