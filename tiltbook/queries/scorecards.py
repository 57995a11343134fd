"""Queries on headline metrics and benchmark membership."""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.analytics.league import rank_within_benchmark
from tiltbook.operators import scorecard
from tiltbook.operators.benchmarks import assign_benchmarks
from tiltbook.queries.sql_parts import (
    PRIMARY_BENCHMARKS_SQL,
    finite_number_sql,
    first_row_by_label_sql,
    percent_sql,
)
from tiltbook.sources.tables import read_table


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-period risk of the nine headline sources of return."""
    return scorecard.risk_summary(read_table(spark, data_dir, "summary_rows"))


RISK_SUMMARY_SQL = f"""
SELECT portfolio_id, as_of, row_no, row_label AS source_of_return, cell_text AS risk_text,
       {percent_sql("cell_text")}::DOUBLE AS risk
FROM summary_rows
WHERE report = 'factors_return_attribution' AND row_label IN {scorecard.HEADLINE_SOURCES}
"""


def portfolio_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active share, active risk, beta and three return effects per portfolio and date."""
    summary_rows = read_table(spark, data_dir, "summary_rows")
    return scorecard.build_scorecards(
        summary_rows, read_table(spark, data_dir, "portfolios")
    )


def scorecards_sql(portfolio_dates_sql: str) -> str:
    """Return scorecard SQL for the portfolios and dates selected by ``portfolio_dates_sql``."""
    effect_columns = ", ".join(
        f"""CASE WHEN profile = 'aggregate' OR has_returns IS NULL THEN NULL
                 WHEN {name}.row_no IS NULL THEN 0
                 ELSE {percent_sql(f"{name}.cell_text")} END::DOUBLE AS {name}"""
        for name in ("allocation", "selection", "currency")
    )
    return f"""
    SELECT portfolio_id, as_of, portfolio_name, portfolio_code,
           {percent_sql("share.cell_text")}::DOUBLE AS active_share,
           {percent_sql("risk.cell_text")}::DOUBLE AS active_risk,
           {finite_number_sql("beta.cell_text")} AS predicted_beta, {effect_columns}
    FROM ({portfolio_dates_sql}) JOIN portfolios USING (portfolio_id)
    LEFT JOIN (SELECT DISTINCT portfolio_id, as_of, true AS has_returns FROM summary_rows
               WHERE report = 'as_return_table') USING (portfolio_id, as_of)
    LEFT JOIN {first_row_by_label_sql("port_sum", "Active Share")} share USING (portfolio_id, as_of)
    LEFT JOIN {first_row_by_label_sql("port_sum", "Active Risk")} risk USING (portfolio_id, as_of)
    LEFT JOIN {first_row_by_label_sql("port_sum", "Predicted Beta")} beta USING (portfolio_id, as_of)
    LEFT JOIN {first_row_by_label_sql("as_return_table", "Allocation")} allocation USING (portfolio_id, as_of)
    LEFT JOIN {first_row_by_label_sql("as_return_table", "Selection")} selection USING (portfolio_id, as_of)
    LEFT JOIN {first_row_by_label_sql("as_return_table", "Currency")} currency USING (portfolio_id, as_of)
    """


PORTFOLIO_SCORECARD_SQL = scorecards_sql(
    "SELECT DISTINCT portfolio_id, as_of FROM summary_rows WHERE report = 'port_sum'"
)


def beta_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean predicted beta reported in the export for each portfolio and date."""
    daily_rows = read_table(spark, data_dir, "daily_rows")
    return scorecard.get_mean_betas(
        daily_rows, read_table(spark, data_dir, "portfolios")
    )


BETA_SUMMARY_SQL = """
SELECT portfolio_id, as_of, portfolio_name,
       first(beta ORDER BY row_no) FILTER (row_label = 'Mean') AS mean_beta
FROM daily_rows LEFT JOIN portfolios USING (portfolio_id) WHERE report = 'beta' GROUP BY ALL
"""


def benchmark_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each portfolio to the first benchmark that lists it as a member."""
    members = read_table(spark, data_dir, "benchmark_members")
    return assign_benchmarks(read_table(spark, data_dir, "portfolios"), members)


BENCHMARK_ASSIGN_SQL = f"""
SELECT portfolio_id, portfolio_name, benchmark_name, priority
FROM portfolios JOIN {PRIMARY_BENCHMARKS_SQL} USING (portfolio_id)
"""


def peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank portfolios by active return within each benchmark and add the return-to-risk ratio."""
    members = read_table(spark, data_dir, "benchmark_members")
    return rank_within_benchmark(read_table(spark, data_dir, "summary_rows"), members)


PEER_RANKING_SQL = f"""
WITH entrants AS (
    SELECT portfolio_id, as_of, benchmark_name,
           {percent_sql("gain.cell_text")} AS gained, {percent_sql("risk.cell_text")}::DOUBLE AS active_risk
    FROM {first_row_by_label_sql("as_return_table", "Total Active")} gain
    LEFT JOIN {first_row_by_label_sql("port_sum", "Active Risk")} risk USING (portfolio_id, as_of)
    JOIN {PRIMARY_BENCHMARKS_SQL} USING (portfolio_id)
    WHERE gained IS NOT NULL
)
SELECT portfolio_id, as_of, benchmark_name, gained::DOUBLE AS active_return, active_risk,
       if(active_risk > 0, active_return / active_risk, NULL) AS return_to_risk,
       rank() OVER (peers ORDER BY gained DESC) AS peer_rank, count(*) OVER peers AS peer_count,
       (median(gained * 1.0) OVER peers)::DOUBLE AS peer_median
FROM entrants WINDOW peers AS (PARTITION BY benchmark_name, as_of)
"""
