"""Peer rankings of portfolios that share a benchmark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.aggregates import exact_sum_sql
from tiltbook.operators.benchmarks import get_primary_benchmarks
from tiltbook.operators.ranking import add_group_positions
from tiltbook.operators.scorecard import extract_headline_metrics
from tiltbook.skew import join_summary
from tiltbook.terms import PORTFOLIO_DATE_KEY


def rank_within_benchmark(
    summary_rows: DataFrame, benchmark_members: DataFrame
) -> DataFrame:
    """Rank portfolios by active return per benchmark and date, and add the exact peer median.

    Ties share a rank. Ranking is distributed, so a large benchmark never has to fit in one task.
    """
    peer_group_keys = ["benchmark_name", "as_of"]
    portfolio_metrics = (
        extract_headline_metrics(summary_rows)
        .filter("active_return IS NOT NULL")
        .join(get_primary_benchmarks(benchmark_members), "portfolio_id")
        .select("portfolio_id", *peer_group_keys, "active_return", "active_risk")
    )
    indexed = add_group_positions(
        portfolio_metrics, peer_group_keys, [F.desc("active_return"), "portfolio_id"]
    )
    ranks = indexed.groupBy(*peer_group_keys, "active_return").agg(
        F.expr("min(position) + 1 AS peer_rank")
    )
    medians = (
        indexed.filter("position IN ((group_size - 1) DIV 2, group_size DIV 2)")
        .groupBy(*peer_group_keys)
        .agg(F.expr(f"{exact_sum_sql('active_return')} / count(*) AS peer_median"))
    )
    return (
        indexed.transform(join_summary, ranks, [*peer_group_keys, "active_return"])
        .transform(join_summary, medians, peer_group_keys)
        .selectExpr(
            *PORTFOLIO_DATE_KEY,
            "benchmark_name",
            "active_return",
            "active_risk",
            "if(active_risk > 0, active_return / active_risk, NULL) AS return_to_risk",
            "peer_rank",
            "group_size AS peer_count",
            "peer_median",
        )
    )
