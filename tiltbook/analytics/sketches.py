"""Approximate firm-wide aggregates using mergeable sketches.

Sketches keep the shuffle size fixed per group and task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.operators.benchmarks import get_primary_benchmarks
from tiltbook.terms import PORTFOLIO_DATE_KEY

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def approx_contribution_quantiles(
    holdings: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate quantiles of stock-specific contributions by date and sector.

    Each estimate is an input value, with a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = ", ".join(map(str, QUANTILES.values()))
    quantiles_sql = (
        f"percentile_approx(specific_contrib, array({probabilities}), {accuracy})"
    )
    return (
        holdings.groupBy("as_of", "sector")
        .agg(
            F.expr("count(specific_contrib) AS value_count"),
            F.expr(f"{quantiles_sql} AS estimates"),
        )
        .filter("value_count > 0")
        .selectExpr(
            "* EXCEPT (estimates)",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def distinct_assets(
    holdings: DataFrame, benchmark_members: DataFrame, sketch_bits: int = 15
) -> DataFrame:
    """Estimate the distinct assets held by each benchmark's portfolios, per date and overall.

    The default HyperLogLog sketch has a standard error of 0.6%. The portfolio count is exact.
    """
    # Hash the IDs first because hll_sketch_agg ignores empty strings.
    sketches_df = holdings.groupBy(*PORTFOLIO_DATE_KEY).agg(
        F.expr(f"hll_sketch_agg(xxhash64(asset_id), {sketch_bits}) AS sketch")
    )
    return (
        sketches_df.join(get_primary_benchmarks(benchmark_members), "portfolio_id")
        .selectExpr("*", "explode(array(string(as_of), 'all')) AS period_label")
        .groupBy("benchmark_name", "period_label")
        .agg(
            F.expr("count(DISTINCT portfolio_id) AS portfolio_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_assets"),
        )
    )
