"""Helpers for joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_UNBOUNDED_PARTITIONS = 2**31 - 1


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate grouped by the same ``keys``, allowing skew join optimization.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join read
    directly from a shuffle, which an aggregate already partitioned by the join keys does not.
    Hiding that partitioning costs one extra shuffle of the smaller side.
    """
    return rows.join(unpartitioned(summary), list(keys), how)


def unpartitioned(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning of ``rows`` from the planner with a no-op ``coalesce``.

    Spark skips skew join optimization if a downstream operator relies on the join's partitioning.
    """
    return rows.coalesce(_UNBOUNDED_PARTITIONS)
