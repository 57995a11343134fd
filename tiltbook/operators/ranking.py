"""Rank and number rows within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltbook.storage.scratch import cut_lineage


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, n: int = 1
) -> DataFrame:
    """Return the top ``n`` rows per group by the SQL ``order_by``, with a 1-based ``rank_no``.

    Spark applies the limit in each task before the shuffle, so a large group shuffles no more data
    than a small one.
    """
    rank_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{rank_sql} AS rank_no").filter(f"rank_no <= {n}")


def add_group_positions(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, and the ``group_size``.

    A window function would sort an entire group in one task. Instead, rows are range-partitioned
    and sorted, and each partition is offset by the group's row count in earlier partitions.
    ``order_cols`` should include a tiebreaker so that equal values can also span partitions.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    # Range boundaries are sampled, so materialize the numbering before it is used twice.
    numbered_df = cut_lineage(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS serial",
        )
    )
    partition_stats_df = numbered_df.groupBy(*group_cols, "range_no").agg(
        F.expr("count(*) AS size"), F.expr("max(serial) AS last_serial")
    )
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    offsets_df = partition_stats_df.selectExpr(
        *group_cols,
        "range_no",
        f"sum(size) OVER ({partition_clause} ORDER BY range_no) - 1 - last_serial AS shift",
        f"sum(size) OVER ({partition_clause}) AS group_size",
    )
    return numbered_df.join(offsets_df, [*group_cols, "range_no"]).selectExpr(
        *df.columns, "serial + shift AS position", "group_size"
    )


def assign_sheet_positions(
    portfolios: DataFrame, group_cols: Sequence[str], per_sheet: int
) -> DataFrame:
    """Assign a ``title``, ``position`` and ``sheet_no`` to each group's portfolios in name order.

    Titles include the portfolio code because names may be null or duplicated.
    """
    title_sql = (
        "coalesce(concat(portfolio_name, ' (', portfolio_code, ')'), portfolio_code)"
    )
    titled_df = portfolios.selectExpr(
        *group_cols, "portfolio_id", "portfolio_name", f"{title_sql} AS title"
    )
    ranked_df = add_group_positions(
        titled_df, group_cols, [F.asc_nulls_last("portfolio_name"), "portfolio_id"]
    )
    sheet_no_sql = f"int(position DIV {per_sheet}) + 1"
    return ranked_df.selectExpr(
        *group_cols, "portfolio_id", "title", "position", f"{sheet_no_sql} AS sheet_no"
    )
