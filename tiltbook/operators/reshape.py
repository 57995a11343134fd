"""Pivot, unpivot and period-over-period alignment helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.csv_text import format_csv_line_sql
from tiltbook.functions.literals import literal, format_sql_literals


def build_pivot_aggregates(
    label_col: str, value_col: str, columns_by_label: Mapping[str, str]
) -> list[Column]:
    """Build aggregates that pivot each label's maximum ``value_col`` into its mapped column.

    These need one shuffle, whereas ``pivot`` needs two.
    """
    return [
        F.expr(
            f"max({value_col}) FILTER (WHERE {label_col} = {literal(label)}) AS `{name}`"
        )
        for label, name in columns_by_label.items()
    ]


def unpivot(
    df: DataFrame,
    id_cols: Sequence[str],
    columns_by_label: Mapping[str, str],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot the mapped columns into label-value rows, preserving nulls."""
    stack_args = ", ".join(
        f"{literal(label)}, {name}" for label, name in columns_by_label.items()
    )
    return df.selectExpr(
        *id_cols,
        f"stack({len(columns_by_label)}, {stack_args}) AS ({label_col}, {value_col})",
    )


def align_with_prior_period(
    df: DataFrame,
    series_cols: Sequence[str],
    period_col: str,
    item_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Align each period's items with the previous period in the series, regardless of gaps.

    ``df`` must have one row per series, period and item. The result has one row per item in either
    period, with ``prior_period``, ``value``, ``prior_value`` and a ``movement`` of ``entered``,
    ``exited`` or ``kept``. The first period of a series produces no rows. Only the distinct
    periods are sorted.
    """
    # Make the join's implicit null filter explicit so both branches match and Spark reuses the input.
    df = df.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in (*series_cols, period_col))
    )
    window_sql = f"OVER (PARTITION BY {', '.join(series_cols)} ORDER BY {period_col})"
    periods_df = (
        df.select(*series_cols, period_col)
        .distinct()
        .selectExpr(
            "*",
            f"lag({period_col}) {window_sql} AS before",
            f"lead({period_col}) {window_sql} AS after",
        )
        .filter("coalesce(before, after) IS NOT NULL")
    )
    # Emit each row twice: as the current value of its period and as the prior value of the next.
    stack_sql = f"stack(2, {period_col}, before, true, after, {period_col}, false)"
    stacked_df = df.join(periods_df, [*series_cols, period_col]).selectExpr(
        *series_cols,
        *item_cols,
        f"{value_col} AS value",
        f"{stack_sql} AS (this_period, prior_period, is_own)",
    )
    return (
        stacked_df.filter("this_period IS NOT NULL AND prior_period IS NOT NULL")
        .withColumnRenamed("this_period", period_col)
        .groupBy(*series_cols, period_col, "prior_period", *item_cols)
        .agg(
            F.expr("max(value) FILTER (WHERE is_own) AS value"),
            F.expr("max(value) FILTER (WHERE NOT is_own) AS prior_value"),
            F.expr("""CASE WHEN every(is_own) THEN 'entered'
                        WHEN any(is_own) THEN 'kept'
                        ELSE 'exited' END AS movement"""),
        )
    )


def pivot_to_sheet_lines(
    df: DataFrame,
    sheet_cols: Sequence[str],
    label_col: str,
    value_col: str,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Pivot each sheet to CSV lines for ``write_sheets``: a row per ``as_of``, a column per label.

    ``labels`` defaults to all non-null labels in the sheet. Duplicate labels resolve to the maximum
    value, and missing values become empty cells.
    """
    cells_df = df.groupBy(*sheet_cols, "as_of", F.expr(f"{label_col} AS label")).agg(
        F.expr(f"string(max({value_col})) AS cell")
    )
    labels_sql = (
        f"array({format_sql_literals(labels)})"
        if labels
        else "array_sort(collect_set(label))"
    )
    labels_df = cells_df.groupBy(*sheet_cols).agg(F.expr(f"{labels_sql} AS labels"))
    entries_sql = "collect_list(struct(label, cell)) FILTER (WHERE label IS NOT NULL)"
    by_date_df = cells_df.groupBy(*sheet_cols, "as_of").agg(
        F.expr(f"map_from_entries({entries_sql}) AS by_label")
    )
    header_df = labels_df.selectExpr(
        *sheet_cols, "int(NULL) AS line_no", "array('Date') || labels AS cells"
    )
    body_df = by_date_df.join(labels_df, list(sheet_cols)).selectExpr(
        *sheet_cols,
        "unix_date(as_of) AS line_no",
        "array(string(as_of)) || transform(labels, name -> by_label[name]) AS cells",
    )
    return header_df.unionByName(body_df).withColumn(
        "line", F.expr(format_csv_line_sql("cells"))
    )
