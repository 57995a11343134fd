"""Write audit copies of the loaded sub-tables so reported values can be traced to their source.

A copy is a header line followed by its data lines, in order and with the raw cell values. One file
per copy would create millions of small files, so by default copies share CSV files and each line is
prefixed with the portfolio, report, sub-table, copy name and row number (or ``header``).
A copy too large for one task continues in consecutive part files, with its header repeated in each.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltbook.functions.csv_text import (
    NULL_TOKENS,
    count_cells_sql,
    format_csv_line_sql,
    split_cells_sql,
)
from tiltbook.functions.literals import format_sql_literals
from tiltbook.plans.loading import (
    RunInputs,
    read_current_exports,
    select_catalog_reports,
)
from tiltbook.sources.discovery import filter_exports_by_date
from tiltbook.sources.sheets import DETAIL_TABLE, split_into_blocks, open_sub_tables
from tiltbook.storage.editions import new_edition
from tiltbook.storage.scratch import staged

COPIED_SUB_TABLES = (DETAIL_TABLE, "summary")

_COPY_KEYS = ("portfolio_id", "report", "sub_table", "copy_name")
_NUM_LEADING_CELLS = len(_COPY_KEYS) + 1

# The lower 33 bits of these IDs hold the 0-based row index within the partition.
_IS_FIRST_IN_PARTITION = f"monotonically_increasing_id() % {2**33} = 0"


def run_check_copies(inputs: RunInputs, as_of: date, check_dir: str) -> DataFrame:
    """Publish audit copies of all enabled portfolios' exports and return the written files' stats."""
    expected_df = select_catalog_reports(inputs.portfolios.filter("enabled"))
    exports_df = read_current_exports(
        expected_df, filter_exports_by_date(inputs.export_files, [as_of])
    )
    parsed_df = split_into_blocks(open_sub_tables(exports_df, COPIED_SUB_TABLES))
    with staged(parsed_df) as blocks, new_edition(inputs.spark, check_dir) as folder:
        write_copies(blocks, folder)
    return compute_copy_stats(inputs.spark, folder)


def write_copies(blocks: DataFrame, folder: str, file_per_copy: bool = False) -> None:
    """Write each sub-table that has a header, trimmed to its ranges, even if it failed validation.

    ``blocks`` is read more than once and should be materialized.
    """
    suffix_sql = f"if(sub_table = '{DETAIL_TABLE}', '', concat('_', sub_table))"
    copy_name_sql = (
        f"concat(portfolio_prefix, '_', report, {suffix_sql}, '.csv') AS copy_name"
    )
    copies_df = _partition_and_sort_blocks(blocks.filter("has_header")).selectExpr(
        "*", copy_name_sql
    )
    if file_per_copy:
        partition_cols = ["portfolio_id", "copy_name"]
        text_df = copies_df.selectExpr(
            *partition_cols, "block_no", _block_text_sql(lambda _, line_sql: line_sql)
        )
        sorted_df = text_df.sortWithinPartitions(*partition_cols, "block_no").drop(
            "block_no"
        )
        sorted_df.write.partitionBy(partition_cols).text(folder)
        return

    def add_prefix(row_no_sql: str, line_sql: str) -> str:
        return f"concat_ws(',', leading, {row_no_sql}, if(width > 0, {line_sql}, NULL))"

    prefix_sql = format_csv_line_sql(
        "array(string(portfolio_id), report, sub_table, copy_name)"
    )
    copies_df.selectExpr("*", f"{prefix_sql} AS leading").selectExpr(
        _block_text_sql(add_prefix)
    ).write.text(folder)


def compute_copy_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, columns and null cells of each copy in the shared CSV files."""
    data_cells_sql = f"slice(cells, {_NUM_LEADING_CELLS + 1}, size(cells))"
    lines_df = (
        spark.read.text(folder, lineSep="\n")
        .selectExpr(f"{split_cells_sql('value')} AS cells")
        .selectExpr(
            "bigint(cells[0]) AS portfolio_id",
            "cells[1] AS report",
            "cells[2] AS sub_table",
            "cells[3] AS copy_name",
            "cells[4] != 'header' AS is_data",
            f"size(cells) - {_NUM_LEADING_CELLS} AS width",
            f"size(filter({data_cells_sql}, cell -> cell IN ({format_sql_literals(NULL_TOKENS)}))) AS nulls",
        )
    )
    return lines_df.groupBy(*_COPY_KEYS).agg(
        F.expr("count_if(is_data) AS row_count"),
        F.expr("max(width) AS column_count"),
        F.expr("sum(if(is_data, nulls, 0)) AS null_cells"),
    )


def _partition_and_sort_blocks(blocks: DataFrame) -> DataFrame:
    """Range-partition and sort each copy's blocks, and add a ``needs_header`` flag.

    Single-block copies are already ordered, so they skip the shuffle.
    """
    order_cols = ["portfolio_id", "report", "sub_table", "block_no"]
    multi_block_df = (
        blocks.filter("NOT is_whole")
        .repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
    )
    multi_block_df = multi_block_df.selectExpr(
        "*", f"{_IS_FIRST_IN_PARTITION} OR block_no = 0 AS needs_header"
    )
    return (
        blocks.filter("is_whole")
        .selectExpr("*", "true AS needs_header")
        .unionByName(multi_block_df)
    )


def _block_text_sql(format_line: Callable[[str, str], str]) -> str:
    """Return SQL that concatenates a block's lines into one string.

    Each line is padded or trimmed to the table width, then passed to ``format_line`` with its row
    number.
    """
    # Fast path: most lines need no changes, and checking for that is much cheaper than parsing.
    is_normalized = f"""start_col = 0 AND NOT contains(line, '"') AND {count_cells_sql("line")} = width"""
    padded_sql = f"{split_cells_sql('line')} || array_repeat('', start_col + width)"
    line_sql = f"if({is_normalized}, line, {format_csv_line_sql(f'slice({padded_sql}, start_col + 1, width)')})"
    header_sql = f"""if(needs_header, {format_line("'header'", format_csv_line_sql("header"))}, NULL)"""
    body_sql = f"transform(lines, (line, i) -> {format_line('string(start_row + i)', line_sql)})"
    return rf"concat_ws('\n', {header_sql}, {body_sql}) AS text"
