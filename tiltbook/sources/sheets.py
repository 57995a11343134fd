"""Parse export files into rows and cells.

A *sheet* is one row representing one table inside a file. It holds the table's ``header`` cells,
its data ``lines`` and the row and column ranges configured in the catalog. Extracting sheets is a
cheap pass in the task that holds the file, and needs no shuffle or window to number the lines.

A *block* is a bounded chunk of a sheet's lines, with its ranges applied. The expensive work,
splitting and casting cells, runs on blocks, so even one very large file is processed in parallel.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tiltbook.functions.csv_text import (
    count_cells_sql,
    nullify_cell_sql,
    has_at_most_cells_sql,
    split_cells_sql,
    split_unquoted_cells_sql,
    split_lines_sql,
    unquote_line_sql,
)
from tiltbook.functions.literals import literal, format_sql_literals
from tiltbook.terms import EXPORT_KEY

DETAIL_TABLE = "detail"
DETAIL_SKIPROWS = f"sub_tables.{DETAIL_TABLE}.skiprows"
LINES_PER_BLOCK = 5000
_LARGE_FILE_BYTES = 2**18


def open_sub_tables(
    exports: DataFrame, names: Sequence[str] | None = (DETAIL_TABLE,)
) -> DataFrame:
    """Return one sheet per export and sub-table in ``names``, or for all sub-tables if it is None.

    ``exports`` must contain ``file_text`` and the catalog's ``sub_tables``. Ranges work like Python
    slices: zero-based, end-exclusive, negative from the end, and clamped to the table's bounds.
    """
    sub_tables_sql = "sub_tables"
    if names is not None:
        sub_tables_sql = f"map_filter(sub_tables, (name, _) -> name IN ({format_sql_literals(names)}))"
    exploded_df = exports.selectExpr(
        "* EXCEPT (sub_tables)", f"explode({sub_tables_sql}) AS (sub_table, options)"
    )
    return _split_file(exploded_df, "options.skiprows").selectExpr(
        "* EXCEPT (options)",
        *_range_bounds_sql("start_row", "end_row", "size(lines)", "height"),
        *_range_bounds_sql("start_col", "end_col", "size(header)", "width"),
    )


def open_whole(files: DataFrame, skiprows: int | str = 0) -> DataFrame:
    """Return one sheet per file, covering everything after ``skiprows`` (an int or SQL expression)."""
    return _split_file(files, str(skiprows)).selectExpr(
        "*",
        "0 AS start_row",
        "size(lines) AS height",
        "0 AS start_col",
        "size(header) AS width",
    )


def split_into_blocks(sheets: DataFrame, size: int = LINES_PER_BLOCK) -> DataFrame:
    """Split each sheet's row range into blocks, and slice its ``header`` to its column range.

    An empty sheet still produces one block, with ``block_no`` 0. ``is_whole`` marks a sheet's only
    block. ``has_header`` is true if the file had a header, even if the column range excludes it all.
    """
    lines_sql = f"slice(lines, start_row + done + 1, least({size}, height - done))"
    offsets_sql = f"sequence(0, greatest(height - 1, 0), {size})"
    blocks_sql = f"transform({offsets_sql}, (done, i) -> struct(i, start_row + done, {lines_sql}))"
    return sheets.selectExpr(
        "* EXCEPT (header, lines, start_row, height)",
        "size(header) > 0 AS has_header",
        "slice(header, start_col + 1, width) AS header",
        f"height <= {size} AS is_whole",
        f"inline({blocks_sql}) AS (block_no, start_row, lines)",
    )


def repartition_blocks(
    files: DataFrame, parse_sheets: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse ``files`` into blocks that are distributed evenly across partitions.

    The join that fetched their text has already distributed the files, so only the blocks of large
    files are shuffled again. Blocks staged to files need no shuffle, because scans split them.
    """
    is_large = f"octet_length(file_text) > {_LARGE_FILE_BYTES}"
    small_df, large_df = (
        split_into_blocks(parse_sheets(files.filter(cond)))
        for cond in (f"NOT {is_large}", is_large)
    )
    return small_df.unionByName(large_df.repartition("file_path", "block_no"))


def explode_block_rows(blocks: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per line, with the ``keep`` columns, ``row_no`` and ``cells``.

    ``row_no`` is the row's position before any range is applied. ``cells`` is aligned with the
    block's ``header``; read its values with ``cell_value_sql``.
    """
    unquoted_sql = f"transform(lines, line -> {unquote_line_sql('line')}) AS lines"
    range_exprs = ["start_row", "start_col AS first_cell", "width AS cell_count"]
    # With a non-outer generator, Spark would evaluate the lines again to check that there are any.
    lines_df = (
        blocks.selectExpr(*keep, *range_exprs, unquoted_sql)
        .selectExpr("*", "posexplode_outer(lines) AS (pos, line)")
        .filter("pos IS NOT NULL")
    )
    # The generator blocks predicate pushdown, so downstream filters do not split the line again.
    cells_sql = f"explode(array(slice({split_unquoted_cells_sql('line')}, first_cell + 1, cell_count))) AS cells"
    return lines_df.selectExpr(*keep, "bigint(start_row + pos) AS row_no", cells_sql)


def cell_value_sql(position: str) -> str:
    """Return SQL for one of a row's ``cells``, or null if missing. Unused cells are never checked."""
    return nullify_cell_sql(f"get(cells, {position})")


def explode_block_cells(blocks: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per cell, with its position in the file's table and its column header."""
    rows_df = explode_block_rows(blocks, [*keep, "header", "start_col"])
    exploded_df = rows_df.selectExpr(
        "* EXCEPT (header)", "posexplode(header) AS (pos, header)"
    )
    return exploded_df.selectExpr(
        *keep,
        "row_no",
        "start_col + pos AS col_no",
        "header",
        f"{cell_value_sql('pos')} AS cell",
    )


def header_position_sql(name: str) -> str:
    """Return SQL for the index of the first header called ``name``, or -1, which matches no cell."""
    return f"int(array_position(header, {literal(name)})) - 1"


def find_ragged_lines(
    files: DataFrame,
    keep: Sequence[str] = EXPORT_KEY,
    skiprows: int | str = DETAIL_SKIPROWS,
) -> DataFrame:
    """Return the lines that the loader drops for having too many cells or pads for having too few."""
    lines_df = files.selectExpr(
        *keep,
        "file_path",
        f"greatest({skiprows}, 0) AS skiprows",
        f"explode(array({split_lines_sql('file_text')})) AS lines",
    )
    header_sql = f"explode(slice({_body_lines_sql('skiprows')}, 1, 1)) AS header_line"
    with_expected_df = lines_df.selectExpr("*", header_sql).selectExpr(
        "*", f"{count_cells_sql('header_line')} AS cells_expected"
    )
    is_ragged = (
        f"i >= skiprows AND line != '' AND {count_cells_sql('line')} != cells_expected"
    )
    issue_sql = f"struct(i + 1L AS line_no, {count_cells_sql('line')} AS cells_found, line AS line_text)"
    issues_sql = f"array_compact(transform(lines, (line, i) -> if({is_ragged}, {issue_sql}, NULL)))"
    return with_expected_df.selectExpr("*", f"inline({issues_sql})").selectExpr(
        *keep,
        "line_no",
        "file_path",
        "if(cells_found > cells_expected, 'too_long', 'too_short') AS problem",
        "cells_found",
        "cells_expected",
        "line_text",
    )


def _split_file(files: DataFrame, skiprows: str) -> DataFrame:
    """Replace ``file_text`` with ``header`` and ``lines``; both are empty if there is no header."""
    lines_df = files.selectExpr(
        "* EXCEPT (file_text)", f"{split_lines_sql('file_text')} AS lines"
    )
    body_df = lines_df.selectExpr(
        "* EXCEPT (lines)", f"explode(array({_body_lines_sql(skiprows)})) AS body"
    )
    with_header_df = body_df.selectExpr(
        "*", f"coalesce({split_cells_sql('get(body, 0)')}, array()) AS header"
    )
    is_data = f"i > 0 AND {has_at_most_cells_sql('line', 'size(header)')}"
    return with_header_df.selectExpr(
        "* EXCEPT (body)", f"filter(body, (line, i) -> {is_data}) AS lines"
    )


def _body_lines_sql(skiprows: str) -> str:
    """Return SQL for the non-empty ``lines`` after the preamble. Empty lines count towards ``skiprows``."""
    skip_count = f"least(greatest({skiprows}, 0), size(lines))"
    return f"array_remove(slice(lines, {skip_count} + 1, size(lines)), '')"


def _range_bounds_sql(
    start_option: str, end_option: str, length: str, extent_alias: str
) -> list[str]:
    def clamp_bound_sql(option: str, default: str) -> str:
        bound = f"options.{option}"
        return f"""CASE WHEN {bound} < 0 THEN greatest({length} + {bound}, 0)
                        WHEN {bound} >= 0 THEN least({bound}, {length})
                        ELSE {default} END"""

    start_sql = clamp_bound_sql(start_option, default="0")
    end_sql = clamp_bound_sql(end_option, default=length)
    return [
        f"{start_sql} AS {start_option}",
        f"greatest({end_sql} - {start_sql}, 0) AS {extent_alias}",
    ]
