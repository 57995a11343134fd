"""Parse manually maintained history sheets: a date column plus one column per style or sector."""

from pyspark.sql import DataFrame

from tiltbook.functions.cells import day, number
from tiltbook.functions.literals import literal, format_sql_literals
from tiltbook.sources.archives import files_under
from tiltbook.sources.discovery import add_file_contents
from tiltbook.sources.sheets import (
    explode_block_rows,
    header_position_sql,
    open_whole,
    repartition_blocks,
    cell_value_sql,
)

MANUAL_SHEETS_FOLDER = "kept"

# File name suffix for each sheet type, appended to the portfolio prefix.
MANUAL_FILE_SUFFIXES = {
    "style": "_facs_final.csv",
    "sector": "_sector_active_weight.csv",
}

SHEET_KEYS = ("portfolio_id", "history_kind", "file_path")


def build_manual_sheet_paths(
    portfolios_df: DataFrame, folder: str = MANUAL_SHEETS_FOLDER
) -> DataFrame:
    """Return the expected paths of each portfolio's style and sector sheets."""
    map_args_sql = ", ".join(
        format_sql_literals(pair) for pair in MANUAL_FILE_SUFFIXES.items()
    )
    sheets_df = portfolios_df.selectExpr(
        "*", f"explode(map({map_args_sql})) AS (history_kind, ending)"
    )
    path_sql = f"concat({literal(folder)}, '/', portfolio_prefix, ending) AS file_path"
    return sheets_df.selectExpr("portfolio_id", "history_kind", path_sql)


def find_manual_sheet_files(
    portfolios_df: DataFrame, files_df: DataFrame, folder: str = MANUAL_SHEETS_FOLDER
) -> DataFrame:
    """Return the sheets that exist at their expected paths, with their contents."""
    return add_file_contents(
        build_manual_sheet_paths(portfolios_df, folder), files_under(files_df, folder)
    )


def parse_manual_sheet_blocks(sheets_df: DataFrame) -> DataFrame:
    """Parse sheets into blocks and add the date column's index as ``date_at`` (-1 if absent).

    Style sheets use the first column named ``Date``; sector sheets use their first column.
    """
    date_position_sql = (
        f"if(history_kind = 'sector' AND has_header, 0, {header_position_sql('Date')})"
    )
    return repartition_blocks(sheets_df, open_whole).selectExpr(
        "*", f"{date_position_sql} AS date_at"
    )


def extract_manual_sheet_rows(blocks_df: DataFrame) -> DataFrame:
    """Return the rows of sheets with a date column. ``as_of`` is null if ``date_text`` is invalid.

    A trailing ``00:00:00``, which spreadsheets append to dates, is ignored.
    """
    rows_df = explode_block_rows(
        blocks_df.filter("date_at >= 0"), [*SHEET_KEYS, "header", "date_at"]
    )
    rows_df = rows_df.selectExpr("*", "get(cells, date_at) AS date_text")
    return rows_df.withColumn(
        "as_of", day(r"regexp_replace(date_text, r' 00:00:00\z', '')")
    )


def extract_manual_sheet_cells(rows_df: DataFrame) -> DataFrame:
    """Unpivot dated rows into one row per non-empty cell, skipping unnamed columns.

    ``exposure`` is null if the cell cannot be parsed as a number.
    """
    cells_df = (
        rows_df.filter("as_of IS NOT NULL")
        .selectExpr("*", "posexplode(header) AS (col_no, item_name)")
        .filter("col_no != date_at AND item_name != ''")
        .selectExpr(
            *SHEET_KEYS,
            "as_of",
            "row_no",
            "item_name",
            f"{cell_value_sql('col_no')} AS cell",
        )
    )
    return cells_df.filter("cell IS NOT NULL").withColumn("exposure", number("cell"))


def build_manual_history_rows(blocks_df: DataFrame) -> DataFrame:
    """Return the sheets' exposures in the ``exposure_history`` schema, without deduplicating."""
    exposures_df = extract_manual_sheet_cells(
        extract_manual_sheet_rows(blocks_df)
    ).filter("exposure IS NOT NULL")
    return exposures_df.select(
        "portfolio_id", "as_of", "history_kind", "item_name", "exposure"
    )
