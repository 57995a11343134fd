"""Write and read the wide-format dashboard sheets, with a column per style, sector or portfolio.

Portfolio headers show the name and code. These are not unique, so a companion ``*_seats`` table
maps each column position to its portfolio. Portfolios beyond the sheet size go on additional sheets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tiltbook.operators.benchmarks import COUNTRY_TABLE_SQL
from tiltbook.operators.comparison import (
    MEMBERS_PER_SHEET,
    SHEET_KEYS,
    format_comparison_lines,
)
from tiltbook.operators.reshape import pivot_to_sheet_lines
from tiltbook.operators.scorecard import BETAS_PER_SHEET, format_beta_lines
from tiltbook.plans.parallel import run_concurrently
from tiltbook.storage.csv_files import read_csv, read_sheets, write_csv, write_sheets
from tiltbook.storage.scratch import cut_lineage
from tiltbook.terms import STYLE_TO_COLUMN


@dataclass(frozen=True)
class SheetSizes:
    """The maximum number of portfolios per country sheet and per beta sheet."""

    members: int = MEMBERS_PER_SHEET
    betas: int = BETAS_PER_SHEET


def write_style_sheets(
    history: DataFrame, portfolios: DataFrame, output_dir: str
) -> None:
    """Write ``style_sheets``: one per portfolio, with dates as rows and the eight styles as columns."""
    rows = _add_sheet_name(history, portfolios, "facs_final")
    lines = pivot_to_sheet_lines(
        rows, ["sheet", "portfolio_id"], "style", "exposure", list(STYLE_TO_COLUMN)
    )
    write_sheets(lines, f"{output_dir}/style_sheets", ["sheet", "portfolio_id"])


def write_sector_sheets(
    history: DataFrame, portfolios: DataFrame, output_dir: str
) -> None:
    """Write ``sector_sheets``: one per portfolio, with dates as rows and its sectors as columns."""
    rows = _add_sheet_name(history, portfolios, "sector_active_weight")
    lines = pivot_to_sheet_lines(
        rows, ["sheet", "portfolio_id"], "sector", "active_exposure"
    )
    write_sheets(lines, f"{output_dir}/sector_sheets", ["sheet", "portfolio_id"])


def write_beta_sheets(sheets: DataFrame, output_dir: str) -> None:
    """Write the result of ``beta_sheets`` as ``beta_sheets`` and ``beta_seats``."""
    sheets, sheet_keys = cut_lineage(sheets), ["as_of", "sheet_no"]
    run_concurrently(
        sheets.sparkSession,
        lambda: write_sheets(
            format_beta_lines(sheets), f"{output_dir}/beta_sheets", sheet_keys
        ),
        lambda: _write_sheet_positions(sheets, sheet_keys, f"{output_dir}/beta_seats"),
    )


def write_country_sheets(sheets: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of ``comparison_sheets`` as ``country_sheets`` and ``country_seats``.

    Returns the sheets, checkpointed to avoid recomputation.
    """
    sheets = cut_lineage(sheets)
    lines = format_comparison_lines(sheets).selectExpr("*", COUNTRY_TABLE_SQL)
    run_concurrently(
        sheets.sparkSession,
        lambda: write_sheets(
            lines, f"{output_dir}/country_sheets", ["table", *SHEET_KEYS]
        ),
        lambda: _write_sheet_positions(
            sheets.filter("sort_no = 1"), SHEET_KEYS, f"{output_dir}/country_seats"
        ),
    )
    return sheets


def read_sheet_values(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all four sheet types in ``output_dir`` as one row per value, with its portfolio, line and column."""
    cell_dfs = [
        _read_history_cells(spark, f"{output_dir}/style_sheets"),
        _read_history_cells(spark, f"{output_dir}/sector_sheets"),
        _read_beta_cells(spark, output_dir),
        _read_country_cells(spark, output_dir),
    ]
    non_empty_cells = reduce(DataFrame.unionByName, cell_dfs).filter("cell != ''")
    return non_empty_cells.selectExpr("* EXCEPT (cell)", "double(cell) AS figure")


def _add_sheet_name(
    history: DataFrame, portfolios: DataFrame, suffix: str
) -> DataFrame:
    sheet_names = portfolios.selectExpr(
        "portfolio_id", f"concat(portfolio_prefix, '_{suffix}') AS sheet"
    )
    return history.join(sheet_names, "portfolio_id")


def _write_sheet_positions(
    sheets: DataFrame, sheet_keys: Sequence[str], path: str
) -> None:
    positions = sheets.selectExpr(*sheet_keys, "posexplode(members) AS (seat, member)")
    write_csv(
        positions.select(*sheet_keys, "seat", "member.portfolio_id"),
        path,
        [*sheet_keys, "seat"],
    )


def _read_history_cells(spark: SparkSession, path: str) -> DataFrame:
    lines = read_sheets(spark, path, "sheet string, portfolio_id bigint")
    cells = lines.selectExpr("*", "posexplode(cells) AS (pos, cell)").filter("pos > 0")
    return cells.selectExpr(
        "sheet",
        "portfolio_id",
        "line_no",
        "cells[0] AS row_label",
        "header[pos] AS item",
        "cell",
    )


def _read_beta_cells(spark: SparkSession, output_dir: str) -> DataFrame:
    key_schema = "as_of date, sheet_no int"
    positions = read_csv(
        spark,
        f"{output_dir}/beta_seats",
        f"{key_schema}, seat int, portfolio_id bigint",
    )
    lines = read_sheets(spark, f"{output_dir}/beta_sheets", key_schema)
    return lines.join(positions, ["as_of", "sheet_no"]).selectExpr(
        *("'beta' AS sheet", "portfolio_id", "line_no", "'beta' AS row_label"),
        *("'mean_beta' AS item", "get(cells, seat) AS cell"),
    )


def _read_country_cells(spark: SparkSession, output_dir: str) -> DataFrame:
    key_schema = "benchmark_name string, sheet_no int"
    positions = read_csv(
        spark,
        f"{output_dir}/country_seats",
        f"{key_schema}, seat int, portfolio_id bigint",
    )
    lines = read_sheets(
        spark, f"{output_dir}/country_sheets", f"table string, {key_schema}"
    )
    # Neither partition directory names nor CSV cells distinguish an empty benchmark name from null.
    portfolio_lines = lines.fillna("").join(positions.fillna(""), list(SHEET_KEYS))
    stack_args = "'active_weight', get(cells, 2 * seat + 2), 'weight_change', get(cells, 2 * seat + 3)"
    return portfolio_lines.selectExpr(
        *("table AS sheet", "portfolio_id", "line_no", "cells[1] AS row_label"),
        f"stack(2, {stack_args}) AS (item, cell)",
    )
