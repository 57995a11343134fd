"""Validate sheets against the declared layouts and map their cells to row table columns."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.cells import parse_percent, number, whole_number
from tiltbook.functions.headers import clean_header
from tiltbook.functions.literals import literal, format_sql_literals
from tiltbook.skew import join_summary
from tiltbook.sources.layouts import LAYOUTS, ReportLayout
from tiltbook.sources.sheets import (
    explode_block_rows,
    header_position_sql,
    cell_value_sql,
)
from tiltbook.sources.tables import TABLE_SCHEMAS
from tiltbook.storage.scratch import cut_lineage
from tiltbook.terms import EXPORT_KEY

STATUS_OK = "ok"

_CELL_PARSERS = {"bigint": whole_number, "double": number}


def add_header_status(sheets_df: DataFrame) -> DataFrame:
    """Add a validation ``status`` and a ``missing_headers`` count to each sheet or block.

    The status is ``ok``, ``missing_headers`` or ``no_header``. Column order and extra columns are
    ignored.
    """
    required_headers_sql = _case_by_report_sql(
        {
            name: f"array({format_sql_literals(layout.required_headers)})"
            for name, layout in LAYOUTS.items()
        },
        default="array()",
    )
    counted_df = sheets_df.selectExpr(
        "*", f"size(array_except({required_headers_sql}, header)) AS missing_headers"
    )
    return counted_df.selectExpr(
        "*",
        f"""CASE WHEN size(header) = 0 THEN 'no_header'
                 WHEN missing_headers > 0 THEN 'missing_headers'
                 ELSE '{STATUS_OK}' END AS status""",
    )


def build_row_table(blocks_df: DataFrame, table: str) -> DataFrame:
    """Return the rows of the reports that feed ``table``, with its schema plus ``file_path``.

    Column positions are resolved by header once per sheet. A column with no header is null.
    """
    layouts = {
        report: layout for report, layout in LAYOUTS.items() if layout.table == table
    }
    positions = defaultdict(dict)
    for report, layout in layouts.items():
        for column, position in _column_positions_sql(layout).items():
            positions[column][report] = position
    positions_df = blocks_df.filter(
        f"report IN ({format_sql_literals(layouts)})"
    ).selectExpr(
        "*",
        "modified_at AS exported_at",
        *(
            f"{_case_by_report_sql(by_report, default='-1')} AS {name}"
            for name, by_report in positions.items()
        ),
    )
    metadata_columns = [*EXPORT_KEY, "exported_at", "file_path"]
    rows_df = explode_block_rows(positions_df, [*metadata_columns, *positions])
    column_types = TABLE_SCHEMAS[table]
    raw_df = rows_df.selectExpr(
        *metadata_columns,
        "row_no",
        *(f"{cell_value_sql(name)} AS {name}" for name in positions),
    )
    numeric_columns = {
        name: parser(name)
        for name in positions
        if (parser := _CELL_PARSERS.get(column_types[name]))
    }
    return raw_df.withColumns(numeric_columns).selectExpr(
        *TABLE_SCHEMAS[table], "file_path"
    )


def undeclared_cells(blocks_df: DataFrame) -> DataFrame:
    """Return the non-empty cells of columns not mapped to a row table, with cleaned headers.

    This covers extra columns in a declared report, duplicate headers, and reports with no layout.
    If any numeric value in a file's column has a percent sign, every ``figure`` in that column is
    parsed as a percentage and stored as a fraction; otherwise it is parsed as a plain number.
    ``status`` is the file's validation status: if validation failed, its headers may not be real
    headers.
    """
    mapped_positions_sql = _case_by_report_sql(
        {
            report: f"array({', '.join(_column_positions_sql(layout).values())})"
            for report, layout in LAYOUTS.items()
        },
        default="array()",
    )
    unmapped_positions_sql = (
        f"array_except(transform(header, (_, i) -> i), {mapped_positions_sql})"
    )
    # Null out blocks with no unmapped columns, since a filter would make Spark parse them twice.
    unmapped_df = blocks_df.selectExpr(
        "*", f"{unmapped_positions_sql} AS spare"
    ).withColumn("lines", F.expr("if(size(spare) > 0, lines, NULL)"))
    cells_df = cut_lineage(
        explode_block_rows(
            unmapped_df, [*EXPORT_KEY, "status", "header", "spare", "start_col"]
        )
        .selectExpr("*", "explode(spare) AS pos")
        .selectExpr(
            *(*EXPORT_KEY, "status", "row_no"),
            "start_col + pos AS col_no",
            "header[pos] AS header",
            f"{cell_value_sql('pos')} AS cell",
        )
        .filter("cell IS NOT NULL")
    )
    column_keys = [*EXPORT_KEY, "col_no"]
    percent_cells_df = cells_df.filter(
        F.expr("contains(cell, '%')") & parse_percent("cell").isNotNull()
    )
    percent_columns_df = percent_cells_df.groupBy(column_keys).agg(
        F.lit(True).alias("is_percent")
    )
    parsed_value = F.when(F.col("is_percent"), parse_percent("cell")).otherwise(
        number("cell")
    )
    return (
        join_summary(cells_df, percent_columns_df, column_keys, "left")
        .withColumns(
            {"header": clean_header("header", "report"), "figure": parsed_value}
        )
        .select(*cells_df.columns, "figure")
    )


def _column_positions_sql(layout: ReportLayout) -> dict[str, str]:
    """Map each column in the layout to a SQL expression for its position."""
    header_positions = {
        column: header_position_sql(name) for column, name in layout.headers.items()
    }
    return header_positions | {
        column: str(position) for column, position in layout.positions.items()
    }


def _case_by_report_sql(sql_by_report: Mapping[str, str], default: str) -> str:
    branches = " ".join(
        f"WHEN {literal(report)} THEN {sql}" for report, sql in sql_by_report.items()
    )
    return f"CASE report {branches} ELSE {default} END"
