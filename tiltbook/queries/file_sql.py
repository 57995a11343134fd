"""DuckDB SQL helpers that locate and parse export files for the ``*_SQL`` statements.

File name matching and CSV parsing are deliberately implemented independently of the Spark code,
so that they validate its logic rather than duplicate it.
"""

from collections.abc import Iterable
from datetime import date

from tiltbook.queries.sql_parts import finite_number_sql, iso_date_sql
from tiltbook.sources.layouts import LAYOUTS
from tiltbook.sources.tables import TABLE_SCHEMAS

CATALOG_SQL = """(
    SELECT portfolio_id, e.key AS report, s.key AS sub_table, portfolio_code,
           coalesce(list_filter(['trailing_name', 'prefix_name', 'filename_prefix', 'settings'],
                                lambda option: option IN json_keys(e.value))[1],
                    'folder_name') AS naming,
           e.value->>'filename' AS filename, e.value->>'settings' AS settings,
           e.value->>'folder_name' AS folder_name, e.value->>'trailing_name' AS trailing_name,
           e.value->>'prefix_name' AS prefix_name, e.value->>'filename_prefix' AS filename_prefix,
           (s.value->>'skiprows')::INT AS skiprows,
           (s.value->>'start_row')::INT AS start_row, (s.value->>'end_row')::INT AS end_row,
           (s.value->>'start_col')::INT AS start_col, (s.value->>'end_col')::INT AS end_col
    FROM portfolios, json_each(reports_json) e, json_each(e.value->'sub_tables') s)"""

EXPORT_LOCATIONS_SQL = f"""(
    SELECT portfolio_id, report,
           coalesce(portfolio_code || ' ' || trailing_name || ' ' || settings,
                    prefix_name || ' ' || portfolio_code || ' ' || settings,
                    portfolio_code || ' ' || settings, folder_name) AS folder,
           concat_ws('_', if(naming = 'folder_name', NULL, portfolio_code),
                     if(naming = 'filename_prefix', filename_prefix, NULL), filename) AS stem
    FROM {CATALOG_SQL} WHERE sub_table = 'detail')"""

MATCHED_FILES_SQL = f"""(
    SELECT portfolio_id, {iso_date_sql("parts[2]")} AS as_of, report, file_path, modified_at
    FROM (SELECT file_path, modified_at, string_split(file_path, '/') AS parts FROM export_files)
    JOIN {EXPORT_LOCATIONS_SQL} ON parts[3][12:] = folder
    WHERE len(parts) = 4 AND parts[1] = 'exports' AND as_of IS NOT NULL
      AND starts_with(parts[3], parts[2] || '_')
      AND starts_with(parts[4], parts[2] || '_' || stem || '#') AND ends_with(parts[4], '.csv'))"""

CURRENT_FILES_SQL = f"""(
    SELECT portfolio_id, as_of, report, max(file_path) AS file_path, count(*) AS candidates
    FROM {MATCHED_FILES_SQL} GROUP BY ALL)"""

_REQUIRED_HEADERS_SQL = "CASE report {} ELSE [] END".format(
    " ".join(
        f"WHEN '{name}' THEN {layout.required_headers}"
        for name, layout in LAYOUTS.items()
    )
)


def split_line_sql(line: str) -> str:
    """Return SQL that splits a well-formed CSV line into cells."""
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: if(starts_with(c, '"'), replace(c[2:-2], '""', '"'), c))"""


def cell_value_sql(cell: str) -> str:
    """Return SQL for a cell's value, with missing-value markers converted to null."""
    return f"if({cell} IN ('', 'N/A', 'NA', '#N/A', 'NaN'), NULL, {cell})"


def cell_by_header_sql(header: str) -> str:
    """Return SQL that looks up a value in ``cells`` by header name."""
    return cell_value_sql(f"cells[list_position(header, '{header}')]")


def in_range_sql(position: str, length: str, axis: str) -> str:
    """Return a SQL predicate for whether a position is in a sub-table's ``row`` or ``col`` range."""
    start, end = f"start_{axis}", f"end_{axis}"
    return f"""coalesce({position} >= {start} + if({start} < 0, {length}, 0), true)
           AND coalesce({position} < {end} + if({end} < 0, {length}, 0), true)"""


def parse_files_sql(files_sql: str) -> str:
    """Return SQL that parses ``file_text`` into ``lines``, ``header`` and ``data``.

    The input must also have a ``skiprows`` column.
    """
    return rf"""(
    SELECT *, grid[1] AS header, list_filter(grid[2:], lambda r: len(r) <= len(grid[1])) AS data
    FROM (SELECT *, list_transform(
                        list_filter(lines[coalesce(skiprows, 0) + 1:], lambda l: l <> ''),
                        lambda l: {split_line_sql("l")}) AS grid
          FROM (SELECT * EXCLUDE (file_text), regexp_split_to_array(
                           regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
                FROM {files_sql})))"""


def data_rows_sql(parsed_sql: str) -> str:
    """Return SQL that explodes parsed files into data rows with ``row_no`` and ``cells``."""
    return f"""(
    SELECT * EXCLUDE (lines, grid, data), len(data) AS height,
           unnest(range(len(data))) AS row_no, unnest(data) AS cells
    FROM {parsed_sql})"""


_SUB_TABLE_FILES_SQL = f"""(
    SELECT * FROM {CURRENT_FILES_SQL} JOIN {CATALOG_SQL} USING (portfolio_id, report)
    JOIN export_files USING (file_path))"""


def _slice_columns_sql(cells: str) -> str:
    return f"list_filter({cells}, lambda c, i: {in_range_sql('i - 1', 'len(header)', 'col')})"


def _validate_headers_sql(parsed_sql: str) -> str:
    return f"""(
    SELECT *, len(list_filter({_REQUIRED_HEADERS_SQL},
                              lambda name: list_contains(header, name) IS NOT true)) AS absent,
           header IS NOT NULL AND absent = 0 AS fits
    FROM {parsed_sql} WHERE sub_table = 'detail')"""


_SLICED_SHEETS_SQL = f"""(
    SELECT * REPLACE ({_slice_columns_sql("header")} AS header,
                      list_transform(data, lambda r: {_slice_columns_sql("r")}) AS data)
    FROM sheets)"""

# CTEs for all parsed sub-tables, the detail sub-tables before and after column slicing, and the
# detail rows within the configured row range.
SHEET_CTES = f"""
sheets AS MATERIALIZED {parse_files_sql(_SUB_TABLE_FILES_SQL)},
uncut_details AS {_validate_headers_sql("sheets")},
details AS {_validate_headers_sql(_SLICED_SHEETS_SQL)},
detail_rows AS MATERIALIZED (
    SELECT * FROM {data_rows_sql("details")} WHERE {in_range_sql("row_no", "height", "row")}
)"""


def include_extended_exports(sql: str) -> str:
    """Wrap a query so that ``export_files`` also includes the files in ``extended_exports``."""
    return f"""
WITH both_trees AS (FROM export_files UNION ALL FROM extended_exports),
     export_files AS (FROM both_trees)
SELECT * FROM ({sql})
"""


def build_row_table_ctes(tables: Iterable[str], dates: Iterable[date] = ()) -> str:
    """Build CTEs that shadow the given row tables, populated from files with valid headers."""
    date_filter = " OR ".join(f"as_of = '{as_of}'" for as_of in dates) or "true"
    return ", ".join(
        [
            SHEET_CTES,
            *(f"{table} AS ({_row_table_sql(table, date_filter)})" for table in tables),
        ]
    )


def _row_table_sql(table: str, date_filter: str) -> str:
    cast_templates = {
        "string": "{}",
        "bigint": "TRY_CAST({} AS BIGINT)",
        "double": finite_number_sql("{0}"),
    }
    selects = []
    for report, layout in LAYOUTS.items():
        if layout.table == table:
            cell_exprs = {
                name: cell_by_header_sql(header)
                for name, header in layout.headers.items()
            }
            cell_exprs |= {
                name: cell_value_sql(f"cells[{index + 1}]")
                for name, index in layout.positions.items()
            }
            columns = ", ".join(
                f"{cast_templates[TABLE_SCHEMAS[table][name]].format(expr)} AS {name}"
                for name, expr in cell_exprs.items()
            )
            selects.append(
                f"""SELECT portfolio_id, as_of, report, row_no, modified_at AS exported_at,
                           {columns}
                    FROM detail_rows WHERE fits AND report = '{report}' AND ({date_filter})"""
            )
    return " UNION ALL BY NAME ".join(selects)
