"""Queries on the catalog and the raw export files."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiltbook.functions.headers import clean_header
from tiltbook.operators.components import (
    COMPONENT_REPORTS,
    month_end_blocks,
    extract_component_contributions,
)
from tiltbook.plans.holdings_load import load_holdings
from tiltbook.plans.loading import (
    RunInputs,
    read_current_exports,
    get_expected_exports,
    select_catalog_reports,
)
from tiltbook.queries import file_sql
from tiltbook.queries.sql_parts import (
    finite_number_sql,
    iso_date_sql,
    percent_sql,
    percent_columns_sql,
)
from tiltbook.sources import discovery, sheets
from tiltbook.sources.binding import undeclared_cells, add_header_status
from tiltbook.sources.catalog import explode_catalog_reports, flatten_catalog
from tiltbook.sources.layouts import LAYOUTS
from tiltbook.sources.tables import read_table
from tiltbook.storage.editions import publish_table
from tiltbook.storage.scratch import cut_lineage, new_scratch_path
from tiltbook.terms import EXPORT_KEY, HOLDINGS_PERCENT_COLUMNS

# Default as-of dates for the built-in queries.
RUN_DATE = date(2023, 11, 30)
PRIOR_DATE = date(2023, 9, 30)

BOTH_EXPORT_TABLES = ("export_files", "extended_exports")


def _load_catalog_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_catalog_reports(read_table(spark, data_dir, "portfolios"))


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def _load_current_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_current_exports(
        _load_catalog_reports(spark, data_dir), _read_export_files(spark, data_dir)
    )


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the catalog to one row per portfolio, report and sub-table."""
    return flatten_catalog(read_table(spark, data_dir, "portfolios"))


CATALOG_SCAN_SQL = f"SELECT * FROM {file_sql.CATALOG_SQL}"


def report_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current export file for each portfolio, date and report."""
    current_files = discovery.discover_exports(
        _read_export_files(spark, data_dir), _load_catalog_reports(spark, data_dir)
    )
    return current_files.select(*EXPORT_KEY, "file_path", "candidates")


REPORT_DISCOVERY_SQL = f"SELECT * FROM {file_sql.CURRENT_FILES_SQL}"


def missing_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    prior_as_of: date = PRIOR_DATE,
) -> DataFrame:
    """Find the reports expected by a run that have no export file."""
    inputs = RunInputs.from_tables(spark, data_dir)
    files = discovery.filter_exports_by_date(inputs.export_files, [as_of, prior_as_of])
    return discovery.find_missing_exports(
        get_expected_exports(inputs, as_of, prior_as_of), files
    )


MISSING_REPORTS_SQL = f"""
WITH places AS {file_sql.EXPORT_LOCATIONS_SQL}, expected AS (
    SELECT places.*, DATE '{RUN_DATE}' AS as_of
    FROM places JOIN portfolios USING (portfolio_id) WHERE enabled
    UNION
    SELECT *, unnest([DATE '{RUN_DATE}', DATE '{PRIOR_DATE}'])
    FROM places SEMI JOIN benchmark_members USING (portfolio_id) WHERE report = 'country_exposure'
)
SELECT portfolio_id, as_of, report,
       concat('exports/', as_of, '/', as_of, '_', folder) AS expected_folder,
       concat(as_of, '_', stem, '#') AS expected_start
FROM expected ANTI JOIN {file_sql.MATCHED_FILES_SQL} USING (portfolio_id, as_of, report)
"""


def unused_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files that no run reads because they are superseded or misnamed."""
    return discovery.find_unused_files(
        _read_export_files(spark, data_dir), _load_catalog_reports(spark, data_dir)
    )


UNUSED_EXPORT_FILES_SQL = f"""
WITH contests AS (
    SELECT file_path, max(file_path) OVER (PARTITION BY portfolio_id, as_of, report) AS winner
    FROM {file_sql.MATCHED_FILES_SQL}
), beaten AS (SELECT file_path, max(winner) AS current_path FROM contests GROUP BY ALL)
SELECT f.file_path, if(current_path IS NULL, 'unmatched', 'superseded') AS reason, current_path,
       f.modified_at > w.modified_at AS newer_than_current
FROM export_files f
LEFT JOIN beaten ON beaten.file_path = f.file_path
LEFT JOIN export_files w ON w.file_path = current_path
WHERE starts_with(f.file_path, 'exports/') AND f.file_path NOT IN (SELECT winner FROM contests)
"""


def report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the current exports to one row per cell, with its row number and header."""
    open_full_sheets = partial(sheets.open_whole, skiprows=sheets.DETAIL_SKIPROWS)
    return sheets.explode_block_cells(
        sheets.repartition_blocks(
            _load_current_exports(spark, data_dir), open_full_sheets
        ),
        EXPORT_KEY,
    )


_CELLS = f"""
WITH {file_sql.SHEET_CTES}
SELECT * EXCLUDE (header), header[col_no + 1] AS header, len(header) AS width,
       {file_sql.cell_value_sql("cells[col_no + 1]")} AS cell
FROM (SELECT *, unnest(range(len(header)))::INT AS col_no FROM {file_sql.data_rows_sql("sheets")})
"""
REPORT_SCAN_SQL = f"""
SELECT portfolio_id, as_of, report, row_no, col_no, header, cell
FROM ({_CELLS}) WHERE sub_table = 'detail'
"""


def subtable_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of every named sub-table, sliced by the catalog's row and column ranges."""
    open_all_sub_tables = partial(sheets.open_sub_tables, names=None)
    blocks = sheets.repartition_blocks(
        _load_current_exports(spark, data_dir), open_all_sub_tables
    )
    return sheets.explode_block_cells(blocks, [*EXPORT_KEY, "sub_table"])


SUBTABLE_SLICE_SQL = f"""
SELECT portfolio_id, as_of, report, sub_table, row_no, col_no, header, cell
FROM ({_CELLS})
WHERE {file_sql.in_range_sql("row_no", "height", "row")}
  AND {file_sql.in_range_sql("col_no", "width", "col")}
"""


def header_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each export's raw headers to the normalised names used in the reports."""
    headers = sheets.open_sub_tables(_load_current_exports(spark, data_dir)).selectExpr(
        *EXPORT_KEY, "posexplode(header) AS (col_no, raw_header)"
    )
    return headers.withColumn("clean_header", clean_header("raw_header", "report"))


HEADER_NORMALIZE_SQL = f"""
WITH {file_sql.SHEET_CTES}, headers AS (
    SELECT portfolio_id, as_of, report,
           unnest(range(len(header)))::INT AS col_no, unnest(header) AS raw_header,
           CASE report WHEN 'industry_factor' THEN 'GICS Sector' WHEN 'style_factor' THEN 'Factor'
                       WHEN 'country_factor' THEN 'Country' END AS factor_kind
    FROM uncut_details
), stripped AS (
    SELECT *, list_reduce([raw_header] || CASE
        WHEN report = 'facs' THEN ['FaCS ', ' - Active']
        WHEN report = 'factors_return_decomp_by_factor'
            THEN [' Net Contribution ', 'Return', '% ', '(', ')']
        WHEN report = 'factors_risk'
            THEN ['Net Period Forecast ', ' Active Risk Contribution', ' Risk']
        WHEN report = 'as_return_table' THEN ['Net', 'Cumulative', '[', '] ', 'Full Time-span']
        WHEN report = 'time_series_return_attr' THEN ['Net', 'Period', '[', '] ']
        WHEN factor_kind IS NOT NULL THEN ['Net', 'Cumulative', '[', '] ']
        ELSE [] END, lambda name, part: replace(name, part, '')) AS short
    FROM headers
)
SELECT * EXCLUDE (factor_kind, short), CASE
    WHEN report = 'time_series_return_attr' AND short = ' ' THEN 'Date'
    WHEN factor_kind IS NOT NULL THEN short
        .replace('Source of Return', factor_kind)
        .replace('Total Contribution', 'Active Return Contribution')
        .replace('Average active exposure', 'Average Active Exposure (Z-Sc)')
    ELSE short END AS clean_header
FROM stripped
"""


def undeclared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values from export columns not mapped to any typed table, so they stay queryable."""
    blocks = sheets.repartition_blocks(
        _load_current_exports(spark, data_dir), sheets.open_sub_tables
    )
    return undeclared_cells(add_header_status(blocks))


_DECLARED = ", ".join(
    f"('{report}', '{header}')"
    for report, layout in LAYOUTS.items()
    for header in layout.headers.values()
)
UNDECLARED_COLUMNS_SQL = f"""
WITH spare AS (
    SELECT * FROM ({SUBTABLE_SLICE_SQL}) WHERE sub_table = 'detail'
    WINDOW in_file AS (PARTITION BY portfolio_id, as_of, report),
           under_header AS (PARTITION BY portfolio_id, as_of, report, header)
    QUALIFY (report, col_no - min(col_no) OVER in_file) <> ('port_sum', 1)
        AND ((report, header) NOT IN ({_DECLARED}) OR col_no > min(col_no) OVER under_header)
), files AS (WITH {file_sql.SHEET_CTES} SELECT portfolio_id, as_of, report, fits FROM details)
SELECT portfolio_id, as_of, report, if(fits, 'ok', 'missing_headers') AS status,
       row_no, col_no, clean_header AS header, cell,
       if(bool_or(contains(cell, '%') AND {percent_sql("cell")} IS NOT NULL)
              OVER (PARTITION BY portfolio_id, as_of, report, col_no),
          {percent_sql("cell")}::DOUBLE, {finite_number_sql("cell")}) AS figure
FROM spare JOIN files USING (portfolio_id, as_of, report)
JOIN ({HEADER_NORMALIZE_SQL}) USING (portfolio_id, as_of, report, col_no)
WHERE cell IS NOT NULL
"""


def discovered_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract month-end and closing values for each return and risk component in the headers."""
    inputs = RunInputs.from_tables(spark, data_dir, BOTH_EXPORT_TABLES)
    reports = select_catalog_reports(inputs.portfolios, COMPONENT_REPORTS)
    exports = read_current_exports(
        reports, discovery.prefilter_files_by_suffix(inputs.export_files, reports)
    )
    blocks = sheets.repartition_blocks(exports, sheets.open_sub_tables)
    return extract_component_contributions(cut_lineage(month_end_blocks(blocks)))


DISCOVERED_COMPONENTS_SQL = file_sql.include_extended_exports(f"""
WITH named AS (
    SELECT *,
           report = 'factors_risk' AND starts_with(raw_header, 'Net Period Forecast ') AS is_risk,
           report = 'factors_return_decomp_by_factor' AS is_return,
           is_risk OR is_return AND ends_with(clean_header, ' Period') AS is_monthly,
           is_risk OR is_return AND ends_with(clean_header, ' Period Cumulative') AS is_final
    FROM ({HEADER_NORMALIZE_SQL})
    QUALIFY col_no = min(col_no) OVER (PARTITION BY portfolio_id, as_of, report, clean_header)
), components AS (
    SELECT portfolio_id, as_of, report,
           clean_header[:CASE WHEN is_risk THEN -1 WHEN is_monthly THEN -8 ELSE -19 END] component,
           max(col_no) FILTER (is_monthly) AS monthly, max(col_no) FILTER (is_final) AS closing
    FROM named WHERE is_monthly OR is_final GROUP BY ALL
), month_ends AS (
    WITH {file_sql.SHEET_CTES}
    SELECT portfolio_id, as_of, report, row_no, cells,
           {iso_date_sql(file_sql.cell_by_header_sql(" "))} AS day, date_trunc('month', day)::DATE AS month_start
    FROM detail_rows
    QUALIFY day = max(day) OVER (PARTITION BY portfolio_id, as_of, report, month_start)
), both_roles AS (
    SELECT *, false AS is_closing FROM month_ends
    UNION ALL
    SELECT *, true FROM month_ends
    QUALIFY row_no = max(row_no) OVER (PARTITION BY portfolio_id, as_of, report)
)
SELECT portfolio_id, as_of, report, component, row_no, is_closing, month_start,
       {percent_sql("cells[if(is_closing, closing, monthly) + 1]")}::DOUBLE AS contribution
FROM both_roles JOIN components USING (portfolio_id, as_of, report)
""")


def export_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every current export against its report's declared headers."""
    exports_with_status = add_header_status(
        sheets.open_sub_tables(_load_current_exports(spark, data_dir))
    )
    return exports_with_status.selectExpr(
        *EXPORT_KEY,
        "file_path",
        "status",
        "missing_headers",
        "bigint(size(lines)) AS data_rows",
    )


EXPORT_SCHEMA_CHECK_SQL = f"""
WITH {file_sql.SHEET_CTES}
SELECT portfolio_id, as_of, report, file_path,
       CASE WHEN header IS NULL THEN 'no_header' WHEN fits THEN 'ok'
            ELSE 'missing_headers' END AS status,
       absent::INT AS missing_headers, len(data) AS data_rows
FROM uncut_details
"""


def export_line_quarantine(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Publish the lines that loading would drop or pad to a quarantine table and return it."""
    quarantine_path = quarantine_dir or new_scratch_path(spark, "ragged-lines")
    return publish_table(
        sheets.find_ragged_lines(_load_current_exports(spark, data_dir)),
        quarantine_path,
    )


EXPORT_LINE_QUARANTINE_SQL = f"""
WITH {file_sql.SHEET_CTES}, numbered AS (
    SELECT portfolio_id, as_of, report, file_path, skiprows, len(header)::INT AS cells_expected,
           unnest(range(len(lines))) + 1 AS line_no, unnest(lines) AS line_text
    FROM uncut_details
)
SELECT portfolio_id, as_of, report, line_no, file_path,
       if(cells_found > cells_expected, 'too_long', 'too_short') AS problem,
       cells_found, cells_expected, line_text
FROM (SELECT *, len({file_sql.split_line_sql("line_text")})::INT AS cells_found FROM numbered)
WHERE line_no > coalesce(skiprows, 0) AND line_text <> '' AND cells_found <> cells_expected
"""


def holdings_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holdings exports into a persisted typed table and read it back."""
    inputs = RunInputs.from_tables(spark, data_dir)
    return load_holdings(inputs, new_scratch_path(spark, "typed-holdings")).typed.read()


HOLDINGS_TYPED_LOAD_SQL = f"""
WITH {file_sql.build_row_table_ctes(["asset_rows"])}
SELECT portfolio_id, as_of, row_no, asset_id, asset_name, sector,
       periods_in_portfolio, periods_in_benchmark, {percent_columns_sql(HOLDINGS_PERCENT_COLUMNS)},
       len(list_filter([{", ".join(HOLDINGS_PERCENT_COLUMNS)}],
                       lambda c: c IS NOT NULL AND {percent_sql("c")} IS NULL))::INT AS bad_cells
FROM asset_rows WHERE report = 'specific'
"""
