"""Batch jobs exposed as queries. Each writes to a new directory and returns its main result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiltbook.operators.scorecard import get_headline_rows
from tiltbook.plans.check_copies import run_check_copies
from tiltbook.plans.country_run import run_comparison_sheets, run_country_comparison
from tiltbook.plans.dashboard_run import RunSettings, run_dashboard
from tiltbook.plans.histories import Histories, backfill_sectors, backfill_styles
from tiltbook.plans.history_import import import_manual_sheets
from tiltbook.plans.loading import RunInputs
from tiltbook.plans.outputs import get_expected_outputs
from tiltbook.plans.publishing import publish_by_benchmark
from tiltbook.plans.refresh import refresh_dashboard
from tiltbook.plans.scorecard_run import run_scorecards
from tiltbook.plans.sector_archive import save_sector_tables
from tiltbook.plans.wide_sheets import SheetSizes, read_sheet_values
from tiltbook.queries import (
    contributors,
    countries,
    daily,
    factors,
    file_sql,
    histories,
    holdings,
    scorecards,
    sectors,
    styles,
)
from tiltbook.queries.exports import BOTH_EXPORT_TABLES, PRIOR_DATE, RUN_DATE
from tiltbook.queries.sql_parts import (
    PRIMARY_BENCHMARKS_SQL,
    finite_number_sql,
    iso_date_sql,
    percent_columns_sql,
)
from tiltbook.sources.tables import read_table
from tiltbook.storage.editions import get_current_version_path
from tiltbook.storage.scratch import new_scratch_path
from tiltbook.terms import PORTFOLIO_DATE_KEY, STYLE_TO_COLUMN

BACKFILL_FIRST = date(2023, 6, 30)
BACKFILL_LAST = date(2023, 8, 31)
ARCHIVE_LAST = date(2023, 12, 31)
LATE_FROM = date(2023, 12, 7)


def report_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each portfolio's expected output tables, to validate a catalog change before a run."""
    return get_expected_outputs(RunInputs.from_tables(spark, data_dir).roster)


_FOR_EVERY_PROFILE = {
    "style_history_upsert": histories.STYLE_HISTORY_UPSERT_SQL,
    "sector_history_upsert": histories.SECTOR_HISTORY_UPSERT_SQL,
    "asset_exposures": styles.ASSET_EXPOSURES_SQL,
    "sector_positioning": sectors.SECTOR_POSITIONING_SQL,
    "portfolio_scorecard": scorecards.PORTFOLIO_SCORECARD_SQL,
    "port_sum": "SELECT * FROM summary_rows WHERE report = 'port_sum'",
}
_NOT_FOR_AGGREGATES = {
    "return_decomposition": daily.RETURN_DECOMPOSITION_SQL,
    "return_contribution": daily.RETURN_CONTRIBUTION_SQL,
    "risk_decomposition": daily.RISK_DECOMPOSITION_SQL,
    "latest_risk_contribution": daily.LATEST_RISK_CONTRIBUTION_SQL,
    "return_attribution_series": daily.RETURN_ATTRIBUTION_SERIES_SQL,
    "risk_summary": scorecards.RISK_SUMMARY_SQL,
    "beta_summary": scorecards.BETA_SUMMARY_SQL,
    "industry_attribution": factors.INDUSTRY_ATTRIBUTION_SQL,
    "style_attribution": factors.STYLE_ATTRIBUTION_SQL,
    "country_attribution": factors.COUNTRY_ATTRIBUTION_SQL,
    "holdings_clean": holdings.HOLDINGS_CLEAN_SQL,
    "stock_selection": holdings.STOCK_SELECTION_SQL,
    "attribution_matrix": holdings.ATTRIBUTION_MATRIX_SQL,
    "top_contributors": contributors.TOP_CONTRIBUTORS_SQL,
    "bottom_contributors": contributors.BOTTOM_CONTRIBUTORS_SQL,
}
REPORT_ELIGIBILITY_SQL = f"""
SELECT portfolio_id, output_name
FROM (SELECT *, unnest({[*_FOR_EVERY_PROFILE, *_NOT_FOR_AGGREGATES]}) AS output_name
      FROM portfolios WHERE enabled)
WHERE (profile <> 'aggregate' OR output_name IN {list(_FOR_EVERY_PROFILE)})
  AND (output_name <> 'sector_history_upsert' OR sector_history)
  AND (output_name <> 'country_attribution'
       OR portfolio_id IN (SELECT portfolio_id FROM benchmark_members))
"""


def dashboard_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    prior_as_of: date = PRIOR_DATE,
) -> DataFrame:
    """Run the full reporting pipeline and return its manifest of row counts and control totals."""
    inputs = RunInputs.from_tables(spark, data_dir)
    return run_dashboard(
        inputs, RunSettings(as_of, prior_as_of), *_create_run_dirs(spark, data_dir)
    )


def _create_run_dirs(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Return new report and history directories, seeding the latter from the manual histories."""
    run_dir = new_scratch_path(spark, "dashboard")
    manual_history = read_table(spark, data_dir, "exposure_history")
    Histories.at(spark, f"{run_dir}/histories").start_from(manual_history)
    return f"{run_dir}/reports", f"{run_dir}/histories"


_WRITTEN_ROWS = " UNION ALL ".join(
    f"""SELECT portfolio_id, '{name}' AS output_name, list_sum(list_value(UNPACK(
            if(typeof(COLUMNS(*)) = 'DOUBLE', abs(TRY_CAST(COLUMNS(*)::VARCHAR AS DOUBLE)), 0)
        ))) AS size FROM ({sql})"""
    for name, sql in (_FOR_EVERY_PROFILE | _NOT_FOR_AGGREGATES).items()
)
_RUN_TABLES = [
    "asset_rows",
    "style_rows",
    "daily_rows",
    "factor_rows",
    "summary_rows",
    "sector_rows",
]
DASHBOARD_RUN_SQL = f"""
WITH {file_sql.build_row_table_ctes(_RUN_TABLES, [RUN_DATE])}
SELECT portfolio_id, output_name, count(size) AS row_count, coalesce(sum(size), 0) AS control_total
FROM ({REPORT_ELIGIBILITY_SQL}) LEFT JOIN ({_WRITTEN_ROWS}) USING (portfolio_id, output_name)
GROUP BY ALL
"""


def late_export_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    prior_as_of: date = PRIOR_DATE,
    late_from: date = LATE_FROM,
) -> DataFrame:
    """Run on the on-time exports, refresh with late arrivals included and return the change log."""
    inputs = RunInputs.from_tables(spark, data_dir)
    run_dirs = _create_run_dirs(spark, data_dir)
    run_dashboard(
        inputs.delivered_before(late_from), RunSettings(as_of, prior_as_of), *run_dirs
    )
    return refresh_dashboard(inputs, *run_dirs)


_REPORTS_USED = {
    "facs": ["style_history_upsert", "asset_exposures"],
    "facs_activeExp": ["asset_exposures"],
    "sector_positioning": ["sector_history_upsert", "sector_positioning"],
    "port_sum": ["port_sum", "portfolio_scorecard"],
    "as_return_table": ["portfolio_scorecard"],
    "factors_return_decomp_by_factor": ["return_decomposition", "return_contribution"],
    "factors_risk": ["risk_decomposition", "latest_risk_contribution"],
    "factors_return_attribution": ["risk_summary"],
    "specific": ["holdings_clean", "stock_selection", "attribution_matrix"],
    "factors_top_bottom_by_factor": ["top_contributors", "bottom_contributors"],
    "beta": ["beta_summary"],
    "time_series_return_attr": ["return_attribution_series"],
    **{
        f"{group}_{suffix}": [f"{group}_attribution"]
        for group in ("industry", "style", "country")
        for suffix in ("factor", "risk")
    },
}
_IN_TIME = f"""
WITH in_time AS (FROM export_files WHERE epoch(modified_at) < epoch(DATE '{LATE_FROM}')),
     export_files AS (FROM in_time)"""
_UPDATED_HISTORIES = f"""
WITH {file_sql.build_row_table_ctes(["style_rows", "sector_rows"], [RUN_DATE])}
SELECT portfolio_id, as_of, 'style' AS history_kind, style AS item_name, exposure
FROM ({histories.STYLE_HISTORY_UPSERT_SQL})
UNION ALL
SELECT portfolio_id, as_of, 'sector', sector, active_exposure
FROM ({histories.SECTOR_HISTORY_UPSERT_SQL})
"""
LATE_EXPORT_REFRESH_SQL = f"""
WITH first_files AS ({_IN_TIME} FROM {file_sql.CURRENT_FILES_SQL}),
first_run AS ({_IN_TIME} FROM ({DASHBOARD_RUN_SQL})),
first_histories AS MATERIALIZED ({_IN_TIME} FROM ({_UPDATED_HISTORIES})),
second_run AS (WITH exposure_history AS (FROM first_histories) FROM ({DASHBOARD_RUN_SQL})),
touched AS (
    SELECT portfolio_id, unnest(MAP {_REPORTS_USED}[report]) AS output_name
    FROM {file_sql.CURRENT_FILES_SQL} ANTI JOIN first_files USING (portfolio_id, report, file_path)
    WHERE as_of = '{RUN_DATE}'
)
SELECT portfolio_id, output_name, count(*)::INT AS changed_reports,
       first_run.row_count AS rows_before, second_run.row_count AS rows_after,
       first_run.control_total AS total_before, second_run.control_total AS total_after
FROM touched JOIN first_run USING (portfolio_id, output_name)
JOIN second_run USING (portfolio_id, output_name)
GROUP BY ALL
"""


def scorecard_run(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Build headline metrics and mean beta for each enabled portfolio from the raw export files."""
    inputs = RunInputs.from_tables(spark, data_dir)
    return run_scorecards(inputs, as_of, new_scratch_path(spark, "scorecards"))


_ENABLED = (
    f"SELECT portfolio_id, DATE '{RUN_DATE}' AS as_of FROM portfolios WHERE enabled"
)
SCORECARD_RUN_SQL = f"""
WITH {file_sql.build_row_table_ctes(["summary_rows", "daily_rows"], [RUN_DATE])}
SELECT cards.* EXCLUDE (as_of), if(profile = 'aggregate', NULL, mean_beta) AS mean_beta
FROM ({scorecards.scorecards_sql(_ENABLED)}) cards
JOIN portfolios USING (portfolio_id)
LEFT JOIN ({scorecards.BETA_SUMMARY_SQL}) USING (portfolio_id)
"""


def country_comparison_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    prior_as_of: date = PRIOR_DATE,
) -> DataFrame:
    """Compare each benchmark's members by country: active weights, changes and region subtotals."""
    inputs = RunInputs.from_tables(spark, data_dir)
    return run_country_comparison(
        inputs, as_of, prior_as_of, new_scratch_path(spark, "countries")
    )


_MEMBERS_WITH_BOTH_FILES = f"""
SELECT portfolio_id, benchmark_name
FROM ({scorecards.BENCHMARK_ASSIGN_SQL}) JOIN details USING (portfolio_id)
WHERE report = 'country_exposure' AND fits AND as_of IN ('{RUN_DATE}', '{PRIOR_DATE}')
GROUP BY ALL HAVING count(*) = 2
"""
COUNTRY_COMPARISON_RUN_SQL = f"""
WITH {file_sql.build_row_table_ctes(["country_rows"])}
SELECT * FROM ({countries.comparison_sql(_MEMBERS_WITH_BOTH_FILES, RUN_DATE, PRIOR_DATE)})
"""


def country_comparison_wide(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    prior_as_of: date = PRIOR_DATE,
) -> DataFrame:
    """Pivot the country comparison into dashboard sheets, with member columns ordered by name."""
    inputs = RunInputs.from_tables(spark, data_dir)
    return run_comparison_sheets(
        inputs, as_of, prior_as_of, new_scratch_path(spark, "country-sheets")
    )


def dashboard_sheets_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    prior_as_of: date = PRIOR_DATE,
) -> DataFrame:
    """Run the full reporting pipeline with wide sheets enabled and read back the sheet values."""
    report_dir, history_dir = _create_run_dirs(spark, data_dir)
    settings = RunSettings(as_of, prior_as_of, sheets=SheetSizes())
    run_dashboard(
        RunInputs.from_tables(spark, data_dir), settings, report_dir, history_dir
    )
    return read_sheet_values(spark, get_current_version_path(spark, report_dir))


DASHBOARD_SHEETS_RUN_SQL = f"""
WITH history_lines AS (
    SELECT *, history_kind = 'style' AS is_style,
           dense_rank() OVER (PARTITION BY portfolio_id, history_kind ORDER BY as_of) AS line_no
    FROM ({_UPDATED_HISTORIES}) JOIN portfolios USING (portfolio_id)
    WHERE enabled AND (is_style OR sector_history)
), figures AS (
    SELECT portfolio_prefix || if(is_style, '_facs_final', '_sector_active_weight') AS sheet,
           portfolio_id, line_no::INT AS line_no, as_of::VARCHAR AS row_label, item_name AS item,
           max(exposure) AS figure
    FROM history_lines WHERE if(is_style, item_name IN {list(STYLE_TO_COLUMN)}, item_name IS NOT NULL)
    GROUP BY ALL
    UNION ALL
    SELECT 'beta', portfolio_id, 1, 'beta', 'mean_beta', mean_beta FROM ({SCORECARD_RUN_SQL})
    UNION ALL
    SELECT 'Country_' || replace(benchmark_name, '/', '_'), portfolio_id, sort_no, country,
           unnest(['active_weight', 'weight_change']), unnest([active_weight, weight_change])
    FROM ({COUNTRY_COMPARISON_RUN_SQL})
)
SELECT * FROM figures WHERE figure IS NOT NULL
"""


def check_copies(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Write audit copies of the loaded sub-tables and return each copy's counts as read back."""
    inputs = RunInputs.from_tables(spark, data_dir)
    return run_check_copies(inputs, as_of, new_scratch_path(spark, "check"))


CHECK_COPIES_SQL = f"""
WITH {file_sql.SHEET_CTES}, copies AS (
    SELECT *,
           list_filter(data, lambda r, i: {file_sql.in_range_sql("i - 1", "len(data)", "row")}) AS kept,
           list_filter(range(len(header)),
                       lambda c: {file_sql.in_range_sql("c", "len(header)", "col")}) AS columns
    FROM sheets JOIN portfolios USING (portfolio_id)
    WHERE enabled AND as_of = '{RUN_DATE}' AND sub_table IN ('detail', 'summary')
      AND header IS NOT NULL
)
SELECT portfolio_id, report, sub_table,
       concat_ws('_', portfolio_prefix, report, nullif(sub_table, 'detail')) || '.csv' AS copy_name,
       len(kept) AS row_count, len(columns)::INT AS column_count,
       len(flatten(list_transform(kept, lambda r: list_filter(
           columns, lambda c: {file_sql.cell_value_sql("r[c + 1]")} IS NULL)))) AS null_cells
FROM copies
"""


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the headline report as CSV partitioned by benchmark and read it back."""
    headline_rows = get_headline_rows(read_table(spark, data_dir, "summary_rows"))
    members = read_table(spark, data_dir, "benchmark_members")
    output_dir = new_scratch_path(spark, "headlines")
    return publish_by_benchmark(
        headline_rows, members, output_dir, [*PORTFOLIO_DATE_KEY, "row_no"]
    )


REPORT_SINK_SQL = f"""
SELECT coalesce(replace(benchmark_name, '/', '_'), 'Unassigned') AS folder_name,
       portfolio_id, as_of, row_no,
       nullif(row_label, '') AS row_label, nullif(cell_text, '') AS cell_text
FROM summary_rows LEFT JOIN {PRIMARY_BENCHMARKS_SQL} USING (portfolio_id) WHERE report = 'port_sum'
"""


def sector_history_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = BACKFILL_FIRST,
    last: date = BACKFILL_LAST,
) -> DataFrame:
    """Backfill sector histories from the tables saved by earlier month-end runs."""
    inputs = RunInputs.from_tables(spark, data_dir)
    backfilled_df = backfill_sectors(
        inputs, first, last, new_scratch_path(spark, "sector-backfill")
    )
    return backfilled_df.drop("newly_saved")


def _saved_rows_through_sql(last: date) -> str:
    saved_files_sql = f"""(
    SELECT portfolio_id, try_strptime(file_path[7:14], '%Y%m%d')::DATE AS as_of,
           0 AS skiprows, file_text
    FROM portfolios
    JOIN export_files ON file_path[15:] = '/' || portfolio_prefix || '_sector_positioning.csv'
    WHERE sector_history AND starts_with(file_path, 'saved/') AND as_of = last_day(as_of)
      AND as_of BETWEEN '{BACKFILL_FIRST}' AND '{last}')"""
    return f"""
SELECT portfolio_id, as_of, row_no, {file_sql.cell_by_header_sql("Name")} AS sector,
       {finite_number_sql(file_sql.cell_by_header_sql("Active Exposure"))} AS active_exposure
FROM {file_sql.data_rows_sql(file_sql.parse_files_sql(saved_files_sql))}
"""


SECTOR_HISTORY_BACKFILL_SQL = _saved_rows_through_sql(BACKFILL_LAST)


def sector_archive_run(
    spark: SparkSession,
    data_dir: str,
    first: date = BACKFILL_FIRST,
    last: date = ARCHIVE_LAST,
) -> DataFrame:
    """Save month-end sector tables from the exports and backfill histories from all saved tables."""
    inputs = RunInputs.from_tables(spark, data_dir, BOTH_EXPORT_TABLES)
    run_dir = new_scratch_path(spark, "sector-archive")
    save_sector_tables(inputs, first, last, f"{run_dir}/saved")
    return backfill_sectors(
        inputs, first, last, f"{run_dir}/histories", [f"{run_dir}/saved"]
    )


SECTOR_ARCHIVE_RUN_SQL = file_sql.include_extended_exports(f"""
WITH {file_sql.build_row_table_ctes(["sector_rows"])}, replaced AS (
    SELECT portfolio_id, as_of FROM details JOIN portfolios USING (portfolio_id)
    WHERE report = 'sector_positioning' AND fits AND enabled AND sector_history
      AND as_of = last_day(as_of) AND as_of BETWEEN '{BACKFILL_FIRST}' AND '{ARCHIVE_LAST}'
)
SELECT *, false AS newly_saved
FROM ({_saved_rows_through_sql(ARCHIVE_LAST)}) ANTI JOIN replaced USING (portfolio_id, as_of)
UNION ALL
SELECT portfolio_id, as_of, row_no, sector, {percent_columns_sql(["active_exposure"])}, true
FROM sector_rows SEMI JOIN replaced USING (portfolio_id, as_of)
""")


def kept_history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the manually maintained wide sheets and return the updated stored histories."""
    report_dir, history_dir = _create_run_dirs(spark, data_dir)
    inputs = RunInputs.from_tables(spark, data_dir, ["history_sheets"])
    return import_manual_sheets(inputs, Histories.at(spark, history_dir), report_dir)


_KEPT_FILES = """(
    SELECT portfolio_id, if(ends_with(file_path, '_final.csv'), 'style', 'sector') AS history_kind,
           0 AS skiprows, file_text
    FROM portfolios JOIN history_sheets ON portfolio_prefix = regexp_extract_all(
        file_path, '^kept/(.*)_(facs_final|sector_active_weight)[.]csv$', 1)[1])"""
KEPT_HISTORY_IMPORT_SQL = f"""
WITH sheet_cells AS (
    SELECT portfolio_id, history_kind, unnest(header) AS item_name, unnest(cells) AS cell,
           cells[if(history_kind = 'style', list_position(header, 'Date'), 1)] AS dated
    FROM {file_sql.data_rows_sql(file_sql.parse_files_sql(_KEPT_FILES))}
), figures AS (
    SELECT portfolio_id, {iso_date_sql("dated[:10]")} AS as_of, history_kind, item_name,
           {finite_number_sql("cell")} AS exposure
    FROM sheet_cells
    WHERE dated[11:] IN ('', ' 00:00:00') AND as_of IS NOT NULL
      AND item_name <> '' AND exposure IS NOT NULL
)
SELECT *, true AS imported FROM figures
UNION ALL
SELECT *, false FROM exposure_history ANTI JOIN figures USING (portfolio_id, as_of, history_kind)
"""


def style_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill style histories from archived exports."""
    inputs = RunInputs.from_tables(spark, data_dir)
    return backfill_styles(inputs, new_scratch_path(spark, "style-backfill"))


_ARCHIVED_FILES = f"""(
    SELECT portfolio_id, {iso_date_sql("file_path[9:18]")} AS as_of, file_path, 11 AS skiprows, file_text
    FROM portfolios
    JOIN export_files ON portfolio_code = regexp_extract(file_path, '^archive/[^_]*_([^/]*) ', 1)
    WHERE contains(split_part(file_path, '/', 3), 'Facs exposure vs BMK') AND as_of IS NOT NULL)"""
_ARCHIVED_EXPOSURES = ", ".join(
    f"{finite_number_sql(file_sql.cell_by_header_sql(f'FaCS {style} - Active'))} AS {name}"
    for style, name in STYLE_TO_COLUMN.items()
)
STYLE_HISTORY_BACKFILL_SQL = f"""
SELECT portfolio_id, as_of, file_path, row_no, {_ARCHIVED_EXPOSURES}
FROM {file_sql.data_rows_sql(file_sql.parse_files_sql(_ARCHIVED_FILES))}
WHERE 'Asset Name' IN header AND {file_sql.cell_by_header_sql("Asset Name")} IS NULL
"""
