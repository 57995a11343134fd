"""Compare each benchmark's members by country between two dates, using the export files."""

from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame

from tiltbook.functions.literals import format_sql_literals
from tiltbook.operators.benchmarks import COUNTRY_TABLE_SQL
from tiltbook.operators.comparison import (
    MEMBERS_PER_SHEET,
    compare_dates,
    comparison_sheets,
    get_keys_on_all_dates,
    pivot_comparison_sheets,
)
from tiltbook.operators.countries import country_exposure
from tiltbook.plans.loading import (
    RunInputs,
    extract_valid_rows,
    load_problems,
    get_loaded_files,
    stage_blocks,
    select_catalog_reports,
)
from tiltbook.plans.parallel import run_concurrently
from tiltbook.plans.publishing import mark_run_date
from tiltbook.plans.wide_sheets import write_country_sheets
from tiltbook.sources.binding import STATUS_OK
from tiltbook.sources.discovery import filter_exports_by_date
from tiltbook.storage.csv_files import write_csv
from tiltbook.storage.editions import new_edition
from tiltbook.storage.scratch import cut_lineage
from tiltbook.terms import COUNTRY_REPORT, EXPORT_KEY

_IS_MEMBER = "benchmark_name IS NOT NULL"


def run_country_comparison(
    inputs: RunInputs, as_of: date, prior_as_of: date, report_dir: str
) -> DataFrame:
    """Publish one comparison table per benchmark and return the rows read back from storage."""
    with (
        _stage_country_reports(inputs, as_of, prior_as_of) as blocks,
        new_edition(inputs.spark, report_dir) as folder,
    ):
        written_df = write_comparison(inputs, blocks, as_of, prior_as_of, folder)
        mark_run_date(inputs.spark, folder, as_of)
    return written_df


def run_comparison_sheets(
    inputs: RunInputs,
    as_of: date,
    prior_as_of: date,
    report_dir: str,
    members_per_sheet: int = MEMBERS_PER_SHEET,
) -> DataFrame:
    """Publish and return the comparison in wide format, with weight and change columns per member."""
    with (
        _stage_country_reports(inputs, as_of, prior_as_of) as blocks,
        new_edition(inputs.spark, report_dir) as folder,
    ):
        comparison_df, excluded_df = _build_comparison(
            inputs, blocks, as_of, prior_as_of
        )
        sheets_df = comparison_sheets(
            cut_lineage(comparison_df), inputs.portfolios, members_per_sheet
        )
        written_df, _ = run_concurrently(
            inputs.spark,
            lambda: write_country_sheets(sheets_df, folder),
            lambda: write_csv(excluded_df, f"{folder}/members_left_out", EXPORT_KEY),
        )
        mark_run_date(inputs.spark, folder, as_of)
    return pivot_comparison_sheets(written_df, members_per_sheet)


def write_comparison(
    inputs: RunInputs, blocks: DataFrame, as_of: date, prior_as_of: date, folder: str
) -> DataFrame:
    """Write ``country_comparison`` and ``members_left_out``, then read back and return the former."""
    comparison_df, excluded_df = _build_comparison(inputs, blocks, as_of, prior_as_of)
    output_df = comparison_df.selectExpr("*", COUNTRY_TABLE_SQL)
    order_cols = ["portfolio_id", "sort_no"]
    written_df, _ = run_concurrently(
        inputs.spark,
        lambda: write_csv(
            output_df, f"{folder}/country_comparison", order_cols, folders=["table"]
        ),
        lambda: write_csv(excluded_df, f"{folder}/members_left_out", EXPORT_KEY),
    )
    return written_df.drop("table")


def _stage_country_reports(
    inputs: RunInputs, *dates: date
) -> AbstractContextManager[DataFrame]:
    expected_df = select_catalog_reports(
        inputs.roster.filter(_IS_MEMBER), [COUNTRY_REPORT], dates
    )
    return stage_blocks(expected_df, filter_exports_by_date(inputs.export_files, dates))


def _build_comparison(
    inputs: RunInputs, blocks: DataFrame, as_of: date, prior_as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Compare members with a valid file on both dates, and list the load problems of the rest."""
    dates = sorted({as_of, prior_as_of})
    country_blocks = blocks.filter(f"report = '{COUNTRY_REPORT}' AND {_IS_MEMBER}")
    valid_files_df = get_loaded_files(country_blocks).filter(f"status = '{STATUS_OK}'")
    members_df = get_keys_on_all_dates(
        valid_files_df, dates, ["portfolio_id", "benchmark_name"]
    )
    exposure_df = country_exposure(
        extract_valid_rows(country_blocks, "country_rows"), inputs.country_codes
    )
    expected_df = inputs.roster.filter(_IS_MEMBER).selectExpr(
        "portfolio_id",
        f"explode(array({format_sql_literals(dates)})) AS as_of",
        f"'{COUNTRY_REPORT}' AS report",
    )
    return compare_dates(exposure_df, members_df, as_of, prior_as_of), load_problems(
        expected_df, country_blocks
    )
