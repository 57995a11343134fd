"""Maintain the style and sector history tables, and backfill them from archived files."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiltbook.functions.months import month_end_dates
from tiltbook.operators.history import (
    get_manual_sector_history,
    get_manual_style_history,
    patch_sectors,
    pivot_style_history,
)
from tiltbook.operators.holdings import clean_holdings
from tiltbook.operators.reshape import pivot_to_sheet_lines
from tiltbook.operators.styles import get_portfolio_level_rows
from tiltbook.plans.loading import (
    RunInputs,
    extract_valid_rows,
    stage_blocks,
    select_catalog_reports,
)
from tiltbook.plans.parallel import run_concurrently
from tiltbook.plans.sector_archive import tables_of_runs
from tiltbook.sources.archives import (
    ARCHIVE_FOLDER,
    SAVED_FOLDER,
    archived_style_files,
    archived_style_rows,
    files_under,
    saved_sector_paths,
    saved_sector_rows,
)
from tiltbook.sources.discovery import filter_exports_by_date
from tiltbook.storage.csv_files import (
    for_small_files,
    write_csv,
    write_csv_in_place,
    write_sheets,
)
from tiltbook.storage.editions import new_edition
from tiltbook.storage.keyed_table import KeyedTable
from tiltbook.storage.scratch import cut_lineage
from tiltbook.terms import HOLDINGS_REPORT, PORTFOLIO_DATE_KEY, STYLE_COLUMNS

STYLE_HISTORY_SCHEMA = "portfolio_id bigint, as_of date, style string, exposure double"
SECTOR_HISTORY_SCHEMA = (
    "portfolio_id bigint, as_of date, sector string, active_exposure double"
)


@dataclass(frozen=True)
class Histories:
    """The style and sector history tables. An upsert replaces all rows for a portfolio and date."""

    styles: KeyedTable
    sectors: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, history_dir: str) -> "Histories":
        """Return the history tables under ``history_dir``, which need not exist yet."""

        def open_table(name: str, schema: str) -> KeyedTable:
            table_path = f"{history_dir}/{name}"
            return KeyedTable(
                spark, table_path, StructType.fromDDL(schema), PORTFOLIO_DATE_KEY
            )

        return cls(
            open_table("styles", STYLE_HISTORY_SCHEMA),
            open_table("sectors", SECTOR_HISTORY_SCHEMA),
        )

    def start_from(self, exposure_history: DataFrame) -> bool:
        """Initialize the tables from the manual history. Return False if both were already initialized."""
        initialized = run_concurrently(
            exposure_history.sparkSession,
            lambda: self.styles.start_from(get_manual_style_history(exposure_history)),
            lambda: self.sectors.start_from(
                get_manual_sector_history(exposure_history)
            ),
        )
        return any(initialized)

    def upsert(self, exposure_history: DataFrame) -> None:
        """Upsert style and sector rows given in the manual history schema."""
        run_concurrently(
            exposure_history.sparkSession,
            lambda: self.styles.upsert(get_manual_style_history(exposure_history)),
            lambda: self.sectors.upsert(get_manual_sector_history(exposure_history)),
        )

    def read(self) -> DataFrame:
        """Return the union of both tables in the manual history schema."""
        styles = self.styles.read().selectExpr(
            *PORTFOLIO_DATE_KEY,
            "'style' AS history_kind",
            "style AS item_name",
            "exposure",
        )
        return styles.union(
            self.sectors.read().selectExpr(
                *PORTFOLIO_DATE_KEY, "'sector'", "sector", "active_exposure"
            )
        )


def repair_sector_date(inputs: RunInputs, histories: Histories, as_of: date) -> None:
    """Overwrite one date of the sector history with weights aggregated from the holdings files."""
    catalog_entries = select_catalog_reports(
        inputs.portfolios, [HOLDINGS_REPORT], [as_of]
    )
    with stage_blocks(
        catalog_entries, filter_exports_by_date(inputs.export_files, [as_of])
    ) as blocks:
        holdings = clean_holdings(extract_valid_rows(blocks, "asset_rows"))
        patched = patch_sectors(histories.sectors.read(), holdings, as_of)
        histories.sectors.upsert(patched.filter("patched"))


def publish_charts(histories: Histories, output_dir: str) -> None:
    """Publish the histories in wide format: one style table, and one sector sheet per portfolio."""
    spark = histories.styles.spark
    styles = pivot_style_history(histories.styles.read())
    sheet_lines = _build_sector_sheets(histories.sectors.read())
    with new_edition(spark, output_dir) as version_dir:
        run_concurrently(
            spark,
            lambda: write_csv(
                styles, f"{version_dir}/style_history", PORTFOLIO_DATE_KEY
            ),
            lambda: write_sheets(
                sheet_lines, f"{version_dir}/sector_history", ["portfolio_id"]
            ),
        )


def backfill_sectors(
    inputs: RunInputs,
    start_date: date,
    end_date: date,
    output_dir: str,
    run_dirs: Sequence[str] = (),
    folder: str = SAVED_FOLDER,
) -> DataFrame:
    """Rebuild sector histories from the month-end snapshots from ``start_date`` to ``end_date``.

    A snapshot saved by a run under ``run_dirs`` is flagged ``newly_saved`` and takes precedence
    over the portfolio's legacy file in ``folder``, even if it is empty. Publishes a date-by-sector
    sheet per portfolio and the ``missing_months`` table, and returns the history rows.
    """
    files = files_under(inputs.export_files, folder)
    paths = saved_sector_paths(inputs.portfolios, start_date, end_date, folder)
    snapshot_keys, snapshot_rows = tables_of_runs(
        inputs.spark, run_dirs, month_end_dates(start_date, end_date)
    )
    run_rows = snapshot_rows.join(paths, list(PORTFOLIO_DATE_KEY)).selectExpr(
        "*", "true AS newly_saved"
    )
    paths = paths.join(snapshot_keys, list(PORTFOLIO_DATE_KEY), "left_anti")
    legacy_rows = saved_sector_rows(paths, files).selectExpr(
        "*", "false AS newly_saved"
    )
    history = cut_lineage(legacy_rows.union(run_rows.select(legacy_rows.columns)))
    sheet_lines = _build_sector_sheets(history)
    missing_months = paths.join(files, "file_path", "left_anti").select(*paths.columns)
    with new_edition(inputs.spark, output_dir) as version_dir:
        run_concurrently(
            inputs.spark,
            lambda: write_sheets(
                sheet_lines, f"{version_dir}/sector_history", ["portfolio_id"]
            ),
            lambda: write_csv(
                missing_months, f"{version_dir}/missing_months", PORTFOLIO_DATE_KEY
            ),
        )
    return history


def backfill_styles(
    inputs: RunInputs, output_dir: str, folder: str = ARCHIVE_FOLDER
) -> DataFrame:
    """Rebuild style histories from the archived exports in ``folder``.

    Publishes a history per portfolio and the ``unknown_folders`` table, and returns the history rows.
    """
    files = files_under(inputs.export_files, folder)
    portfolio_codes = inputs.portfolios.select("portfolio_id", "portfolio_code")
    archived_files = archived_style_files(files, folder).join(
        portfolio_codes, "portfolio_code", "left"
    )
    has_valid_key = "portfolio_id IS NOT NULL AND as_of IS NOT NULL"
    unknown_folders = (
        archived_files.filter(f"NOT ({has_valid_key})")
        .select("folder", "portfolio_code")
        .distinct()
    )
    portfolio_rows = get_portfolio_level_rows(
        archived_style_rows(archived_files.filter(has_valid_key), files)
    )
    history = cut_lineage(
        portfolio_rows.selectExpr(
            *PORTFOLIO_DATE_KEY, "file_path", "row_no", *STYLE_COLUMNS
        )
    )
    repartitioned = for_small_files(history, ["portfolio_id"])
    sort_columns = ["as_of", "file_path", "row_no"]
    with new_edition(inputs.spark, output_dir) as version_dir:
        run_concurrently(
            inputs.spark,
            lambda: write_csv_in_place(
                repartitioned,
                f"{version_dir}/style_history",
                sort_columns,
                ["portfolio_id"],
            ),
            lambda: write_csv(
                unknown_folders, f"{version_dir}/unknown_folders", ["folder"]
            ),
        )
    return history


def _build_sector_sheets(history: DataFrame) -> DataFrame:
    return pivot_to_sheet_lines(history, ["portfolio_id"], "sector", "active_exposure")
