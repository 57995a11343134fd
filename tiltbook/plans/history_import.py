"""Import manually maintained wide-format history sheets into the history tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from tiltbook.plans.histories import Histories
from tiltbook.plans.loading import RunInputs
from tiltbook.plans.parallel import run_concurrently
from tiltbook.skew import join_summary
from tiltbook.sources import kept_sheets
from tiltbook.sources.archives import files_under
from tiltbook.sources.kept_sheets import MANUAL_SHEETS_FOLDER
from tiltbook.sources.sheets import find_ragged_lines
from tiltbook.storage.csv_files import write_csv
from tiltbook.storage.editions import new_edition
from tiltbook.storage.scratch import cut_lineage, staged
from tiltbook.terms import PORTFOLIO_DATE_KEY


def import_manual_sheets(
    inputs: RunInputs,
    histories: Histories,
    report_dir: str,
    folder: str = MANUAL_SHEETS_FOLDER,
) -> DataFrame:
    """Upsert the sheets in ``folder`` and return both histories with an ``imported`` flag.

    Stored rows are replaced only for the dates on which a sheet has values.
    Publishes ``skipped_files`` and a ``quarantine`` of invalid lines and cells under ``report_dir``.
    The import is idempotent, so an interrupted run can be completed by rerunning it.
    """
    sheets = kept_sheets.find_manual_sheet_files(
        inputs.portfolios, inputs.export_files, folder
    )
    with (
        staged(kept_sheets.parse_manual_sheet_blocks(sheets)) as blocks,
        new_edition(inputs.spark, report_dir) as version_dir,
    ):
        imported_rows = cut_lineage(kept_sheets.build_manual_history_rows(blocks))
        skipped_files = _find_skipped_files(inputs, blocks, folder)
        quarantine = _build_quarantine(sheets, blocks)
        run_concurrently(
            inputs.spark,
            lambda: histories.upsert(imported_rows),
            lambda: write_csv(
                skipped_files, f"{version_dir}/skipped_files", ["file_path"]
            ),
            lambda: write_csv(
                quarantine, f"{version_dir}/quarantine", quarantine.columns
            ),
        )
    join_keys = [*PORTFOLIO_DATE_KEY, "history_kind"]
    imported_keys = (
        imported_rows.select(*join_keys).distinct().selectExpr("*", "true AS imported")
    )
    flagged_history = join_summary(histories.read(), imported_keys, join_keys, "left")
    return flagged_history.select(*imported_rows.columns, "imported").fillna(
        {"imported": False}
    )


def _find_skipped_files(inputs: RunInputs, blocks: DataFrame, folder: str) -> DataFrame:
    expected_paths = kept_sheets.build_manual_sheet_paths(inputs.portfolios, folder)
    unmatched = files_under(inputs.export_files, folder).join(
        expected_paths, "file_path", "left_anti"
    )
    missing_date_column = blocks.filter("block_no = 0 AND date_at < 0")
    return unmatched.selectExpr("file_path", "'unmatched' AS problem").union(
        missing_date_column.selectExpr("file_path", "'no_date_column' AS problem")
    )


def _build_quarantine(sheets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Collect invalid cells and lines. Overlong lines are not data rows, so they use ``line_no``, not ``row_no``."""
    rows = kept_sheets.extract_manual_sheet_rows(blocks)
    cells = kept_sheets.extract_manual_sheet_cells(rows)
    ragged_lines = find_ragged_lines(sheets, keep=[], skiprows=0)
    problem_dfs = [
        cells.filter("exposure IS NULL").selectExpr(
            "file_path",
            "'unreadable_cell' AS problem",
            "row_no",
            "item_name",
            "cell AS text",
        ),
        rows.filter("as_of IS NULL").selectExpr(
            "file_path", "'undated' AS problem", "row_no", "date_text AS text"
        ),
        ragged_lines.filter("problem = 'too_long'").selectExpr(
            "file_path", "problem", "line_no", "line_text AS text"
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), problem_dfs)
