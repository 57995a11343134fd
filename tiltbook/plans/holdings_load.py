"""Load the holdings exports into a typed table, quarantining invalid files and cells."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tiltbook.functions.cells import parse_percent_columns
from tiltbook.operators.audit import find_unparseable_cells
from tiltbook.plans.loading import (
    RunInputs,
    extract_valid_rows,
    get_loaded_files,
    stage_blocks,
    select_catalog_reports,
)
from tiltbook.plans.parallel import run_concurrently
from tiltbook.sources.binding import STATUS_OK
from tiltbook.sources.discovery import filter_exports_by_date
from tiltbook.storage.keyed_table import KeyedTable
from tiltbook.terms import HOLDINGS_PERCENT_COLUMNS, HOLDINGS_REPORT, PORTFOLIO_DATE_KEY


@dataclass(frozen=True)
class LoadedHoldings:
    """The typed holdings table and the quarantine table of invalid files and unparseable cells."""

    typed: KeyedTable
    quarantine: KeyedTable


def load_holdings(
    inputs: RunInputs, table_dir: str, dates: Sequence[date] = ()
) -> LoadedHoldings:
    """Load the current holdings files for ``dates``, or for all dates if none are given.

    Reloading a portfolio and date replaces its rows and its quarantine entries, even if the
    new file has none. An interrupted load can be completed by rerunning it.
    """
    files = (
        filter_exports_by_date(inputs.export_files, dates)
        if dates
        else inputs.export_files
    )
    with stage_blocks(
        select_catalog_reports(inputs.portfolios, [HOLDINGS_REPORT]), files
    ) as blocks:
        loaded_files = get_loaded_files(blocks)
        raw_rows = extract_valid_rows(blocks, "asset_rows")
        typed_rows = _cast_holdings(raw_rows)
        quarantine_rows = _build_quarantine(loaded_files, raw_rows)
        tables = LoadedHoldings(
            KeyedTable.shaped_like(
                typed_rows, f"{table_dir}/holdings", PORTFOLIO_DATE_KEY
            ),
            KeyedTable.shaped_like(
                quarantine_rows, f"{table_dir}/quarantine", PORTFOLIO_DATE_KEY
            ),
        )
        run_concurrently(
            inputs.spark,
            lambda: tables.typed.upsert(typed_rows, covering=loaded_files),
            lambda: tables.quarantine.upsert(quarantine_rows, covering=loaded_files),
        )
    return tables


def _cast_holdings(raw_rows: DataFrame) -> DataFrame:
    """Parse percent columns to fractions. ``bad_cells`` counts non-null cells that parse to null."""
    non_null_count = " + ".join(
        f"int({name} IS NOT NULL)" for name in HOLDINGS_PERCENT_COLUMNS
    )
    parsed = parse_percent_columns(
        raw_rows.selectExpr("*", f"{non_null_count} AS delivered"),
        HOLDINGS_PERCENT_COLUMNS,
    )
    return parsed.selectExpr(
        "* EXCEPT (report, exported_at, file_path, delivered)",
        f"delivered - ({non_null_count}) AS bad_cells",
    )


def _build_quarantine(loaded_files: DataFrame, raw_rows: DataFrame) -> DataFrame:
    source_columns = (*PORTFOLIO_DATE_KEY, "file_path")
    invalid_files = loaded_files.filter(f"status != '{STATUS_OK}'").selectExpr(
        *source_columns, "status AS problem"
    )
    invalid_cells = find_unparseable_cells(
        raw_rows, [*source_columns, "report"]
    ).selectExpr("* EXCEPT (report)", "'unreadable_cell' AS problem")
    return invalid_files.unionByName(invalid_cells, allowMissingColumns=True)
