"""Ingestion steps shared by all export file jobs: discovery, parsing and validation."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from tiltbook.functions.literals import literal, format_sql_literals
from tiltbook.operators.benchmarks import add_benchmark_name
from tiltbook.sources.binding import STATUS_OK, build_row_table, add_header_status
from tiltbook.sources.catalog import NAMING_OPTIONS, explode_catalog_reports
from tiltbook.sources.discovery import (
    discover_exports,
    prefilter_files_by_suffix,
    add_file_contents,
)
from tiltbook.sources.sheets import DETAIL_TABLE, split_into_blocks, open_sub_tables
from tiltbook.sources.tables import read_table
from tiltbook.storage.scratch import cut_lineage, staged
from tiltbook.terms import COUNTRY_REPORT, EXPORT_KEY

SOURCES_SCHEMA = (
    "portfolio_id bigint, as_of date, report string, file_path string, status string"
)

_EXPORT_FILES_TABLE = "export_files"


@dataclass(frozen=True)
class RunInputs:
    """A job's input tables. ``read`` loads a table by name and is called lazily, on first access."""

    spark: SparkSession
    read: Callable[[str], DataFrame]

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        file_tables: Sequence[str] = (_EXPORT_FILES_TABLE,),
    ) -> "RunInputs":
        """Create inputs from a directory of Parquet tables, unioning ``file_tables`` as ``export_files``."""

        def read(name: str) -> DataFrame:
            table_names = file_tables if name == _EXPORT_FILES_TABLE else [name]
            return reduce(
                DataFrame.union,
                (read_table(spark, data_dir, table_name) for table_name in table_names),
            )

        return cls(spark, read)

    def delivered_before(self, cutoff_date: date) -> "RunInputs":
        """Return these inputs with only the files modified before 00:00 UTC on ``cutoff_date``."""
        files = self.export_files.filter(
            f"modified_at < TIMESTAMP '{cutoff_date} 00:00:00Z'"
        )
        return RunInputs(
            self.spark,
            lambda name: files if name == _EXPORT_FILES_TABLE else self.read(name),
        )

    @cached_property
    def portfolios(self) -> DataFrame:
        """The portfolio catalog."""
        return self.read("portfolios")

    @cached_property
    def benchmark_members(self) -> DataFrame:
        """The benchmark membership table."""
        return self.read("benchmark_members")

    @cached_property
    def roster(self) -> DataFrame:
        """The catalog with each portfolio's ``benchmark_name``, or null if it has none."""
        return add_benchmark_name(self.portfolios, self.benchmark_members)

    @cached_property
    def country_codes(self) -> DataFrame:
        """The country code lookup table."""
        return self.read("country_codes")

    @cached_property
    def export_files(self) -> DataFrame:
        """The delivered export files, one row per file."""
        return self.read(_EXPORT_FILES_TABLE)


def select_catalog_reports(
    portfolios: DataFrame, reports: Sequence[str] = (), dates: Sequence[date] = ()
) -> DataFrame:
    """Return the portfolios' catalog entries, optionally limited to the given reports and dates.

    Jobs reuse the result several times, so it is checkpointed to parse the catalog only once.
    """
    entries = explode_catalog_reports(portfolios, only=reports)
    if dates:
        explode_dates_expr = (
            f"explode(array({format_sql_literals(sorted(set(dates)))}))"
        )
        entries = entries.selectExpr("*", f"{explode_dates_expr} AS as_of")
    return cut_lineage(entries)


def get_expected_exports(
    inputs: RunInputs, as_of: date, prior_as_of: date
) -> DataFrame:
    """Return the catalog entries required by a full reporting run, one row per entry and date.

    Enabled portfolios need all their reports on ``as_of``. Members of a benchmark, enabled or
    not, need their country report on both dates.
    """
    dates_expr = f"""CASE WHEN benchmark_name IS NOT NULL AND report = '{COUNTRY_REPORT}'
                     THEN array_distinct(array({format_sql_literals([as_of, prior_as_of])}))
                     WHEN enabled THEN array({literal(as_of)}) END"""
    return explode_catalog_reports(inputs.roster).selectExpr(
        "*", f"explode({dates_expr}) AS as_of"
    )


def resolve_current_files(catalog_entries: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve each catalog entry to the path of its current file.

    The portfolio columns are retained so that downstream steps can filter on them without a join.
    """
    return discover_exports(files, catalog_entries).drop(
        *NAMING_OPTIONS, "naming", "folder", "stem"
    )


def read_current_exports(catalog_entries: DataFrame, files: DataFrame) -> DataFrame:
    """Return the current file for each catalog entry, including its contents."""
    return add_file_contents(resolve_current_files(catalog_entries, files), files)


def parse_and_validate_exports(
    exports: DataFrame, names: Sequence[str] = (DETAIL_TABLE,)
) -> DataFrame:
    """Parse the named sub-tables into blocks, trim them to their ranges and validate their headers."""
    return add_header_status(split_into_blocks(open_sub_tables(exports, names)))


def stage_blocks(
    catalog_entries: DataFrame, files: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Parse and validate the exports once, and stage them partitioned by report until the context exits."""
    exports = add_file_contents(
        resolve_current_files(catalog_entries, files),
        prefilter_files_by_suffix(files, catalog_entries),
    )
    return staged(parse_and_validate_exports(exports), partition_by=["report"])


def get_loaded_files(blocks: DataFrame) -> DataFrame:
    """Return one row per loaded export, with its ``file_path`` and ``status``."""
    return blocks.filter(f"sub_table = '{DETAIL_TABLE}' AND block_no = 0")


def get_source_files(blocks: DataFrame) -> DataFrame:
    """Return the source file metadata recorded with a published version, in ``SOURCES_SCHEMA``."""
    return get_loaded_files(blocks).select(*EXPORT_KEY, "file_path", "status")


def extract_valid_rows(blocks: DataFrame, table_name: str) -> DataFrame:
    """Return the detail rows of valid files, in the schema of the named row table."""
    return build_row_table(
        blocks.filter(f"sub_table = '{DETAIL_TABLE}' AND status = '{STATUS_OK}'"),
        table_name,
    )


def load_problems(expected_exports: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the expected exports that produced no rows because their file is missing or invalid."""
    return (
        expected_exports.select(*EXPORT_KEY)
        .join(get_loaded_files(blocks), list(EXPORT_KEY), "left")
        .selectExpr(*EXPORT_KEY, "coalesce(status, 'missing') AS problem", "file_path")
        .filter(f"problem != '{STATUS_OK}'")
    )
