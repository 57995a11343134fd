"""End-to-end reporting job that builds all dashboard tables from the export files."""

import json
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltbook.functions.literals import literal, format_sql_literals
from tiltbook.operators.comparison import comparison_sheets
from tiltbook.operators.components import (
    COMPONENT_REPORTS,
    month_end_blocks,
    extract_component_contributions,
)
from tiltbook.operators.scorecard import beta_sheets
from tiltbook.plans import wide_sheets
from tiltbook.plans.check_copies import COPIED_SUB_TABLES, write_copies
from tiltbook.plans.country_run import write_comparison
from tiltbook.plans.histories import Histories
from tiltbook.plans.loading import (
    RunInputs,
    parse_and_validate_exports,
    read_current_exports,
    get_expected_exports,
    load_problems,
    get_source_files,
)
from tiltbook.plans.outputs import OUTPUTS, RunData, get_expected_outputs
from tiltbook.plans.parallel import memoize, run_concurrently
from tiltbook.plans.publishing import mark_run_date
from tiltbook.plans.wide_sheets import SheetSizes
from tiltbook.session import with_settings
from tiltbook.sources.binding import STATUS_OK, undeclared_cells
from tiltbook.sources.discovery import filter_exports_by_date
from tiltbook.sources.layouts import LAYOUTS
from tiltbook.sources.sheets import DETAIL_TABLE
from tiltbook.storage.csv_files import write_csv, write_csv_in_place
from tiltbook.storage.editions import new_edition
from tiltbook.storage.folders import read_text_file, write_text_file
from tiltbook.storage.scratch import cut_lineage, staged, stage_as_parquet
from tiltbook.terms import EXPORT_KEY

# Parsed exports are stored with each edition so that a refresh only parses the changed ones.
BLOCKS_FOLDER = "loaded"
MANIFEST_SCHEMA = (
    "portfolio_id bigint, output_name string, row_count bigint, control_total double"
)

_SETTINGS_FILE = "settings.json"
# Blocks are stored in many small files. Spark's default 4 MB open cost skews the scan by packing
# all the larger files into a few tasks.
_EVEN_SCANS = {"spark.sql.files.openCostInBytes": str(2**17)}


class IncompleteExportsError(RuntimeError):
    """Raised when a strict run finds missing or invalid exports."""


@dataclass(frozen=True)
class RunSettings:
    """Dates and output layout of a run. Set ``sheets`` to also write the wide sheets."""

    as_of: date
    prior_as_of: date
    folder_per_portfolio: bool = False
    sheets: SheetSizes | None = None

    @classmethod
    def of_edition(cls, spark: SparkSession, folder: str) -> "RunSettings":
        """Load the settings used to write the edition in ``folder``."""
        saved_settings = json.loads(read_text_file(spark, f"{folder}/{_SETTINGS_FILE}"))
        dates = (
            date.fromisoformat(saved_settings[name])
            for name in ("as_of", "prior_as_of")
        )
        sheets = saved_settings["sheets"] and SheetSizes(**saved_settings["sheets"])
        return cls(*dates, saved_settings["folder_per_portfolio"], sheets)

    @property
    def dates(self) -> tuple[date, date]:
        """The report date and the prior date used for the country comparison."""
        return self.as_of, self.prior_as_of


def run_dashboard(
    inputs: RunInputs,
    settings: RunSettings,
    report_dir: str,
    history_dir: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish one edition of all tables under ``report_dir`` and return its manifest.

    Exports are parsed once. Missing and invalid files are listed in ``load_problems`` and produce
    no rows; a ``strict`` run fails after listing them. The manifest holds a row count and control
    total per portfolio and table, computed by reading back the written output.

    An interrupted run publishes nothing and is safe to retry: the history tables are the only
    persistent state, and upserting the same date is idempotent.
    """
    expected_df = get_expected_exports(inputs, *settings.dates)
    exports_df = read_current_exports(
        expected_df, filter_exports_by_date(inputs.export_files, settings.dates)
    )
    blocks = parse_and_validate_exports(exports_df, COPIED_SUB_TABLES)
    with new_edition(inputs.spark, report_dir) as folder:
        if strict:
            blocks = cut_lineage(blocks)
            _fail_on_load_problems(
                load_problems(expected_df, blocks), f"{folder}/load_problems"
            )
        histories = Histories.at(inputs.spark, history_dir)
        manifest_df = EditionWriter(inputs, settings, histories, folder).write(blocks)
        mark_run_date(inputs.spark, folder, settings.as_of)
    return manifest_df


@dataclass(frozen=True)
class EditionWriter:
    """Writes all tables of one edition into ``folder``."""

    inputs: RunInputs
    settings: RunSettings
    histories: Histories
    folder: str

    def write(self, parsed_blocks: DataFrame) -> DataFrame:
        """Write all tables from the ``parsed_blocks`` of every export and return the manifest."""
        inputs = self.inputs
        settings = self.settings
        folder = self.folder
        blocks = stage_as_parquet(
            parsed_blocks, f"{folder}/{BLOCKS_FOLDER}", partition_by=["report"]
        )
        current_blocks = blocks.filter(f"enabled AND as_of = {literal(settings.as_of)}")
        detail_blocks = self.blocks_to_compute(
            current_blocks.filter(f"sub_table = '{DETAIL_TABLE}'")
        )
        component_blocks = detail_blocks.filter(
            f"report IN ({format_sql_literals(COMPONENT_REPORTS)})"
        )
        get_month_end_blocks = memoize(
            lambda: cut_lineage(month_end_blocks(component_blocks))
        )
        roster_df = inputs.roster.drop("reports_json")
        with with_settings(inputs.spark, _EVEN_SCANS):
            tables, comparison_df, *_ = run_concurrently(
                inputs.spark,
                lambda: self._write_outputs(detail_blocks, get_month_end_blocks),
                lambda: write_comparison(inputs, blocks, *settings.dates, folder),
                lambda: write_copies(
                    current_blocks, f"{folder}/check", settings.folder_per_portfolio
                ),
                lambda: self._write_components(get_month_end_blocks()),
                lambda: self._write_further_columns(detail_blocks),
                lambda: self._write_sources(blocks),
                lambda: write_csv(roster_df, f"{folder}/portfolios", ["portfolio_id"]),
            )
        run_concurrently(
            inputs.spark, *self._sheet_writes(tables["beta_summary"], comparison_df)
        )
        settings_json = json.dumps(asdict(settings), default=str)
        write_text_file(inputs.spark, f"{folder}/{_SETTINGS_FILE}", settings_json)
        return tables["manifest"]

    def blocks_to_compute(self, detail_blocks: DataFrame) -> DataFrame:
        """Select the input blocks for the per-portfolio tables. A full run uses all of them."""
        return detail_blocks

    def rows_to_publish(self, name: str, computed_df: DataFrame) -> DataFrame:
        """Select the computed rows to write to output ``name``. A full run writes all of them."""
        return computed_df

    def manifest_to_publish(self, computed_manifest_df: DataFrame) -> DataFrame:
        """Build the full manifest from that of the computed rows. A full run returns it as is."""
        return computed_manifest_df

    def complete(
        self,
        name: str,
        written_df: DataFrame,
        order: Sequence[str],
        folders: Sequence[str] = (),
    ) -> DataFrame:
        """Add any rows missing from a written table and return the full table. No-op in a full run."""
        return written_df

    def _write_outputs(
        self, detail_blocks: DataFrame, get_month_end_blocks: Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Write all ``OUTPUTS`` and their manifest, and return the read-back tables by name."""
        with ExitStack() as stack:
            run_data = RunData(
                self.inputs,
                self.histories,
                detail_blocks,
                get_month_end_blocks,
                stage=lambda rows: stack.enter_context(staged(rows)),
            )
            write_tasks = (
                partial(self._write_output, run_data, name) for name in OUTPUTS
            )
            tables = dict(
                zip(OUTPUTS, run_concurrently(self.inputs.spark, *write_tasks))
            )
        stats_df = self.manifest_to_publish(
            _build_manifest(get_expected_outputs(self.inputs.roster), tables)
        )
        manifest_df = write_csv(
            stats_df, f"{self.folder}/manifest", ["portfolio_id", "output_name"]
        )
        completion_tasks = (
            partial(self.complete, name, tables[name], *self._layout(name))
            for name in OUTPUTS
        )
        return dict(
            zip(OUTPUTS, run_concurrently(self.inputs.spark, *completion_tasks)),
            manifest=manifest_df,
        )

    def _layout(self, name: str) -> tuple[list[str], list[str]]:
        """Return an output's sort columns and partition columns."""
        order = OUTPUTS[name].order
        is_partitioned = self.settings.folder_per_portfolio and order
        return ["portfolio_id", *order], ["portfolio_prefix"] if is_partitioned else []

    def _write_output(self, run_data: RunData, name: str) -> DataFrame:
        output = OUTPUTS[name]
        output_df = self.rows_to_publish(name, output.build(run_data))
        path = f"{self.folder}/{name}"
        order, partition_cols = self._layout(name)
        if partition_cols:
            prefixes_df = run_data.portfolios.select("portfolio_id", *partition_cols)
            return write_csv(
                output_df.join(prefixes_df, "portfolio_id"), path, order, partition_cols
            )
        return (write_csv_in_place if output.line_by_line else write_csv)(
            output_df, path, order
        )

    def _write_components(self, month_end_blocks: DataFrame) -> None:
        order = ["portfolio_id", "report", "is_closing", "row_no", "component"]
        self._write_by_export(
            "discovered_components",
            extract_component_contributions(month_end_blocks),
            order,
        )

    def _write_further_columns(self, detail_blocks: DataFrame) -> None:
        valid_blocks = detail_blocks.filter(
            f"status = '{STATUS_OK}' AND report IN ({format_sql_literals(LAYOUTS)})"
        )
        order = ["portfolio_id", "report", "row_no", "col_no"]
        self._write_by_export("further_columns", undeclared_cells(valid_blocks), order)

    def _write_by_export(
        self, name: str, rows: DataFrame, order: Sequence[str]
    ) -> None:
        self.complete(
            name, write_csv_in_place(rows, f"{self.folder}/{name}", order), order
        )

    def _write_sources(self, blocks: DataFrame) -> None:
        write_csv(get_source_files(blocks), f"{self.folder}/sources", EXPORT_KEY)
        problems_df = load_problems(
            get_expected_exports(self.inputs, *self.settings.dates), blocks
        )
        write_csv(problems_df, f"{self.folder}/load_problems", EXPORT_KEY)

    def _sheet_writes(
        self, betas: DataFrame, comparison_df: DataFrame
    ) -> list[Callable[[], object]]:
        sizes = self.settings.sheets
        portfolios = self.inputs.portfolios
        folder = self.folder
        if sizes is None:
            return []
        styles_df = self.histories.styles.read()
        sectors_df = self.histories.sectors.read()
        style_portfolios = portfolios.filter(OUTPUTS["style_history_upsert"].due)
        sector_portfolios = portfolios.filter(OUTPUTS["sector_history_upsert"].due)
        # Comparison labels are never null, but empty strings are read back from CSV as null.
        build_country_sheets = partial(
            comparison_sheets, comparison_df.fillna(""), portfolios, sizes.members
        )
        build_beta_sheets = partial(beta_sheets, betas, portfolios, sizes.betas)
        return [
            lambda: wide_sheets.write_style_sheets(styles_df, style_portfolios, folder),
            lambda: wide_sheets.write_sector_sheets(
                sectors_df, sector_portfolios, folder
            ),
            lambda: wide_sheets.write_beta_sheets(build_beta_sheets(), folder),
            lambda: wide_sheets.write_country_sheets(build_country_sheets(), folder),
        ]


def _fail_on_load_problems(problems_df: DataFrame, folder: str) -> None:
    if not problems_df.isEmpty():
        count = write_csv(problems_df, folder, EXPORT_KEY).count()
        raise IncompleteExportsError(f"{count} problems, see {folder}")


def _build_manifest(
    expected_outputs_df: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    def compute_row_stats(name: str, rows: DataFrame) -> DataFrame:
        abs_exprs = [
            f"coalesce(abs({column}), 0)"
            for column, dtype in rows.dtypes
            if dtype == "double"
        ]
        return rows.selectExpr(
            "portfolio_id", f"'{name}'", "1L", " + ".join(["0D", *abs_exprs])
        )

    zero_stats_df = expected_outputs_df.selectExpr(
        "*", "0L AS row_count", "0D AS control_total"
    )
    return (
        reduce(
            DataFrame.union,
            (compute_row_stats(*item) for item in tables.items()),
            zero_stats_df,
        )
        .groupBy("portfolio_id", "output_name")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(control_total) AS control_total"),
        )
    )
