"""Incrementally refresh a published dashboard after late or corrected exports arrive."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tiltbook.functions.literals import literal
from tiltbook.plans.check_copies import COPIED_SUB_TABLES
from tiltbook.plans.dashboard_run import (
    BLOCKS_FOLDER,
    MANIFEST_SCHEMA,
    EditionWriter,
    RunSettings,
)
from tiltbook.plans.histories import Histories
from tiltbook.plans.loading import (
    SOURCES_SCHEMA,
    RunInputs,
    parse_and_validate_exports,
    resolve_current_files,
    get_expected_exports,
)
from tiltbook.plans.outputs import OUTPUTS, get_expected_outputs, explode_source_reports
from tiltbook.plans.publishing import mark_run_date
from tiltbook.skew import unpartitioned
from tiltbook.sources.discovery import filter_exports_by_date, add_file_contents
from tiltbook.storage.csv_files import read_csv, write_csv, write_csv_in_place
from tiltbook.storage.editions import get_current_version_path, new_edition
from tiltbook.storage.scratch import cut_lineage
from tiltbook.terms import EXPORT_KEY

_OUTPUT = ["portfolio_id", "output_name"]
_REPORT = ["portfolio_id", "report"]
# Broadcast the keys of up to this many changed exports to avoid shuffling the unchanged data.
_MOST_TO_BROADCAST = 500_000


class CatalogChangedError(RuntimeError):
    """Portfolios or their benchmarks differ from the published version, so a full run is required."""


def refresh_dashboard(
    inputs: RunInputs, report_dir: str, history_dir: str
) -> DataFrame:
    """Republish the latest version with its stale outputs recomputed, and return the change log.

    A report has changed if its file was added or removed, or if its current path differs from the
    one that the version used. Only those files are parsed. A portfolio's outputs that depend on
    them are recomputed, along with their components and extra columns. All other rows of these
    tables, and their manifest statistics, are carried over unchanged.
    Check copies, comparisons and sheets are regenerated from the stored exports.

    The result matches a full run. If nothing changed, nothing is written and the log is empty.
    An interrupted refresh leaves the previous version current and can be completed by rerunning it.
    """
    spark = inputs.spark
    previous_dir = get_current_version_path(inputs.spark, report_dir)
    settings = RunSettings.of_edition(spark, previous_dir)
    _validate_roster_unchanged(inputs, previous_dir)
    files = filter_exports_by_date(inputs.export_files, settings.dates)
    current_files = cut_lineage(
        resolve_current_files(get_expected_exports(inputs, *settings.dates), files)
    )
    previous_files = read_csv(spark, f"{previous_dir}/sources", SOURCES_SCHEMA)
    changed_exports = cut_lineage(
        current_files.join(
            previous_files.selectExpr(*EXPORT_KEY, "file_path AS used_path"),
            list(EXPORT_KEY),
            "full",
        )
        .filter("NOT file_path <=> used_path")
        .select(*EXPORT_KEY, F.xxhash64("file_path").alias("path_hash"))
    )
    changed_reports = changed_exports.filter(
        f"as_of = {literal(settings.as_of)}"
    ).select(_REPORT)
    stale_outputs = cut_lineage(
        explode_source_reports(get_expected_outputs(inputs.roster))
        .join(changed_reports, _REPORT)
        .groupBy(_OUTPUT)
        .agg(F.expr("int(count(*)) AS changed_reports"))
    )
    previous_manifest = read_csv(spark, f"{previous_dir}/manifest", MANIFEST_SCHEMA)
    change_count = changed_exports.count()
    if not change_count:
        return _build_change_log(stale_outputs, previous_manifest, previous_manifest)

    prepare_keys = F.broadcast if change_count <= _MOST_TO_BROADCAST else unpartitioned
    export_keys = prepare_keys(changed_exports.select(*EXPORT_KEY))
    path_hashes = prepare_keys(changed_exports.select("path_hash"))
    candidate_files = files.join(
        path_hashes, F.xxhash64("file_path") == F.col("path_hash"), "left_semi"
    )
    new_exports = add_file_contents(
        current_files.join(export_keys, list(EXPORT_KEY), "left_semi"), candidate_files
    )
    new_blocks = parse_and_validate_exports(new_exports, COPIED_SUB_TABLES)
    previous_blocks = spark.read.schema(new_blocks.schema).parquet(
        f"{previous_dir}/{BLOCKS_FOLDER}"
    )
    blocks = previous_blocks.join(
        export_keys, list(EXPORT_KEY), "left_anti"
    ).unionByName(new_blocks)
    affected_reports = (
        explode_source_reports(stale_outputs).select(_REPORT).union(changed_reports)
    )
    scope = _RefreshScope(
        stale_outputs, cut_lineage(affected_reports.distinct()), prepare_keys
    )
    with new_edition(spark, report_dir) as version_dir:
        histories = Histories.at(spark, history_dir)
        new_manifest = _RefreshWriter(
            inputs, settings, histories, version_dir, previous_dir, scope
        ).write(blocks)
        change_log = write_csv(
            _build_change_log(stale_outputs, previous_manifest, new_manifest),
            f"{version_dir}/change_log",
            _OUTPUT,
        )
        mark_run_date(spark, version_dir, settings.as_of)
    return change_log


@dataclass(frozen=True)
class _RefreshScope:
    """The stale ``outputs``, and the ``reports`` that have changed or feed a stale output."""

    outputs: DataFrame
    reports: DataFrame
    as_keys: Callable[[DataFrame], DataFrame]

    def output_keys(self) -> DataFrame:
        return self.as_keys(self.outputs.select(_OUTPUT))

    def report_keys(self) -> DataFrame:
        return self.as_keys(self.reports)

    def portfolio_keys(self, name: str) -> DataFrame:
        return self.as_keys(
            self.outputs.filter(f"output_name = '{name}'").select("portfolio_id")
        )


@dataclass(frozen=True)
class _RefreshWriter(EditionWriter):
    """Recomputes only the ``redone`` scope and copies all other rows from the ``earlier`` version."""

    earlier: str
    redone: _RefreshScope

    def blocks_to_compute(self, detail_blocks: DataFrame) -> DataFrame:
        return _filter_by_keys(detail_blocks, self.redone.report_keys(), "left_semi")

    def rows_to_publish(self, name: str, computed_rows: DataFrame) -> DataFrame:
        return _filter_by_keys(
            computed_rows, self.redone.portfolio_keys(name), "left_semi"
        )

    def manifest_to_publish(self, computed_manifest: DataFrame) -> DataFrame:
        stale_keys = self.redone.output_keys()
        previous_manifest = read_csv(
            self.inputs.spark, f"{self.earlier}/manifest", MANIFEST_SCHEMA
        )
        return _filter_by_keys(computed_manifest, stale_keys, "left_semi").unionByName(
            _filter_by_keys(previous_manifest, stale_keys, "left_anti")
        )

    def complete(
        self,
        name: str,
        written_rows: DataFrame,
        order: Sequence[str],
        folders: Sequence[str] = (),
    ) -> DataFrame:
        keys = (
            self.redone.portfolio_keys(name)
            if name in OUTPUTS
            else self.redone.report_keys()
        )
        # Read pass-through columns as strings to avoid parsing and reformatting every value.
        fields = [
            field if field.name in order else StructField(field.name, StringType())
            for field in written_rows.schema
        ]
        previous_rows = read_csv(
            self.inputs.spark, f"{self.earlier}/{name}", StructType(fields)
        )
        unchanged_rows = _filter_by_keys(previous_rows, keys, "left_anti")
        write_csv_in_place(
            unchanged_rows, f"{self.folder}/{name}", order, folders, mode="append"
        )
        return read_csv(self.inputs.spark, f"{self.folder}/{name}", written_rows.schema)


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join ``rows`` on all columns of ``keys``, preserving column order."""
    return rows.join(keys, keys.columns, how).selectExpr(*rows.columns)


def _validate_roster_unchanged(inputs: RunInputs, previous_dir: str) -> None:
    roster = inputs.roster.drop("reports_json").fillna("")
    previous_roster = read_csv(
        inputs.spark, f"{previous_dir}/portfolios", roster.schema
    ).fillna("")
    if (
        not roster.union(previous_roster)
        .groupBy(roster.columns)
        .count()
        .filter("count = 1")
        .isEmpty()
    ):
        raise CatalogChangedError(
            f"The portfolios differ from those in {previous_dir}; run it in full."
        )


def _build_change_log(
    stale_outputs: DataFrame, previous_manifest: DataFrame, new_manifest: DataFrame
) -> DataFrame:
    return (
        stale_outputs.join(
            previous_manifest.toDF(*_OUTPUT, "rows_before", "total_before"), _OUTPUT
        )
        .join(new_manifest.toDF(*_OUTPUT, "rows_after", "total_after"), _OUTPUT)
        .select(
            *stale_outputs.columns,
            "rows_before",
            "rows_after",
            "total_before",
            "total_after",
        )
    )
