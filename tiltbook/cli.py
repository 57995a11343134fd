"""Portfolio risk and attribution reporting on Apache Spark."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiltbook.functions.months import month_end_dates
from tiltbook.operators.history import (
    get_manual_sector_history,
    build_style_history_rows,
)
from tiltbook.plans.check_copies import run_check_copies
from tiltbook.plans.country_run import run_comparison_sheets, run_country_comparison
from tiltbook.plans.dashboard_run import RunSettings, run_dashboard
from tiltbook.plans.histories import (
    Histories,
    backfill_sectors,
    backfill_styles,
    publish_charts,
    repair_sector_date,
)
from tiltbook.plans.history_import import import_manual_sheets
from tiltbook.plans.holdings_load import load_holdings
from tiltbook.plans.loading import RunInputs
from tiltbook.plans.refresh import refresh_dashboard
from tiltbook.plans.scorecard_run import run_scorecards
from tiltbook.plans.sector_archive import save_sector_tables
from tiltbook.plans.wide_sheets import SheetSizes
from tiltbook.queries.directory import discover_queries
from tiltbook.session import build_session
from tiltbook.sources.archives import ARCHIVE_FOLDER, SAVED_FOLDER
from tiltbook.sources.catalog import read_benchmark_file, read_catalog_files
from tiltbook.sources.discovery import EXPORTS_FOLDER
from tiltbook.sources.files import read_country_file, read_file_tree
from tiltbook.sources.kept_sheets import (
    MANUAL_SHEETS_FOLDER,
    parse_manual_sheet_blocks,
    find_manual_sheet_files,
    build_manual_history_rows,
)
from tiltbook.sources.tables import FILE_TABLES, stream_table
from tiltbook.storage.editions import get_current_version_path, publish_table
from tiltbook.storage.keyed_table import KeyedTable
from tiltbook.streaming import ingest, monitors, reports

Command = Callable[[SparkSession, Namespace], None]

# Source table for each streaming job.
_STREAMED_TABLES = {
    "exports": "export_files",
    "sector-history": "sector_rows",
    "latest-style": "style_rows",
    "stock-selection": "asset_rows",
    "factor-attribution": "factor_rows",
    "readiness": "factor_rows",
    "feed-days": "style_rows",
}

_DATE_ARG = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
_DATE_OPTIONS = {
    "--as-of": {**_DATE_ARG, "help": "the report date"},
    "--prior-as-of": {**_DATE_ARG, "help": "the date to compare with"},
    "--first": {**_DATE_ARG, "help": "a day in the first month"},
    "--last": {**_DATE_ARG, "help": "a day in the last month"},
    "--test-from": {
        **_DATE_ARG,
        "help": "the first date that a model is not trained on",
    },
    "--late-from": {
        **_DATE_ARG,
        "help": "the first day on which an export arrives late",
    },
}
_SHEET_SIZE_ARG = {
    "type": int,
    "metavar": "N",
    "help": "portfolios side by side (default %(default)s)",
}
_OPTIONS = {
    **_DATE_OPTIONS,
    "--members-per-sheet": {**_SHEET_SIZE_ARG, "default": SheetSizes.members},
    "--betas-per-sheet": {**_SHEET_SIZE_ARG, "default": SheetSizes.betas},
    "--runs": {
        "nargs": "+",
        "default": (),
        "help": "output folders of dashboard or save-sectors",
    },
    "--kept": {
        "default": MANUAL_SHEETS_FOLDER,
        "help": "the sheets' folder in the file tree",
    },
    "--table": {"required": True, "help": "the folder of a stored table"},
    "--out": {"required": True, "help": "the folder to write under"},
    "--histories": {"required": True, "help": "the folder of the stored histories"},
    "--into-histories": {
        "help": "also upsert the rows into the histories in this folder"
    },
    "--archive": {
        "default": ARCHIVE_FOLDER,
        "help": "the archive's folder in the file tree",
    },
    "--folder-per-portfolio": {
        "action": "store_true",
        "help": "split each table by portfolio",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop if any export is missing or does not fit",
    },
    "--wide": {
        "action": "store_true",
        "help": "write sheets with portfolios side by side",
    },
    "--every": {
        "help": "keep running and look for input this often, such as '5 minutes'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most input files to take into one batch",
    },
    "job": {"choices": list(_STREAMED_TABLES)},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "see the list command",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in sorted(discover_queries().items()):
            print(f"{name:30}{query.__doc__}")
    else:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("tiltbook").setLevel(logging.INFO)
        options.command(build_session(), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tiltbook", description=__doc__)
    parser.add_argument(
        "--tables", help="a folder of Parquet tables, for inputs not given below"
    )
    parser.add_argument(
        "--catalog", help="the portfolio catalog, as a JSON file or a folder"
    )
    parser.add_argument(
        "--benchmarks", help="the members of each benchmark, as a JSON file"
    )
    parser.add_argument("--countries", help="the country lookup, as a CSV file")
    parser.add_argument(
        "--files", help="the folder that holds exports/, saved/, archive/, kept/"
    )
    parser.add_argument(
        "--file-table",
        action="append",
        choices=FILE_TABLES,
        help="a Parquet table to use in place of --files; may be repeated (default: export_files)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *flags: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    date_flags = ("--as-of", "--prior-as-of")
    month_flags = ("--first", "--last")
    layout_flags = (
        "--folder-per-portfolio",
        "--wide",
        "--members-per-sheet",
        "--betas-per-sheet",
    )
    add_command(
        "dashboard",
        _dashboard,
        *date_flags,
        "--out",
        "--histories",
        "--strict",
        *layout_flags,
    )
    add_command("refresh", _refresh, "--out", "--histories")
    add_command(
        "scorecards", _scorecards, "--as-of", "--out", "--wide", "--betas-per-sheet"
    )
    add_command(
        "countries", _countries, *date_flags, "--out", "--wide", "--members-per-sheet"
    )
    add_command("check-copies", _check_copies, "--as-of", "--out")
    add_command("load-holdings", _load_holdings, "--as-of", "--out")
    add_command("start-histories", _start_histories, "--histories")
    add_command("import-histories", _import_histories, "--kept", "--histories", "--out")
    add_command("repair-sectors", _repair_sectors, "--as-of", "--histories")
    add_command("history-charts", _history_charts, "--histories", "--out")
    add_command("save-sectors", _save_sectors, *month_flags, "--out")
    add_command(
        "backfill-sectors",
        _backfill_sectors,
        *month_flags,
        "--runs",
        "--out",
        "--into-histories",
    )
    add_command(
        "backfill-styles", _backfill_styles, "--archive", "--out", "--into-histories"
    )
    add_command("stream", _stream, "job", "--out", "--every", "--files-per-batch")
    query_parser = add_command("query", _query, "name", "--out")
    for flag, option in _DATE_OPTIONS.items():
        query_parser.add_argument(flag, **option | {"required": False})
    add_command("export", _export, "--table", "--out")
    add_command("current", _current, "--out")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Run the full report: per-portfolio tables, histories and comparisons."""
    sizes = SheetSizes(options.members_per_sheet, options.betas_per_sheet)
    wide_sheet_sizes = sizes if options.wide else None
    settings = RunSettings(
        options.as_of,
        options.prior_as_of,
        options.folder_per_portfolio,
        wide_sheet_sizes,
    )
    inputs = _build_run_inputs(spark, options, _get_export_folders(*settings.dates))
    run_dashboard(
        inputs, settings, options.out, options.histories, strict=options.strict
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Recompute the parts of the latest dashboard affected by late or corrected exports."""
    settings = RunSettings.of_edition(
        spark, get_current_version_path(spark, options.out)
    )
    inputs = _build_run_inputs(spark, options, _get_export_folders(*settings.dates))
    refresh_dashboard(inputs, options.out, options.histories)


def _scorecards(spark: SparkSession, options: Namespace) -> None:
    """Compile the headline figures and mean betas of all portfolios."""
    inputs = _build_run_inputs(spark, options, _get_export_folders(options.as_of))
    betas_per_sheet = options.betas_per_sheet if options.wide else None
    run_scorecards(inputs, options.as_of, options.out, betas_per_sheet=betas_per_sheet)


def _countries(spark: SparkSession, options: Namespace) -> None:
    """Compare country active weights between two dates, for each benchmark."""
    dates = (options.as_of, options.prior_as_of)
    inputs = _build_run_inputs(spark, options, _get_export_folders(*dates))
    if options.wide:
        run_comparison_sheets(inputs, *dates, options.out, options.members_per_sheet)
    else:
        run_country_comparison(inputs, *dates, options.out)


def _check_copies(spark: SparkSession, options: Namespace) -> None:
    """Write audit copies of a date's exports."""
    inputs = _build_run_inputs(spark, options, _get_export_folders(options.as_of))
    run_check_copies(inputs, options.as_of, options.out)


def _load_holdings(spark: SparkSession, options: Namespace) -> None:
    """Load a date's holdings exports into the typed table."""
    inputs = _build_run_inputs(spark, options, _get_export_folders(options.as_of))
    load_holdings(inputs, options.out, [options.as_of])


def _start_histories(spark: SparkSession, options: Namespace) -> None:
    """Initialise the stored histories from the manually maintained ones."""
    if options.files:
        inputs = _build_run_inputs(spark, options, [MANUAL_SHEETS_FOLDER])
        manual_history_df = build_manual_history_rows(
            parse_manual_sheet_blocks(
                find_manual_sheet_files(inputs.portfolios, inputs.export_files)
            )
        )
    else:
        manual_history_df = _read_input_table(spark, options, "exposure_history")
    if not Histories.at(spark, options.histories).start_from(manual_history_df):
        raise SystemExit(
            f"tiltbook: {options.histories} holds histories already; nothing changed"
        )


def _import_histories(spark: SparkSession, options: Namespace) -> None:
    """Upsert manual history sheets into the stored histories, and report what was skipped."""
    inputs = _build_run_inputs(spark, options, [options.kept])
    import_manual_sheets(
        inputs, Histories.at(spark, options.histories), options.out, options.kept
    )


def _repair_sectors(spark: SparkSession, options: Namespace) -> None:
    """Repair one date of the stored sector histories from the holdings exports."""
    inputs = _build_run_inputs(spark, options, _get_export_folders(options.as_of))
    repair_sector_date(inputs, Histories.at(spark, options.histories), options.as_of)


def _history_charts(spark: SparkSession, options: Namespace) -> None:
    """Publish the stored histories with one column per style or sector."""
    publish_charts(Histories.at(spark, options.histories), options.out)


def _save_sectors(spark: SparkSession, options: Namespace) -> None:
    """Save the sector tables of a range of month ends from their exports."""
    dates = month_end_dates(options.first, options.last)
    inputs = _build_run_inputs(spark, options, _get_export_folders(*dates))
    save_sector_tables(inputs, options.first, options.last, options.out)


def _backfill_sectors(spark: SparkSession, options: Namespace) -> None:
    """Rebuild sector histories from saved month-end tables."""
    inputs = _build_run_inputs(spark, options, [SAVED_FOLDER])
    backfill_df = backfill_sectors(
        inputs, options.first, options.last, options.out, options.runs
    )
    if options.into_histories:
        Histories.at(spark, options.into_histories).sectors.upsert(backfill_df)


def _backfill_styles(spark: SparkSession, options: Namespace) -> None:
    """Rebuild style histories from an archive of old exports."""
    backfill_df = backfill_styles(
        _build_run_inputs(spark, options, [options.archive]),
        options.out,
        options.archive,
    )
    if options.into_histories:
        Histories.at(spark, options.into_histories).styles.upsert(
            build_style_history_rows(backfill_df)
        )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    read_input = partial(_read_input_table, spark, options)
    source_table = _STREAMED_TABLES[options.job]
    stream_df = stream_table(
        spark,
        _require_tables_dir(options, source_table),
        source_table,
        options.files_per_batch,
    )
    sink_args = (options.out, options.every)
    match options.job:
        case "exports":
            job = ingest.start_export_ingest(
                stream_df, read_input("portfolios"), *sink_args
            )
        case "sector-history":
            initial_history_df = get_manual_sector_history(
                read_input("exposure_history")
            )
            job = reports.start_sector_history_stream(
                stream_df, read_input("portfolios"), initial_history_df, *sink_args
            )
        case "latest-style":
            job = reports.live_latest_style(stream_df, *sink_args)
        case "stock-selection":
            job = reports.live_stock_selection(stream_df, *sink_args)
        case "factor-attribution":
            job = reports.live_factor_attribution(stream_df, *sink_args)
        case "readiness":
            job = monitors.live_readiness(stream_df, *sink_args)
        case _:
            job = monitors.live_feed_days(stream_df, *sink_args)
    job.query.awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on the Parquet tables, and publish its result as Parquet."""
    query = discover_queries()[options.name]
    parameters = inspect.signature(query).parameters
    date_kwargs = {}
    for flag in _DATE_OPTIONS:
        name = flag.removeprefix("--").replace("-", "_")
        value = getattr(options, name)
        if bool(value) != (name in parameters):
            raise SystemExit(
                f"tiltbook: {options.name} {'takes no' if value else 'needs'} {flag}"
            )
        if value:
            date_kwargs[name] = value
    publish_table(
        query(spark, _require_tables_dir(options, "the query's input"), **date_kwargs),
        options.out,
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Publish a snapshot of a stored table, such as a streaming sink, as plain Parquet."""
    table = KeyedTable.found_at(spark, options.table)
    if table is None:
        raise SystemExit(
            f"tiltbook: {options.table} is no stored table; use the current command"
        )
    publish_table(table.read(), options.out)


def _current(spark: SparkSession, options: Namespace) -> None:
    """Print the path of the latest committed version."""
    if KeyedTable.found_at(spark, options.out):
        raise SystemExit(
            f"tiltbook: no one edition holds all of {options.out}; use export"
        )
    print(get_current_version_path(spark, options.out))


def _get_export_folders(*dates: date) -> list[str]:
    return [f"{EXPORTS_FOLDER}/{as_of}" for as_of in dates]


def _build_run_inputs(
    spark: SparkSession, options: Namespace, folders: Sequence[str]
) -> RunInputs:
    return RunInputs(spark, partial(_read_input_table, spark, options, folders=folders))


def _read_input_table(
    spark: SparkSession, options: Namespace, name: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Read an input from the path given in its CLI option, falling back to the Parquet tables."""
    if name == "portfolios" and options.catalog:
        return read_catalog_files(spark, options.catalog)
    if name == "benchmark_members" and options.benchmarks:
        return read_benchmark_file(spark, options.benchmarks)
    if name == "country_codes" and options.countries:
        return read_country_file(spark, options.countries)
    if name == "export_files" and options.files:
        return read_file_tree(spark, options.files, folders)
    file_tables = options.file_table or ["export_files"]
    return RunInputs.from_tables(
        spark, _require_tables_dir(options, name), file_tables
    ).read(name)


def _require_tables_dir(options: Namespace, input_name: str) -> str:
    if not options.tables:
        raise SystemExit(f"tiltbook: no source was given for {input_name}; see --help")
    return options.tables
