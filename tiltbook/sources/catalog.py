"""The report catalog: each portfolio's exports, their naming conventions and read options."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltbook.functions.csv_text import BYTE_ORDER_MARK
from tiltbook.functions.literals import literal

NAMING_OPTIONS = (
    "filename",
    "settings",
    "folder_name",
    "trailing_name",
    "prefix_name",
    "filename_prefix",
)
READ_OPTIONS = ("skiprows", "start_row", "end_row", "start_col", "end_col")

# Report and sub-table names are map keys, so adding one requires no schema change.
_SUB_TABLE_SCHEMA = f"struct<{', '.join(f'{name}: int' for name in READ_OPTIONS)}>"
_NAMING_FIELDS = ", ".join(f"{name}: string" for name in NAMING_OPTIONS)
_ENTRY_SCHEMA = (
    f"struct<{_NAMING_FIELDS}, sub_tables: map<string, {_SUB_TABLE_SCHEMA}>>"
)
REPORTS_SCHEMA = f"map<string, {_ENTRY_SCHEMA}>"

_CATALOG_FILE_SCHEMA = """map<string, struct<
    portfolio_code: string, portfolio_prefix: string, portfolio_name: string,
    profile: string, enabled: boolean, sector_history: boolean, tables: string>>"""


def explode_catalog_reports(
    portfolios_df: DataFrame, only: Sequence[str] = ()
) -> DataFrame:
    """Return one row per portfolio and report, with the export ``folder`` and file ``stem``.

    Each entry follows one of five naming conventions, selected by its first non-null option. If
    ``only`` is non-empty, only the listed reports are parsed.
    """
    entries_df = _parse_report_entries(portfolios_df, only).selectExpr(
        "* EXCEPT (entry)",
        "entry.*",
        """CASE WHEN entry.trailing_name IS NOT NULL THEN 'trailing_name'
                WHEN entry.prefix_name IS NOT NULL THEN 'prefix_name'
                WHEN entry.filename_prefix IS NOT NULL THEN 'filename_prefix'
                WHEN entry.settings IS NOT NULL THEN 'settings'
                ELSE 'folder_name' END AS naming""",
    )
    return entries_df.selectExpr(
        "*",
        """CASE naming
            WHEN 'trailing_name' THEN concat(portfolio_code, ' ', trailing_name, ' ', settings)
            WHEN 'prefix_name' THEN concat(prefix_name, ' ', portfolio_code, ' ', settings)
            WHEN 'folder_name' THEN folder_name
            ELSE concat(portfolio_code, ' ', settings) END AS folder""",
        """CASE naming
            WHEN 'filename_prefix' THEN concat(portfolio_code, '_', filename_prefix, '_', filename)
            WHEN 'folder_name' THEN filename
            ELSE concat(portfolio_code, '_', filename) END AS stem""",
    )


def flatten_catalog(portfolios_df: DataFrame) -> DataFrame:
    """Flatten the catalog to one row per portfolio, report and sub-table, with all options."""
    key_columns = ("portfolio_id", "report", "sub_table")
    return (
        explode_catalog_reports(portfolios_df)
        .selectExpr("*", "explode(sub_tables) AS (sub_table, options)")
        .selectExpr(
            *key_columns, "portfolio_code", "naming", *NAMING_OPTIONS, "options.*"
        )
    )


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``portfolios`` table from a manually maintained JSON file, or a folder of them.

    A file maps a portfolio key to its ``portfolio_code``, ``portfolio_prefix``, ``portfolio_name``
    and ``tables`` (its report entries), and optionally ``profile``, ``enabled`` and
    ``sector_history``. An integer key is used as the portfolio ID; any other key is hashed.
    """
    entries_df = _read_json_entries(spark, path, _CATALOG_FILE_SCHEMA)
    return entries_df.selectExpr(
        _portfolio_id_sql("key"),
        "value.portfolio_code",
        "coalesce(value.portfolio_prefix, key) AS portfolio_prefix",
        "value.portfolio_name",
        "coalesce(value.profile, 'standard') AS profile",
        "coalesce(value.enabled, true) AS enabled",
        "coalesce(value.sector_history, false) AS sector_history",
        "coalesce(value.tables, '{}') AS reports_json",
    )


def read_benchmark_file(spark: SparkSession, path: str) -> DataFrame:
    """Read ``benchmark_members`` from a JSON file that maps each benchmark to portfolio keys.

    Benchmarks listed earlier take priority.
    """
    entries_df = _read_json_entries(spark, path, "map<string, array<string>>")
    return entries_df.selectExpr("key", "pos", "explode(value) AS member").selectExpr(
        _portfolio_id_sql("member"), "key AS benchmark_name", "pos + 1 AS priority"
    )


def _parse_report_entries(portfolios_df: DataFrame, only: Sequence[str]) -> DataFrame:
    if not only:
        all_entries_sql = f"explode(from_json(reports_json, '{REPORTS_SCHEMA}'))"
        return portfolios_df.selectExpr(
            "* EXCEPT (reports_json)", f"{all_entries_sql} AS (report, entry)"
        )
    schema = ", ".join(f"`{report}` {_ENTRY_SCHEMA}" for report in only)
    parsed_df = portfolios_df.selectExpr(
        "*", f"from_json(reports_json, {literal(schema)}) AS parsed"
    )
    map_args_sql = ", ".join(f"{literal(report)}, parsed.`{report}`" for report in only)
    selected_entries_sql = (
        f"explode(map_filter(map({map_args_sql}), (_, entry) -> entry IS NOT NULL))"
    )
    return parsed_df.selectExpr(
        "* EXCEPT (reports_json, parsed)", f"{selected_entries_sql} AS (report, entry)"
    )


def _portfolio_id_sql(key_column: str) -> str:
    numeric_id_sql = f"try_cast({key_column} AS BIGINT)"
    return f"if(string({numeric_id_sql}) = {key_column}, {numeric_id_sql}, xxhash64({key_column})) AS portfolio_id"


def _read_json_entries(spark: SparkSession, path: str, schema: str) -> DataFrame:
    json_text_sql = f"replace(value, '{BYTE_ORDER_MARK}')"
    parsed_json = F.from_json(F.expr(json_text_sql), schema, {"mode": "FAILFAST"})
    return spark.read.text(path, wholetext=True).select(F.posexplode(parsed_json))
