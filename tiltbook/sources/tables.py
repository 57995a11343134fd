"""Schemas and batch and streaming readers for the Parquet input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tiltbook.storage.folders import is_directory
from tiltbook.terms import (
    COMPONENT_PREFIXES,
    HOLDINGS_PERCENT_COLUMNS,
    SECTOR_PERCENT_COLUMNS,
    STYLE_COLUMNS,
)


def _string_columns(names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_PORTFOLIO_DATE_COLUMNS = {"portfolio_id": "bigint", "as_of": "date"}
_ROW_METADATA_COLUMNS = {"row_no": "bigint", "exported_at": "timestamp"}
_REPORT_ROW_COLUMNS = {
    **_PORTFOLIO_DATE_COLUMNS,
    "report": "string",
    **_ROW_METADATA_COLUMNS,
}
_FILE_COLUMNS = {
    "file_path": "string",
    "modified_at": "timestamp",
    "file_text": "string",
}

# Tables that store a directory tree, one row per file.
FILE_TABLES = ("export_files", "extended_exports", "history_sheets")

# Column names and types of each table, in stored order.
TABLE_SCHEMAS = {
    "portfolios": {
        "portfolio_id": "bigint",
        **_string_columns(
            ["portfolio_code", "portfolio_prefix", "portfolio_name", "profile"]
        ),
        "enabled": "boolean",
        "sector_history": "boolean",
        "reports_json": "string",
    },
    "benchmark_members": {
        "portfolio_id": "bigint",
        "benchmark_name": "string",
        "priority": "int",
    },
    "country_codes": {
        **_string_columns(["alpha3", "country_name", "alpha2"]),
        "numeric_code": "int",
    },
    **dict.fromkeys(FILE_TABLES, _FILE_COLUMNS),
    "asset_rows": {
        **_REPORT_ROW_COLUMNS,
        **_string_columns(["asset_id", "asset_name", "sector"]),
        "periods_in_portfolio": "bigint",
        "periods_in_benchmark": "bigint",
        **_string_columns(HOLDINGS_PERCENT_COLUMNS),
    },
    "style_rows": {
        **_REPORT_ROW_COLUMNS,
        **_string_columns(["asset_id", "asset_name"]),
        **dict.fromkeys(STYLE_COLUMNS, "double"),
    },
    "daily_rows": {
        **_REPORT_ROW_COLUMNS,
        "row_label": "string",
        **_string_columns(f"{prefix}_pct" for prefix in COMPONENT_PREFIXES.values()),
        **_string_columns(f"{prefix}_cum" for prefix in COMPONENT_PREFIXES.values()),
        **_string_columns(["benchmark_pct", "managed_pct"]),
        "beta": "double",
    },
    "factor_rows": {
        **_REPORT_ROW_COLUMNS,
        **_string_columns(["factor", "parent_node"]),
        "active_exposure": "double",
        "contribution": "string",
    },
    "summary_rows": {
        **_REPORT_ROW_COLUMNS,
        **_string_columns(["row_label", "cell_text"]),
    },
    "sector_rows": {
        **_PORTFOLIO_DATE_COLUMNS,
        **_ROW_METADATA_COLUMNS,
        **_string_columns(["sector", *SECTOR_PERCENT_COLUMNS]),
    },
    "country_rows": {
        **_PORTFOLIO_DATE_COLUMNS,
        **_ROW_METADATA_COLUMNS,
        **_string_columns(["parent_node", "asset_id", "weight", "active_weight"]),
    },
    "exposure_history": {
        **_PORTFOLIO_DATE_COLUMNS,
        **_string_columns(["history_kind", "item_name"]),
        "exposure": "double",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(get_schema_ddl(table)).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that processes each Parquet file once."""
    reader = spark.readStream.schema(get_schema_ddl(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{table}.parquet"
    # The file source requires a directory or a glob, so a single file is passed as a brace glob.
    return reader.parquet(
        path if is_directory(spark, path) else f"{data_dir}/{{{table}}}.parquet"
    )
