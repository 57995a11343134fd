"""Ingest export files as they arrive, keeping only the rows of each export's latest file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiltbook.functions.csv_text import nullify_cell_sql
from tiltbook.plans.parallel import run_concurrently
from tiltbook.sources.catalog import explode_catalog_reports
from tiltbook.sources.discovery import (
    discover_exports,
    find_unmatched_files,
    add_file_contents,
)
from tiltbook.sources.sheets import (
    explode_block_rows,
    open_sub_tables,
    repartition_blocks,
)
from tiltbook.storage.keyed_table import KeyedTable
from tiltbook.storage.scratch import cut_lineage
from tiltbook.streaming.live import (
    LiveTable,
    start_foreach_batch,
    filter_to_batch_date_range,
)
from tiltbook.terms import EXPORT_KEY

ROWS_SCHEMA = """portfolio_id bigint, as_of date, report string, file_path string,
    row_no bigint, header array<string>, cells array<string>"""


def get_ingested_rows_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of detail rows. Every file, even an empty one, also has a ``header`` row."""
    return KeyedTable(
        spark, f"{folder}/table", StructType.fromDDL(ROWS_SCHEMA), EXPORT_KEY
    )


def get_unmatched_files_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of delivered files that match no catalog entry."""
    schema = StructType.fromDDL("file_path string, modified_at timestamp")
    return KeyedTable(spark, f"{folder}/unmatched", schema, ["file_path"])


def start_export_ingest(
    files: DataFrame, portfolios: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Start ingestion. The result lists each export's latest file with its row and non-null cell counts.

    A file is parsed only if its path sorts after that of the file already stored. The catalog is
    fixed at startup, so restart the job after changing it.
    """
    spark = portfolios.sparkSession
    reports = explode_catalog_reports(portfolios)
    rows_table = get_ingested_rows_table(spark, folder)
    unmatched_table = get_unmatched_files_table(spark, folder)

    def ingest_batch(batch_df: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: rows_table.upsert(
                _parse_newer_exports(batch_df, reports, rows_table.read())
            ),
            lambda: unmatched_table.upsert(find_unmatched_files(batch_df, reports)),
        )

    return LiveTable(
        start_foreach_batch(files, folder, every, ingest_batch),
        lambda: _count_rows_and_cells(rows_table.read()),
    )


def _parse_newer_exports(
    batch_df: DataFrame, reports: DataFrame, stored_df: DataFrame
) -> DataFrame:
    exports_df = discover_exports(batch_df, reports)
    incoming_df = cut_lineage(exports_df.select(*EXPORT_KEY, "file_path", "sub_tables"))
    headers_df = filter_to_batch_date_range(incoming_df, stored_df).filter(
        "row_no IS NULL"
    )
    stored_paths_df = headers_df.selectExpr(*EXPORT_KEY, "file_path AS stored_path")
    is_newer = "stored_path IS NULL OR file_path > stored_path"
    newer_df = incoming_df.join(stored_paths_df, list(EXPORT_KEY), "left").filter(
        is_newer
    )
    blocks = repartition_blocks(add_file_contents(newer_df, batch_df), open_sub_tables)
    # Prepend a null sentinel line to each file to emit its header row without parsing it again.
    with_sentinel_df = blocks.selectExpr(
        "* EXCEPT (lines, start_row)",
        "if(block_no = 0, array_prepend(lines, NULL), lines) AS lines",
        "start_row - int(block_no = 0) AS start_row",
    )
    return explode_block_rows(
        with_sentinel_df, [*EXPORT_KEY, "file_path", "header"]
    ).selectExpr(
        *(*EXPORT_KEY, "file_path"),
        "if(cells IS NULL, NULL, row_no) AS row_no",
        "if(cells IS NULL, header, NULL) AS header",
        f"transform(cells, cell -> {nullify_cell_sql('cell')}) AS cells",
    )


def _count_rows_and_cells(df: DataFrame) -> DataFrame:
    return df.groupBy(*EXPORT_KEY, "file_path").agg(
        F.expr("count(row_no) AS row_count"),
        F.expr("coalesce(sum(array_size(array_compact(cells))), 0) AS filled_cells"),
    )
