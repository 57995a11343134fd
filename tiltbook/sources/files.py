"""Readers for raw file inputs: the export directory tree and the country lookup."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltbook.sources.tables import get_schema_ddl
from tiltbook.storage.folders import is_directory, qualify_path

COUNTRY_FILE_SCHEMA = (
    "country_name string, alpha2 string, alpha3 string, numeric_code int"
)


def read_file_tree(
    spark: SparkSession, root: str, folders: Sequence[str], encoding: str = "UTF-8"
) -> DataFrame:
    """Read the files in the given sub-folders of ``root`` into the ``export_files`` schema.

    Only these sub-folders are listed, and missing ones are skipped. Spark does not list zero-byte
    files, so an empty export is treated as missing.
    """
    root = qualify_path(spark, root).rstrip("/")
    paths = [
        path
        for folder in dict.fromkeys(folders)
        if is_directory(spark, path := f"{root}/{folder}")
    ]
    if not paths:
        return spark.createDataFrame([], get_schema_ddl("export_files"))
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    if encoding.upper() == "UTF-8":
        decoded_text = F.expr("make_valid_utf8(string(content))")
    else:
        decoded_text = F.decode("content", encoding)
    return files_df.select(
        F.expr(f"substring(path, {len(root) + 2}) AS file_path"),
        F.expr("modificationTime AS modified_at"),
        decoded_text.alias("file_text"),
    )


def read_country_file(spark: SparkSession, path: str) -> DataFrame:
    """Read ``country_codes`` from a CSV file of name, alpha-2, alpha-3 and numeric code.

    The file must have a header row. Country names are trimmed. Only empty cells are read as null,
    since ``NA`` is a valid country code.
    """
    countries_df = spark.read.csv(
        path, COUNTRY_FILE_SCHEMA, header=True, escape='"', multiLine=True
    )
    return countries_df.selectExpr(
        "alpha3", "trim(country_name) AS country_name", "alpha2", "numeric_code"
    )
