"""Match delivered files to catalog entries.

Export paths have the form ``exports/<date>/<date>_<folder>/<date>_<stem>#<anything>.csv``. Paths
are parsed once, so matching is an equi-join on folder and stem that never reads file contents.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.cells import day
from tiltbook.skew import join_summary
from tiltbook.terms import EXPORT_KEY

EXPORTS_FOLDER = "exports"

_EXPORT_PATH_PATTERN = rf"^{EXPORTS_FOLDER}/([^/]{{10}})/\1_[^/]*+/\1_[^/]*\.csv\z"
_LOCATION_KEYS = ["folder", "stem"]

# SQL for an export's folder and file name, each with its date prefix removed.
_FOLDER_SQL = "substring(split_part(file_path, '/', 3), 12)"
_FILE_NAME_SQL = "substring(substring_index(file_path, '/', -1), 12)"

_SUFFIX_LENGTH = 8
_SUFFIX_BUCKETS = 2**16


def filter_exports_by_date(files_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Keep files in the export folders for ``dates``. The predicate is pushed down to the scan."""
    predicates = (
        f"startswith(file_path, '{EXPORTS_FOLDER}/{as_of}/')" for as_of in dates
    )
    return files_df.filter(" OR ".join(predicates))


def discover_exports(files_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``candidates`` count for each matched catalog entry and date.

    ``reports_df`` comes from ``explode_catalog_reports``; if it has an ``as_of`` column, each entry
    is matched on that date only. If several files match, the lexicographically last path is used.
    """
    current_files_df = (
        _parse_path_candidates(files_df)
        .groupBy("as_of", *_LOCATION_KEYS)
        .agg(F.expr("max(file_path) AS file_path"), F.expr("count(*) AS candidates"))
    )
    join_keys = (
        ["as_of", *_LOCATION_KEYS] if "as_of" in reports_df.columns else _LOCATION_KEYS
    )
    return current_files_df.join(_prevent_broadcast(reports_df), join_keys)


def add_file_contents(paths_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add ``modified_at`` and ``file_text`` by joining on ``file_path``."""
    # Build the hash table on the paths so that file contents are streamed, not sorted or broadcast.
    return paths_df.hint("shuffle_hash").join(files_df, "file_path")


def prefilter_files_by_suffix(files_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Drop files whose stem suffix matches no report, to avoid shuffling their contents.

    A stem ends with its report's file name, so this filter has few false positives and no false
    negatives. Hashing the suffixes into a fixed number of buckets bounds the broadcast size.
    """

    def bucket_sql(stem: str) -> str:
        return f"pmod(xxhash64(right({stem}, {_SUFFIX_LENGTH})), {_SUFFIX_BUCKETS})"

    # A name with multiple ``#`` has multiple possible stems, so it gets bucket -1 and always passes.
    buckets_df = reports_df.selectExpr(
        f"explode(array({bucket_sql('stem')}, -1)) AS wanted"
    ).distinct()
    file_bucket_sql = bucket_sql(f"substring_index({_FILE_NAME_SQL}, '#', 1)")
    join_condition = F.expr(
        f"if({_FILE_NAME_SQL} LIKE '%#%#%', -1, {file_bucket_sql}) = wanted"
    )
    return files_df.join(F.broadcast(buckets_df), join_condition, "left_semi")


def find_missing_exports(expected_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return exports with no matching file, along with the expected folder and file name prefix."""
    join_keys = ["as_of", *_LOCATION_KEYS]
    missing_df = expected_df.join(
        _prevent_broadcast(
            _parse_path_candidates(files_df).select(*join_keys).distinct()
        ),
        join_keys,
        "left_anti",
    )
    return missing_df.selectExpr(
        *EXPORT_KEY,
        f"concat('{EXPORTS_FOLDER}/', string(as_of), '/', string(as_of), '_', folder)"
        " AS expected_folder",
        "concat(string(as_of), '_', stem, '#') AS expected_start",
    )


def find_unmatched_files(files_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Return the paths under the exports folder that match no catalog entry."""
    matched_df = _parse_path_candidates(files_df).join(
        _prevent_broadcast(reports_df), _LOCATION_KEYS, "left_semi"
    )
    return _list_delivered_files(files_df).join(matched_df, "file_path", "left_anti")


def find_unused_files(files_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Return delivered files that are never read because they are superseded or unmatched."""
    matched_df = _parse_path_candidates(files_df).join(
        _prevent_broadcast(reports_df), _LOCATION_KEYS, "left_semi"
    )
    current_files_df = matched_df.groupBy("as_of", *_LOCATION_KEYS).agg(
        F.expr("max(struct(file_path, modified_at)) AS winner")
    )
    candidates_df = join_summary(
        matched_df, current_files_df, ["as_of", *_LOCATION_KEYS]
    )
    # Unmatched files have no candidate rows, so their ``winner`` is null after the union.
    file_status_df = (
        candidates_df.unionByName(
            _list_delivered_files(files_df), allowMissingColumns=True
        )
        .groupBy("file_path", "modified_at")
        .agg(
            F.expr("max(winner) AS winner"),
            F.expr("any(winner.file_path <=> file_path) AS won"),
        )
    )
    return file_status_df.filter("NOT won").selectExpr(
        "file_path",
        "if(winner IS NULL, 'unmatched', 'superseded') AS reason",
        "winner.file_path AS current_path",
        "modified_at > winner.modified_at AS newer_than_current",
    )


def _list_delivered_files(files_df: DataFrame) -> DataFrame:
    in_exports_sql = f"startswith(file_path, '{EXPORTS_FOLDER}/')"
    return files_df.filter(in_exports_sql).select("file_path", "modified_at")


def _parse_path_candidates(files_df: DataFrame) -> DataFrame:
    """Parse each path into (date, folder, stem) candidates, one per ``#`` in the file name."""
    stems_sql = """transform(
        regexp_extract_all(name, '#', 0), (_, i) -> substring_index(name, '#', i + 1))"""
    return (
        _list_delivered_files(files_df)
        .filter(f"file_path RLIKE r'{_EXPORT_PATH_PATTERN}'")
        .withColumn(
            "as_of", day(f"substring(file_path, {len(EXPORTS_FOLDER) + 2}, 10)")
        )
        .filter("as_of IS NOT NULL")
        .selectExpr("*", f"{_FOLDER_SQL} AS folder", f"{_FILE_NAME_SQL} AS name")
        .selectExpr("* EXCEPT (name)", f"explode({stems_sql}) AS stem")
    )


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join: Spark sizes exploded rows by their much smaller compressed source."""
    return df.hint("merge")
