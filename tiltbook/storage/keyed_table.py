"""Upserts into a table of plain Parquet files."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tiltbook.skew import join_summary
from tiltbook.storage.editions import (
    get_current_version_path,
    get_version_path,
    list_versions,
    new_edition,
)
from tiltbook.storage.folders import is_file, read_text_file, write_text_file

_FULL_SNAPSHOT_MARKER = "_WHOLE"
_MERGED_MARKER = "_MERGED"
_METADATA_FILE = "_TABLE"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which new rows replace all existing rows with the same key.

    An upsert writes only the incoming rows, as a new delta version, so its cost does not grow with
    the table and it cannot corrupt existing data. Reads take each key from the latest version that
    contains it. A key may have any number of rows, and must not be null.

    Every ``compact_after`` upserts, a minor compaction merges the deltas into one version, rewriting
    only the affected keys. The full table is rewritten only after as many minor compactions.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keys: Sequence[str]
    compact_after: int = 100

    @classmethod
    def shaped_like(cls, df: DataFrame, root: str, keys: Sequence[str]) -> "KeyedTable":
        """Return a table at ``root`` with the schema of ``df``."""
        return cls(df.sparkSession, root, df.schema, keys)

    @classmethod
    def found_at(cls, spark: SparkSession, root: str) -> "KeyedTable | None":
        """Load the table at ``root`` from its metadata, or return None if it is not a keyed table."""
        metadata_path = f"{get_current_version_path(spark, root)}/{_METADATA_FILE}"
        if not is_file(spark, metadata_path):
            return None
        metadata = json.loads(read_text_file(spark, metadata_path))
        return cls(
            spark, root, StructType.fromJson(metadata["schema"]), metadata["keys"]
        )

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has never been written."""
        compacted_versions, delta_versions = self._editions_in_force()
        if not compacted_versions:
            return self.spark.createDataFrame([], self.schema).limit(0)
        base_version, *later_versions = compacted_versions + delta_versions
        df = self._scan([base_version])
        if later_versions:
            changes_df, changed_keys_df = self._changes(later_versions)
            df = join_summary(df, changed_keys_df, self.keys, "left_anti").unionByName(
                changes_df
            )
        return self._visible(df)

    def start_from(self, df: DataFrame) -> bool:
        """Initialize the table with ``df`` if it has never been written, and return whether it did."""
        is_new = not list_versions(self.spark, self.root)
        if is_new:
            self.upsert(df)
        return is_new

    def upsert(self, df: DataFrame, covering: DataFrame | None = None) -> DataFrame:
        """Replace the existing rows for each key in ``df``, and return the new rows as stored.

        Keys in ``covering`` get a tombstone, which deletes their rows even if ``df`` has none for them.
        """
        delta_df = df.to(self.schema.toNullable()).selectExpr("*", "false AS _emptied")
        if covering is not None:
            tombstones_df = covering.selectExpr(*self.keys, "true AS _emptied")
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        with new_edition(self.spark, self.root) as version_path:
            self._write(delta_df, version_path)
        compacted_versions, delta_versions = self._editions_in_force()
        if len(delta_versions) >= self.compact_after:
            if len(compacted_versions) >= self.compact_after:
                self.compact()
            else:
                self._write_merged(self._changes(delta_versions)[0], _MERGED_MARKER)
        return self._visible(self._scan((compacted_versions + delta_versions)[-1:]))

    def compact(self) -> None:
        """Write the current rows as a full snapshot that supersedes all earlier versions."""
        self._write_merged(
            self.read().selectExpr("*", "false AS _emptied"), _FULL_SNAPSHOT_MARKER
        )

    def _write_merged(self, df: DataFrame, marker: str) -> None:
        """Write a compacted version, sorted by date keys first so that date filters skip most files."""
        sort_keys = sorted(
            self.keys, key=lambda key: self.schema[key].dataType != DateType()
        )
        output_df = df.select(*self.schema.names, "_emptied")
        with new_edition(self.spark, self.root) as version_path:
            self._write(
                output_df.repartitionByRange(*sort_keys).sortWithinPartitions(
                    *sort_keys
                ),
                version_path,
            )
            write_text_file(self.spark, f"{version_path}/{marker}")

    def _write(self, df: DataFrame, version_path: str) -> None:
        df.write.parquet(version_path)
        metadata = {"schema": self.schema.jsonValue(), "keys": list(self.keys)}
        write_text_file(
            self.spark, f"{version_path}/{_METADATA_FILE}", json.dumps(metadata)
        )

    def _editions_in_force(self) -> tuple[list[int], list[int]]:
        """Return the active versions: the base plus later minor compactions, and the deltas after them."""
        published_versions = list_versions(self.spark, self.root)
        if not published_versions:
            return [], []
        snapshot_versions, merged_versions = (
            sorted(
                set(list_versions(self.spark, self.root, marker)).intersection(
                    published_versions
                )
            )
            for marker in (_FULL_SNAPSHOT_MARKER, _MERGED_MARKER)
        )
        base_version = max(snapshot_versions, default=published_versions[0])
        compacted_versions = [
            base_version,
            *(version for version in merged_versions if version > base_version),
        ]
        return compacted_versions, [
            version
            for version in published_versions
            if version > compacted_versions[-1]
        ]

    def _changes(self, versions: Sequence[int]) -> tuple[DataFrame, DataFrame]:
        """Return the latest rows for each key in ``versions``, and those keys with their latest version."""
        changes_df = self._scan(versions)
        latest_versions_df = changes_df.groupBy(*self.keys).agg(
            F.expr("max(edition) AS edition")
        )
        if len(versions) > 1:
            changes_df = changes_df.join(
                latest_versions_df, [*self.keys, "edition"], "left_semi"
            )
        return changes_df, latest_versions_df

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_emptied", "boolean")
            .add("edition", "integer")
        )
        paths = [get_version_path(self.root, version) for version in versions]
        return (
            self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT _emptied").selectExpr(*self.schema.names)
