"""Versioned output that is replaced atomically and never deleted.

Each version is written to a new numbered directory, ``edition=000001`` and so on, and committed by
writing a marker file last. Readers use the latest version that has its marker. A rerun therefore
replaces the previous output atomically, and a job that fails midway leaves it as the current one.
Concurrent writers to the same directory are not supported.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tiltbook.storage.folders import glob_paths, write_text_file

PUBLISHED_MARKER = "_PUBLISHED"

logger = logging.getLogger(__name__)


def get_version_path(root: str, version: int) -> str:
    """Return the directory of the given version under ``root``."""
    return f"{root}/edition={version:06d}"


def list_versions(
    spark: SparkSession, root: str, marker: str = PUBLISHED_MARKER
) -> list[int]:
    """Return the numbers of the versions that contain the ``marker`` file, oldest first."""
    paths = glob_paths(spark, f"{root}/edition=*/{marker}")
    return sorted(int(re.findall(r"/edition=(\d+)", path)[-1]) for path in paths)


def get_current_version_path(spark: SparkSession, root: str) -> str:
    """Return the directory of the latest published version under ``root``."""
    versions = list_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"Nothing has been published under {root}")
    return get_version_path(root, versions[-1])


@contextmanager
def new_edition(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the directory for the next version, and publish it if the ``with`` block succeeds."""
    all_versions = list_versions(spark, root, marker="")
    version_path = get_version_path(root, max(all_versions, default=0) + 1)
    yield version_path
    write_text_file(spark, f"{version_path}/{PUBLISHED_MARKER}")
    logger.info("Published %s", version_path)


def publish_table(df: DataFrame, root: str) -> DataFrame:
    """Publish ``df`` as a new version of the Parquet table at ``root``, and read it back."""
    spark = df.sparkSession
    with new_edition(spark, root) as version_path:
        df.write.parquet(version_path)
    return spark.read.schema(df.schema).parquet(version_path)
