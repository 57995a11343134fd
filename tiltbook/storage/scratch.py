"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is kept here outlives any executor, so a lost executor costs only its running tasks.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tiltbook.session import is_local
from tiltbook.storage.folders import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Small row groups let many tasks read one writer's output in parallel. Rows can be large, so the
# size check runs often. Raw lines do not benefit from dictionary encoding.
_STAGING_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 4,
    "parquet.page.size.row.check.max": 4,
    "parquet.enable.dictionary": False,
}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, setting it as the checkpoint directory if none is set.

    Only a local session may fall back to a temporary directory, which is deleted when Python exits.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="tiltbook-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with an eager, reliable checkpoint."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new Parquet directory, tuned for parallel reads, and read them back."""
    rows.write.options(**_STAGING_OPTIONS).parquet(
        path, "errorifexists", list(partition_by)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet, so that each downstream query scans only what it needs.

    The files go to a directory that this call creates, and only that directory is deleted on exit.
    """
    spark = rows.sparkSession
    staging_path = new_scratch_path(spark, "staged")
    staged_df = stage_as_parquet(rows, staging_path, partition_by)
    try:
        yield staged_df
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_path, True)
