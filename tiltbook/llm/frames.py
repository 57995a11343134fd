"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiltbook.llm.batches import TARGET_BATCH_BYTES
from tiltbook.operators.ranking import top_n_per_group
from tiltbook.session import with_settings
from tiltbook.storage.scratch import cut_lineage

DIGEST_BYTES = 16


def clean_text(text: Column | str = "text") -> Column:
    """Replace null ``text`` with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).alias("text")


def cast_id_to_long(col_name: str = "doc_id") -> Column:
    """Cast an id column of any integer type to long."""
    return F.col(col_name).cast("long").alias(col_name)


def digest(value: Column) -> Column:
    """Return a truncated SHA-256 hash, wide enough that no collisions are expected in any corpus."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, DIGEST_BYTES)


def document_key(*extra_cols: str) -> Column:
    """Build a non-null ``key`` column by hashing the id, the text and any ``extra_cols``."""
    return digest(
        F.concat(F.to_json(F.struct(cast_id_to_long(), *extra_cols)), clean_text())
    ).alias("key")


def with_packed_row(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and pack all input columns into a ``row`` struct to avoid name collisions."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def lookup_documents(docs: DataFrame, key: Column, lookup_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each row of ``lookup_keys``, joined on ``key``.

    Rows with the same key are treated as duplicates, and one is chosen deterministically.
    """
    tiebreaker = F.col("row").dropFields("text").cast("string")
    deduplicated = top_n_per_group(
        with_packed_row(docs, key).withColumn("rest", tiebreaker), ["key"], "rest"
    )
    return deduplicated.join(lookup_keys.select("key"), "key").select("row.*")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to a few megabytes for jobs run in this context.

    Spark's default limit is 64 MB, and each task holds several copies of a batch off-heap.
    """
    return with_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(TARGET_BATCH_BYTES)}
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialise ``df`` and hint a broadcast join up to ``max_rows``, or else a sort-merge join."""
    materialised = cut_lineage(df)
    return (
        F.broadcast(materialised)
        if materialised.count() <= max_rows
        else materialised.hint("merge")
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    **amounts: Column
) -> DataFrame:
    """Add a column per keyword argument with its sum over the preceding rows of the group.

    No task has to process a whole group: rows are range-partitioned, summed within each partition,
    and offset by the totals of the preceding partitions. ``group_by`` columns must not be null, and
    ``order_by`` should have no ties.
    """
    repartitioned = df.repartitionByRange(*group_by, *order_by)
    # Range boundaries are sampled, so materialise the partitioning before it is read twice.
    materialised = cut_lineage(
        repartitioned.withColumn("range_no", F.spark_partition_id())
    )
    keys = [*group_by, "range_no"]

    def sum_preceding(amount: Column | str, window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(amount).over(preceding_rows), F.lit(0))

    partition_totals = materialised.groupBy(keys).agg(
        *(F.sum(amounts[name]).alias(name) for name in amounts)
    )
    across_partitions = Window.partitionBy(*group_by).orderBy("range_no")
    offsets = partition_totals.select(
        *keys, *(sum_preceding(name, across_partitions).alias(name) for name in amounts)
    )
    within_partition = Window.partitionBy(keys).orderBy(*order_by)
    running_totals = {
        name: F.col(name) + sum_preceding(amounts[name], within_partition)
        for name in amounts
    }
    return materialised.join(offsets, keys).withColumns(running_totals).drop("range_no")
