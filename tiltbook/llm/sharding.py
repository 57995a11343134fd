"""Partition ordered rows into contiguous shards, minimising the size of the largest shard.

A distributed running sum gives each atomic group a start offset. Binary search then finds the
smallest capacity at which greedy packing fits in the requested number of shards, and that packing
defines the shard boundaries. Rows are processed only with DataFrame operations.
"""

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltbook.llm.frames import with_running_totals
from tiltbook.operators.ranking import add_group_positions
from tiltbook.skew import join_summary
from tiltbook.storage.scratch import cut_lineage

# Limits on the group boundaries fetched per shard in one read, and on the number of reads cached.
_GROUPS_PER_CUT = 128
_MAX_CACHED_READS = 8


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and consecutive.

    Rows in the same ``group`` stay together. Groups are sorted by their minimum ``order``, with ties
    broken by group value. The largest shard is minimal among all contiguous partitionings. An
    oversized group gets its own shard and the other groups are balanced across the remaining shards.
    A shard is empty only if there are fewer groups than shards.

    Null is treated as a regular group value, and a null order sorts last. Sizes that are null or
    below 1 count as 1. Duplicate rows each get their own slot. Existing ``shard`` and ``slot``
    columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    packed_rows = cut_lineage(
        df.select(
            F.struct("*").alias("row"),
            F.greatest(size.cast("long"), F.lit(1)).alias("size"),
            F.struct(group.alias("value")).alias("atom"),
            order.alias("rank"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    groups = packed_rows.groupBy("atom").agg(
        F.sum("size").alias("size"), F.min("rank").alias("rank")
    )
    groups = cut_lineage(
        with_running_totals(
            groups,
            [F.asc_nulls_last("rank"), "atom"],
            start=F.col("size"),
            group_no=F.lit(1),
        )
    )
    offset_index = _GroupOffsetIndex(groups.select("start", "size"), num_shards)
    # If greedy packing would leave trailing shards empty, shift the last groups into them.
    min_shard = F.col("group_no") - max(offset_index.count - num_shards, 0)
    shard = F.greatest(
        _bisect_boundaries(offset_index.best_cuts(), F.col("start")), min_shard
    ).cast("int")
    assignments = groups.select("atom", "group_no", shard.alias("shard"))

    sharded = join_summary(packed_rows, assignments, ["atom"]).drop("atom", "size")
    ranked = add_group_positions(
        sharded, ["shard"], ["group_no", F.asc_nulls_last("rank"), "row_no"]
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position"))
    )
    return ranked.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot.

    Multiple tasks may write to each ``shard=N`` directory; sorting its files by name gives slot
    order. ``output_dir`` must not already exist.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


class _GroupOffsetIndex:
    """Lazy index of groups by offset that fetches only those near candidate shard boundaries."""

    def __init__(self, groups: DataFrame, num_shards: int):
        self._groups, self._shards = groups, num_shards
        self.count, self._total, self._largest = groups.selectExpr(
            "count(*)", "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
        ).first()
        self._sizes: dict[int, int] = {}
        self._starts: list[int] = []

    def best_cuts(self) -> list[int]:
        """Return the optimal start offset of each shard after the first."""
        mean_size = -(-self._total // self._shards)
        capacities = range(
            mean_size if self._largest < mean_size else 1, mean_size + self._largest + 2
        )
        first_feasible = bisect_left(
            capacities, True, key=lambda size: self._fill(size) is not None
        )
        return self._fill(capacities[first_feasible])

    def _fill(self, capacity: int) -> list[int] | None:
        """Pack shards greedily, with at least one group each.

        Return the shard boundaries, or None if ``capacity`` would require too many shards.
        """
        boundaries, shard_start = [], 0
        while shard_start + capacity < self._total:
            group_start, group_size = self._group_at(
                shard_start + capacity, stride=capacity
            )
            shard_start = (
                group_start if group_start > shard_start else group_start + group_size
            )
            if shard_start < self._total:
                boundaries.append(shard_start)
            if len(boundaries) == self._shards:
                return None
        return boundaries

    def _group_at(self, offset: int, stride: int) -> tuple[int, int]:
        """Return the start and size of the group that contains ``offset``."""
        while True:
            if insertion_point := bisect_right(self._starts, offset):
                start = self._starts[insertion_point - 1]
                if offset < start + self._sizes[start]:
                    return start, self._sizes[start]
            self._read_around(offset, stride)

    def _read_around(self, offset: int, stride: int) -> None:
        """Prefetch the groups nearest to ``offset`` and to later boundaries, assuming full shards."""
        fetch_limit = _GROUPS_PER_CUT * self._shards
        radius = _GROUPS_PER_CUT * self._total // (2 * self.count)
        to_next_boundary = f"pmod({offset} - start, {stride})"
        distance = f"least(greatest({to_next_boundary} - size + 1, 0), {stride} - {to_next_boundary})"
        nearby = self._groups.filter(
            f"start + size > {offset - radius} AND {distance} <= {radius}"
        )
        if len(self._sizes) > _MAX_CACHED_READS * fetch_limit:
            self._sizes.clear()
        nearest_first = nearby.orderBy(
            F.expr(f"start + size <= {offset}"), F.expr(distance), "start"
        )
        self._sizes.update(nearest_first.take(fetch_limit))
        self._starts = sorted(self._sizes)


def _bisect_boundaries(boundaries: list[int], offset: Column) -> Column:
    """Count the sorted ``boundaries`` at or before ``offset`` using binary search."""
    boundary_array = F.lit(boundaries).cast("array<long>")
    steps = F.lit([2**power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= offset, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
