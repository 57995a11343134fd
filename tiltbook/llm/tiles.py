"""Compare the members of groups of any size in tiles of bounded size.

Rows travel to tiles and are compared there as arrays, so pairs never become rows. A tile reports
only a spanning forest of the links that it finds.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltbook.skew import join_summary, unpartitioned


def probe_tiles(
    members: DataFrame, group: str, probe: Column, load: Column
) -> DataFrame:
    """Deal members into tiles so that each probe meets each ``node`` of its group exactly once.

    ``load`` is the share of a tile's side that a member fills. Each result row is a member in a
    ``tile``, either ``probing`` or being probed. A group without probes needs no tiles.
    """
    marked = members.withColumns({"is_probe": probe, "load": load})
    sides = marked.groupBy(group).agg(
        F.expr("ceil(sum(load) FILTER (WHERE is_probe)) AS height"),
        F.expr("ceil(sum(load)) AS width"),
    )
    sized = join_summary(marked, sides.filter("height > 0"), [group])
    roles = sized.selectExpr(
        "*", "explode(if(is_probe, array(true, false), array(false))) probing"
    )
    crossed = roles.selectExpr(
        "*", "explode(sequence(0, if(probing, width, height) - 1)) AS other"
    )
    row = "pmod(xxhash64(node), height)"
    column = "pmod(xxhash64(node), width)"
    tile = f"if(probing, {row} * width + other, other * width + {column}) AS tile"
    # Rows that lie together by group would else count as grouped by tile, and stay in one task.
    return unpartitioned(crossed.selectExpr(*members.columns, "probing", tile))


class UnionFind:
    """Union-find over a tile's rows, taking links as arrays. A tree's root is its first row."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Join the tree of each row in ``left`` to that of its counterpart in ``right``."""
        while (apart := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[apart]]
            right = self.roots[right[apart]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(above := self.roots[self.roots], self.roots):
                self.roots = above

    def links(self, tile: pa.Table) -> pa.Table:
        """Each ``node`` of ``tile`` linked to the ``other`` of lowest ``rank`` in its tree."""
        by_rank = np.argsort(tile["rank"].to_numpy())
        roots, firsts = np.unique(self.roots[by_rank], return_index=True)
        centres = by_rank[firsts][roots.searchsorted(self.roots)]
        leaves = np.flatnonzero(centres != np.arange(len(centres)))
        nodes = tile["node"]
        return pa.table(
            {"node": nodes.take(leaves), "other": nodes.take(centres[leaves])}
        )
