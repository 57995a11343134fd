"""Find near-duplicate embeddings with sorted random projections (after Charikar, STOC 2002).

Each pass sorts the vectors by a key of random-hyperplane sign bits and compares each vector with a
sliding window of the following ones. If a bucket of keys with the same prefix exceeds the window,
the comparison extends to the whole bucket. Pairs that reach the cosine threshold in any pass become
edges, which are merged into connected components. Neighbours are then counted exactly within each
component, so clusters of near-duplicates larger than the window still get complete counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltbook.analytics.components import connected_components, first_pass_priority
from tiltbook.llm.batches import unpack_lists
from tiltbook.llm.frames import cast_id_to_long
from tiltbook.llm.tiles import UnionFind, probe_tiles
from tiltbook.operators.ranking import add_group_positions
from tiltbook.skew import join_summary
from tiltbook.storage.scratch import cut_lineage

_KEY_BITS = 63
_WINDOWS_PER_TILE = 8
# Safety margin so that the triangle inequality holds despite floating-point rounding.
_MARGIN = 1e-9

_IS_VALID_EMBEDDING_SQL = """
    forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0)
"""


@dataclass(frozen=True)
class RandomProjectionConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Unless ``passes`` is set, it is chosen so that a pair exactly at the ``threshold`` is found with
    probability at least ``recall``, regardless of the number or distribution of the vectors.
    Vectors concentrated in a narrow cone without being linked take quadratic time.
    """

    threshold: float = 0.9
    window: int = 512
    recall: float = 0.99
    passes: int | None = None
    seed: int = 0

    def prefix_bits(self, num_vectors: int) -> int:
        """Return a prefix length at which uniform keys fill at most half a window per bucket."""
        return 1 + math.ceil(math.log2(max(num_vectors / self.window, 1)))

    def passes_for(self, num_vectors: int) -> int:
        """Return the number of passes, given that a pair is compared whenever it shares a bucket."""
        miss_probability = 1 - (
            1 - math.acos(self.threshold) / math.pi
        ) ** self.prefix_bits(num_vectors)
        return self.passes or math.ceil(
            math.log(1 - self.recall) / math.log(max(miss_probability, 1e-9))
        )


def cluster_embeddings(
    vectors: DataFrame, config: RandomProjectionConfig = RandomProjectionConfig()
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding`` into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row. ``n_links`` counts
    the other rows whose cosine similarity, in double precision, is at least the threshold.
    ``component_id`` is the smallest id in the component, and ``kept`` marks the row with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Duplicate rows link to each other.
    ``component_id`` is null only if every id in the component is null.
    """
    if not 0 < config.threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    hash_halves = [
        F.xxhash64(F.lit(half), "embedding").alias(f"half{half}") for half in (0, 1)
    ]
    fingerprint = F.when(F.expr(_IS_VALID_EMBEDDING_SQL), F.struct(*hash_halves)).alias(
        "fingerprint"
    )
    fingerprinted = vectors.select(cast_id_to_long("vec_id"), "embedding", fingerprint)
    nodes = cut_lineage(
        fingerprinted.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = cut_lineage(nodes.join(_find_components(nodes, config), "node"))
    neighbour_counts = _count_neighbours(members, config)

    assignments = nodes.join(neighbour_counts, "node", "left").selectExpr(
        "fingerprint",
        "coalesce(reach, copies) AS reach",
        "coalesce(leader, first_id) AS leader",
    )
    return (
        fingerprinted.join(assignments, "fingerprint", "left")
        .selectExpr(
            "vec_id",
            "coalesce(reach - 1, 0) AS n_links",
            "coalesce(leader, vec_id) AS id",
        )
        .selectExpr("vec_id", "n_links", "id AS component_id", "vec_id <=> id AS kept")
    )


def _find_components(nodes: DataFrame, config: RandomProjectionConfig) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""
    num_nodes = nodes.count()
    sort_keys = cut_lineage(
        _compute_sort_keys(nodes, config.passes_for(num_nodes), config.seed)
    )
    components = cut_lineage(
        connected_components(_find_window_edges(nodes, sort_keys, config), [])
    )
    oversized_buckets = cut_lineage(
        _find_oversized_buckets(sort_keys, config.prefix_bits(num_nodes), config.window)
    )
    if oversized_buckets.isEmpty():
        return components
    bucket_edges = cut_lineage(
        _find_bucket_edges(nodes, oversized_buckets, components, config)
    )
    if bucket_edges.isEmpty():
        return components
    component_edges = components.selectExpr("node", "component AS other")
    return connected_components(component_edges.unionByName(bucket_edges), [])


def _compute_sort_keys(nodes: DataFrame, passes: int, seed: int) -> DataFrame:
    """Compute a random-hyperplane sort ``key`` for each ``node`` and pass."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["dimension"].to_numpy()
            for dimension in np.unique(dimensions):
                group = batch.filter(dimensions == dimension)
                unit_vectors = _to_unit_matrix(group["embedding"])
                metadata = group.drop_columns("embedding")
                rng = np.random.default_rng(seed)
                for pass_no in range(passes):
                    signs = (
                        unit_vectors @ rng.standard_normal((dimension, _KEY_BITS)) > 0
                    )
                    keys = pa.array(signs @ (1 << np.arange(_KEY_BITS)))
                    pass_numbers = pa.array(np.full(len(keys), pass_no))
                    yield metadata.append_column("pass_no", pass_numbers).append_column(
                        "key", keys
                    )

    return nodes.selectExpr(
        "node", "fingerprint.half0 AS tie", "size(embedding) AS dimension", "embedding"
    ).mapInArrow(
        project_batches, "node long, tie long, dimension int, pass_no long, key long"
    )


def _find_window_edges(
    nodes: DataFrame, sort_keys: DataFrame, config: RandomProjectionConfig
) -> DataFrame:
    """Return spanning-forest edges for the similar pairs within each window of each pass."""
    window = config.window

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("position")
        unit_vectors = _to_unit_matrix(tile["embedding"])
        union_find = UnionFind(tile.num_rows)
        for start in range(0, tile.num_rows, window):
            cosines = (
                unit_vectors[start : start + window]
                @ unit_vectors[start : start + 2 * window].T
            )
            left, right = np.nonzero(cosines >= config.threshold)
            in_window = (left < right) & (right <= left + window)
            union_find.unite(start + left[in_window], start + right[in_window])
        return union_find.links(tile)

    # Sort only the keys. A tile is a contiguous range of one pass, plus the next tile's first window.
    ranked = add_group_positions(sort_keys, ["dimension", "pass_no"], ["key", "tie"])
    tile_size = window * _WINDOWS_PER_TILE
    tiles_sql = f"sequence(greatest(position - {window}, 0) DIV {tile_size}, position DIV {tile_size})"
    return (
        ranked.selectExpr(
            "node", "dimension", "pass_no", "position", f"explode({tiles_sql}) AS tile"
        )
        .join(_with_priority(nodes), "node")
        .groupBy("dimension", "pass_no", "tile")
        .applyInArrow(find_tile_edges, "node long, other long")
    )


def _find_oversized_buckets(
    sort_keys: DataFrame, prefix_bits: int, window: int
) -> DataFrame:
    """Return each ``node`` of each key-prefix bucket (``run``) that does not fit in a window."""
    prefix_sql = f"shiftright(key, {_KEY_BITS - prefix_bits}) AS prefix"
    buckets = sort_keys.selectExpr(
        "node", f"struct(dimension, pass_no, {prefix_sql}) AS run"
    )
    oversized = buckets.groupBy("run").count().filter(F.col("count") > window + 1)
    return join_summary(buckets, oversized.select("run"), ["run"])


def _find_bucket_edges(
    nodes: DataFrame,
    oversized_buckets: DataFrame,
    components: DataFrame,
    config: RandomProjectionConfig,
) -> DataFrame:
    """Find edges between ``components`` within oversized buckets, at any distance in sort order.

    If two vectors are in different components, at least one is outside the bucket's largest
    component. Only those vectors are compared with the whole bucket, so a bucket that is already
    connected takes linear time.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        is_probe = tile["probing"].to_numpy()
        labels = tile["component"].to_numpy()
        probe_indices = np.flatnonzero(is_probe)
        target_indices = np.flatnonzero(~is_probe)
        unit_vectors = _to_unit_matrix(tile["embedding"])
        union_find = UnionFind(tile.num_rows)
        is_similar = (
            unit_vectors[probe_indices] @ unit_vectors[target_indices].T
            >= config.threshold
        )
        left, right = np.nonzero(
            is_similar & (labels[probe_indices, None] != labels[target_indices])
        )
        union_find.unite(probe_indices[left], target_indices[right])
        return union_find.links(tile)

    labelled = oversized_buckets.join(components, "node", "left").selectExpr(
        "run", "node", "coalesce(component, node) AS component"
    )
    component_sizes = labelled.groupBy("run", "component").count()
    largest_components = component_sizes.groupBy("run").agg(
        F.expr("max(struct(count, component)).component AS largest")
    )
    members = cut_lineage(join_summary(labelled, largest_components, ["run"]))
    tiles = probe_tiles(
        members, "run", F.expr("component != largest"), _tile_load_per_row(config)
    )
    return (
        tiles.join(_with_priority(nodes), "node")
        .groupBy("run", "tile")
        .applyInArrow(find_tile_edges, "node long, other long")
    )


def _with_priority(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", "embedding", first_pass_priority("node").alias("rank"))


def _tile_load_per_row(config: RandomProjectionConfig) -> Column:
    return F.lit(1 / (4 * config.window))


def _count_neighbours(members: DataFrame, config: RandomProjectionConfig) -> DataFrame:
    """Return each ``node`` with its component's smallest id and its number of similar rows.

    The id is ``leader``. The count is ``reach``, and includes the node's own rows.

    A component's core is the set of vectors within half the threshold angle of its centroid. Core
    vectors are all linked to each other, so only pairs with a non-core vector need comparing and a
    tight cluster takes linear time.
    """

    def count_tile_neighbours(tile: pa.Table) -> pa.Table:
        is_probe = tile["probing"].to_numpy()
        in_core = tile["in_core"].to_numpy()
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        unit_vectors = _to_unit_matrix(tile["embedding"])
        is_similar = (
            unit_vectors[is_probe] @ unit_vectors[~is_probe].T >= config.threshold
        )
        is_similar |= node_ids[is_probe, None] == node_ids[~is_probe]
        counts = np.zeros(tile.num_rows, np.int64)
        counts[is_probe] = is_similar @ copies[~is_probe]
        counts[~is_probe] = (copies[is_probe] @ is_similar) * in_core[~is_probe]
        return pa.table({"node": node_ids, "reach": counts})

    flagged = cut_lineage(_with_core_flag(members, config.threshold))
    tiles = probe_tiles(
        flagged, "component", ~F.col("in_core"), _tile_load_per_row(config)
    )
    tile_counts = tiles.groupBy("component", "tile").applyInArrow(
        count_tile_neighbours, "node long, reach long"
    )
    node_counts = tile_counts.groupBy("node").agg(F.sum("reach").alias("counted"))
    component_stats = flagged.groupBy("component").agg(
        F.min("first_id").alias("leader"),
        F.expr("sum(copies) FILTER (WHERE in_core) AS core"),
    )
    return (
        join_summary(flagged, component_stats, ["component"])
        .join(node_counts, "node", "left")
        .selectExpr(
            "node", "leader", "if(in_core, core, 0) + coalesce(counted, 0) AS reach"
        )
    )


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    def dot_sql(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (sum, x) -> sum + x)"

    with_max_abs = members.selectExpr(
        "*", "greatest(array_max(embedding), -array_min(embedding)) peak"
    )
    scaled = with_max_abs.selectExpr(
        "*", "transform(embedding, x -> x / peak) AS scaled"
    )
    centroids = (
        scaled.selectExpr("component", "posexplode(scaled) AS (axis, x)")
        .groupBy("component", "axis")
        .agg(F.avg("x").alias("x"))
        .groupBy("component")
        .agg(F.expr("sort_array(collect_list(struct(axis, x))).x AS centre"))
    )
    cos_half_angle = math.sqrt((1 + threshold) / 2) + _MARGIN
    norm_product_sql = (
        f"sqrt({dot_sql('scaled', 'scaled')} * {dot_sql('centre', 'centre')})"
    )
    in_core = F.expr(dot_sql("scaled", "centre")) > cos_half_angle * F.expr(
        norm_product_sql
    )
    return join_summary(scaled, centroids, ["component"]).select(
        "component", "node", "embedding", "copies", "first_id", in_core.alias("in_core")
    )


def _to_unit_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings of equal dimension to a float64 matrix with L2-normalised rows."""
    matrix = unpack_lists(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
