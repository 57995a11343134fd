"""Near-duplicate document detection using weighted MinHash over TF-IDF shingles.

Signatures are computed with improved consistent weighted sampling (Ioffe, ICDM 2010) and split into
LSH bands. Texts that match in a band are candidates, and a candidate pair becomes an edge if its
exact weighted Jaccard similarity meets the threshold. Each connected component is a cluster.

Near duplicates of a page make its shingles common while their own edits stay rare, so with TF-IDF
alone their similarity would fall as their number grows. Texts are therefore also hashed and
compared by term frequency, which is corpus-independent: IDF can add an edge, but never remove one.

LSH buckets are not expanded into pairs. Buckets with the same smallest member form one candidate
group, whose vectors are compared in bounded tiles, skipping rows that are already connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.analytics.components import connected_components, first_pass_priority
from tiltbook.llm.batches import (
    TARGET_BATCH_BYTES,
    split_ranges_by_size,
    lengths_to_offsets,
    mix_bits,
    segment_sums,
    concat_ranges,
    unpack_lists,
)
from tiltbook.llm.frames import (
    digest,
    lookup_documents,
    cast_id_to_long,
    limit_arrow_batch_size,
    clean_text,
)
from tiltbook.llm.tfidf import inverse_frequency, build_shared_shingle_vectors
from tiltbook.llm.tiles import UnionFind, probe_tiles
from tiltbook.session import with_settings
from tiltbook.skew import join_summary
from tiltbook.storage.scratch import cut_lineage, staged

# Shingles per sampling chunk, chosen so that the working arrays fit in the CPU cache.
_SHINGLES_AT_A_TIME = 2**14
# When sizing tiles, a text counts as one extra row per this many shingles.
_SHINGLES_PER_SEAT = 1024
# Shingle counting writes shuffle files larger than the corpus, which would otherwise stay until GC.
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and LSH settings for near-duplicate detection.

    A pair with similarity ``s`` is missed with probability ``(1 - s ** rows) ** bands``, by default
    7 in 100,000 at the threshold. ``rarity_floor`` is the minimum shingle weight relative to a
    unique shingle; 0 gives plain smoothed TF-IDF, with no correction for large duplicate clusters.

    ``tile_texts`` and ``block_bytes`` only control work unit sizes. A Python worker needs about 30
    times ``block_bytes``; at terabyte scale, blocks of 32 MB or more make counting much cheaper.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows: int = 5
    seed: int = 0
    rarity_floor: float = 0.5
    tile_texts: int = 512
    block_bytes: int = TARGET_BATCH_BYTES

    @property
    def weightings(self) -> dict[str, str]:
        """Map each weight column used for similarity to the column that holds its total."""
        tfidf_columns = {"weights": "total"}
        return (
            {"counts": "total_count", **tfidf_columns}
            if self.rarity_floor
            else tfidf_columns
        )


def cluster_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``kept`` flag.

    Texts are split on ASCII whitespace and lowercased. A text shorter than one shingle becomes a
    single shingle, so null, empty and blank texts form one cluster. Identical texts count once in
    document frequencies; otherwise a heavily duplicated page's weights would approach zero.

    The document with the smallest id is kept; null ids sort last, and the text digest breaks ties.
    Rows with the same id and text as that document are also marked as kept.
    """
    return _assign_clusters(docs, config).select("doc_id", "class_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per cluster from ``cluster_near_duplicates``."""
    kept_keys = (
        _assign_clusters(docs, config)
        .filter("kept")
        .select(F.struct("doc_id", "node").alias("key"))
    )
    join_key = F.struct(cast_id_to_long(), digest(clean_text()).alias("node"))
    return lookup_documents(docs, join_key, kept_keys.distinct())


def compute_weighted_minhash(
    keys: np.ndarray, weights: np.ndarray, offsets: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Return a signature of ``count`` hashes for each weighted set. Sets must be non-empty.

    Two signatures match at a position with probability equal to the weighted Jaccard similarity.
    """
    salts = np.random.default_rng(seed).integers(0, 2**64, (count, 3, 1), np.uint64)
    log_weights = np.log(weights)
    lengths = np.diff(offsets)
    signatures = np.empty((len(lengths), count), np.uint64)
    for i, salt in enumerate(salts):
        # Derive random values from the key's hash so that they are consistent across sets.
        bits = mix_bits(keys ^ salt).view(np.uint32) >> 9
        uniform = (bits.astype(np.float32) + 0.5) * 2.0**-23
        step, scale = -np.log(uniform[:2, ::2] * uniform[:2, 1::2])
        phase = uniform[2, ::2]
        level = np.floor(log_weights / step + phase)
        cost = np.log(scale) - step * (level - phase + 1)
        min_indices = np.flatnonzero(
            cost == np.repeat(np.minimum.reduceat(cost, offsets[:-1]), lengths)
        )
        selected = min_indices[min_indices.searchsorted(offsets[:-1])]
        selected_levels = level[selected].astype(np.int64).view(np.uint64)
        signatures[:, i] = mix_bits(
            mix_bits(keys[selected] + salt[0]) + selected_levels
        )
    return signatures


def _assign_clusters(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    spark = docs.sparkSession
    node_col = digest(clean_text()).alias("node")
    size_col = F.octet_length(clean_text()).alias("bytes")
    doc_nodes = cut_lineage(docs.select(cast_id_to_long(), node_col, size_col))
    distinct_texts = cut_lineage(
        doc_nodes.groupBy("node", "bytes").agg(F.min("doc_id").alias("doc_id"))
    )
    n_texts, n_bytes = distinct_texts.selectExpr(
        "count(*)", "coalesce(sum(bytes), 0)"
    ).first()
    n_blocks = max(n_bytes // config.block_bytes, spark.sparkContext.defaultParallelism)
    idf = partial(inverse_frequency, n_texts=n_texts, floor=config.rarity_floor)
    # A text's shared fraction of weight bounds its similarity, so pruning on it drops no edges.
    vectors = build_shared_shingle_vectors(
        docs, n_blocks, config.shingle_words, idf, config.threshold
    )
    with limit_arrow_batch_size(spark), with_settings(
        spark, _FREE_SHUFFLE_FILES
    ), staged(vectors) as staged_df:
        components = _find_verified_components(
            staged_df, _build_candidate_groups(staged_df, config), config
        )

    clustered = distinct_texts.join(components, "node", "left").selectExpr(
        "node", "doc_id", "coalesce(component, node) AS component"
    )
    representatives = clustered.groupBy("component").agg(
        F.expr("min(struct(doc_id IS NULL, doc_id, node)) AS leader")
    )
    assignments = join_summary(clustered, representatives, ["component"]).select(
        "node", "leader"
    )
    return doc_nodes.join(assignments, "node").selectExpr(
        *("doc_id", "node", "leader.doc_id AS class_id"),
        "doc_id <=> leader.doc_id AND node = leader.node AS kept",
    )


def _build_candidate_groups(vectors: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return distinct ``(hub, node)`` pairs, where ``hub`` is the smallest node in an LSH bucket."""

    def compute_band_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_ranges_by_size(
                batch["length"].to_numpy(), _SHINGLES_AT_A_TIME
            ):
                chunk = batch.slice(start, end - start)
                keys, offsets = unpack_lists(chunk["shingles"])
                keys = keys.view(np.uint64)
                n_hashes = config.bands * config.rows
                row_indices = np.arange(chunk.num_rows).repeat(config.bands)
                members = chunk.select(["node", "length"]).take(row_indices)
                for weight_col in config.weightings:
                    weights, _ = unpack_lists(chunk[weight_col])
                    signatures = compute_weighted_minhash(
                        keys, weights, offsets, n_hashes, config.seed
                    )
                    band_keys = (
                        signatures.reshape(-1, config.rows).sum(axis=1).view(np.int64)
                    )
                    yield members.append_column("band", pa.array(band_keys))

    banded = cut_lineage(
        vectors.mapInArrow(compute_band_keys, "node binary, length long, band long")
    )
    buckets = banded.groupBy("band").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    load = ((1 + F.col("length") / _SHINGLES_PER_SEAT) / config.tile_texts).alias(
        "load"
    )
    members = join_summary(banded, buckets.filter("size > 1"), ["band"]).select(
        "hub", "node", load
    )
    return cut_lineage(members.distinct())


def _find_verified_components(
    vectors: DataFrame, members: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a verified match in a candidate group.

    A small group fits in one tile. In a large group, each member is first assigned to two random
    tiles, which connects a large duplicate cluster in linear time. Members that remain outside the
    largest component, and share enough weight with other components for a match to be possible, are
    then compared with the whole group. No edge that would merge two clusters is missed.

    A hub shares a bucket with every member, so it is replicated to all tiles of its group. Its own
    duplicates could otherwise be missed among many texts that only share a passage with it.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_vectors = tiles.select("hub", "tile", "node", "probing").join(
            vectors, "node"
        )
        return cut_lineage(
            tile_vectors.withColumn("rank", first_pass_priority("node"))
            .groupBy("hub", "tile")
            .applyInArrow(
                lambda tile: _find_tile_edges(tile, config), "node binary, other binary"
            )
        )

    tile_counts = members.groupBy("hub").agg(F.ceil(F.sum("load")).alias("lanes"))
    members = cut_lineage(join_summary(members, tile_counts, ["hub"]))
    random_tiles = F.array(
        *(F.pmod(F.xxhash64(F.lit(salt), "node"), F.col("lanes")) for salt in (1, 2))
    )
    tile_ids = F.when(F.expr("node = hub"), F.expr("sequence(0, lanes - 1)")).otherwise(
        random_tiles
    )
    edges = find_edges(
        members.withColumns(
            {"tile": F.explode(F.array_distinct(tile_ids)), "probing": F.lit(True)}
        )
    )
    components = cut_lineage(connected_components(edges, []))

    large_groups = members.filter("lanes > 1")
    if large_groups.isEmpty():
        return components
    with_components = large_groups.join(components, "node", "left")
    unresolved = _find_unresolved_members(vectors, with_components, config)
    tiles = probe_tiles(unresolved, "hub", F.col("is_outside"), F.col("load"))
    known_edges = components.withColumnRenamed("component", "other")
    return cut_lineage(
        connected_components(known_edges.unionByName(find_edges(tiles)), [])
    )


def _find_unresolved_members(
    vectors: DataFrame, members: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return members that may have more edges; ``is_outside`` flags those not in the main component.

    Texts that only share a passage also collide in LSH buckets. They are pruned here, because that
    passage is the only weight they share with texts outside their own component.
    """
    members = cut_lineage(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    component_sizes = members.groupBy("hub", "component").count()
    largest = component_sizes.groupBy("hub").agg(
        F.expr("max(struct(count, component)).component AS largest")
    )
    flagged = cut_lineage(
        join_summary(members, largest, ["hub"]).selectExpr(
            "*", "component != largest is_outside"
        )
    )

    def explode_shingles(df: DataFrame) -> DataFrame:
        nodes = df.select("node", F.xxhash64("component").alias("side")).distinct()
        inline_expr = "inline(arrays_zip(shingles, weights, counts)) AS (shingle, weights, counts)"
        return nodes.join(vectors, "node").selectExpr(
            "node", "side", "total", "total_count", inline_expr
        )

    overlap_conditions = [
        F.sum(weight_col) >= config.threshold * F.max(total_col)
        for weight_col, total_col in config.weightings.items()
    ]
    shingles = (
        explode_shingles(flagged)
        .groupBy("shingle")
        .agg(F.expr("min(side) < max(side) AS on_several"))
    )
    candidates = (
        join_summary(
            explode_shingles(flagged.filter("is_outside")),
            shingles.filter("on_several"),
            ["shingle"],
        )
        .groupBy("node")
        .agg(reduce(or_, overlap_conditions).alias("may_link"))
    )
    return cut_lineage(
        flagged.join(candidates, "node", "left").filter("may_link OR NOT is_outside")
    )


def _find_tile_edges(tile: pa.Table, config: MinHashConfig) -> pa.Table:
    """Return a spanning forest of the probe rows' similarity edges across all weightings."""
    tile = tile.sort_by([("probing", "descending")])
    _, shingle_ids = np.unique(unpack_lists(tile["shingles"])[0], return_inverse=True)
    union_find = UnionFind(tile.num_rows)
    for weight_col, total_col in config.weightings.items():
        weighted_rows = pa.table(
            {
                "probing": tile["probing"],
                "weights": tile[weight_col],
                "total": tile[total_col],
            }
        )
        _union_similar_rows(union_find, weighted_rows, shingle_ids, config.threshold)
    return union_find.links(tile)


def _union_similar_rows(
    union_find: UnionFind, tile: pa.Table, shingle_ids: np.ndarray, threshold: float
) -> None:
    """Union each probe row with similar later rows, skipping those already connected to it."""
    weights, offsets = unpack_lists(tile["weights"])
    totals = tile["total"].to_numpy()
    lengths = np.diff(offsets)
    shared_totals = segment_sums(weights, offsets)
    probe_weights = np.zeros(shingle_ids.max() + 1, weights.dtype)

    def filter_similar(
        probe: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlap >= threshold * (totals[probe] + totals[candidates] - overlap)
        ]

    for probe in np.flatnonzero(tile["probing"].to_numpy()):
        candidates = probe + np.flatnonzero(
            union_find.roots[probe:] != union_find.roots[probe]
        )
        candidates = filter_similar(
            probe,
            candidates,
            np.minimum(shared_totals[probe], shared_totals[candidates]),
        )
        if not candidates.size:
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_weights[shingle_ids[probe_slice]] = weights[probe_slice]
        entry_indices = concat_ranges(offsets[candidates], lengths[candidates])
        min_weights = np.minimum(
            weights[entry_indices], probe_weights[shingle_ids[entry_indices]]
        )
        probe_weights[shingle_ids[probe_slice]] = 0
        candidates = filter_similar(
            probe,
            candidates,
            segment_sums(min_weights, lengths_to_offsets(lengths[candidates])),
        )
        union_find.unite(np.full_like(candidates, probe), candidates)
