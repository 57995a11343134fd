"""Tests comparing random-projection deduplication with brute-force cosine similarity."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_multiset,
    create_df,
    compute_component_labels,
    with_conflicting_columns,
)
from tests.support import values
from tiltbook.llm.embedding_dedup import RandomProjectionConfig, cluster_embeddings
from tiltbook.llm.tiles import probe_tiles
from tiltbook.session import with_settings

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
SCHEMA = "vec_id long, embedding array<float>"


def random_vector_at_cosine(rng, vector: np.ndarray, cosine: float) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(unit_vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def compute_actual_and_expected(
    spark, vectors: list, config: RandomProjectionConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return (n_links, component_id) rows from the operator and from a brute-force reference."""
    embeddings = np.array(vectors, np.float32)
    unit_vectors = embeddings.astype(float) / np.linalg.norm(
        embeddings.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = compute_component_labels(
        len(unit_vectors), zip(*np.nonzero(np.triu(adjacency, 1)))
    )
    result = cluster_embeddings(
        create_df(spark, enumerate(embeddings.tolist()), SCHEMA), config
    )
    rows = np.array(values(result, "vec_id n_links component_id kept"))
    assert (rows[:, 3] == (rows[:, 0] == rows[:, 2])).all()
    return rows[:, 1:3], np.column_stack([adjacency.sum(axis=1) - 1, components])


def test_clusters_larger_than_window_have_exact_link_counts(spark):
    rng = np.random.default_rng(0)
    tight_centre, loose_centre, *unrelated_vectors = rng.normal(size=(300, 32))
    chain = [rng.normal(size=32)]
    for _ in range(25):
        chain.append(random_vector_at_cosine(rng, chain[-1], 0.97))
    vectors = [
        *unrelated_vectors,
        *(random_vector_at_cosine(rng, tight_centre, 0.995) for _ in range(200)),
        *(
            random_vector_at_cosine(rng, loose_centre, rng.uniform(0.94, 0.99))
            for _ in range(200)
        ),
        *chain,
        *[unrelated_vectors[0]] * 50,
        *[3 * chain[4]] * 3,
    ]
    actual, expected = compute_actual_and_expected(
        spark, vectors, RandomProjectionConfig(window=16)
    )
    np.testing.assert_array_equal(actual, expected)


def test_high_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(2500, 64))
    above_threshold = [
        random_vector_at_cosine(rng, vector, 0.901) for vector in base_vectors[:400]
    ]
    below_threshold = [
        random_vector_at_cosine(rng, vector, 0.899) for vector in base_vectors[400:800]
    ]
    actual, expected = compute_actual_and_expected(
        spark,
        [*base_vectors, *above_threshold, *below_threshold],
        RandomProjectionConfig(window=32),
    )
    assert (actual[:, 0] <= expected[:, 0]).all()
    assert expected[:, 0].sum() == 800
    assert actual[:, 0].sum() >= 0.98 * 800


def test_high_recall_in_dense_cluster_of_non_duplicates_much_larger_than_window(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=128)
    cluster = [random_vector_at_cosine(rng, centre, np.sqrt(0.82)) for _ in range(2500)]
    near_duplicates = [
        random_vector_at_cosine(rng, vector, 0.901) for vector in cluster[:150]
    ]
    # These near duplicates are as close to the centre as the cluster is, so they are not outliers.
    axis = centre / np.linalg.norm(centre)
    for vector in cluster[150:450]:
        parallel = (vector @ axis) * axis
        orthogonal = random_vector_at_cosine(
            rng, vector - parallel, (0.901 - 0.82) / 0.18
        )
        orthogonal -= (orthogonal @ axis) * axis
        near_duplicates.append(
            parallel + np.sqrt(0.18) * orthogonal / np.linalg.norm(orthogonal)
        )
    actual, expected = compute_actual_and_expected(
        spark, [*cluster, *near_duplicates], RandomProjectionConfig(window=32)
    )
    assert (actual[:, 0] <= expected[:, 0]).all()
    assert expected[:, 0].sum() == 900
    assert actual[:, 0].sum() >= 0.98 * 900


def test_tiles_cover_each_probe_member_pair_once_across_partitions(spark):
    def summarise_tile(tile: pa.Table) -> pa.Table:
        num_probes = sum(tile["probing"].to_pylist())
        return pa.table(
            {"pairs": [num_probes * (len(tile) - num_probes)], "rows": [len(tile)]}
        )

    members_df = spark.range(1000).selectExpr("id AS node", "id DIV 1000 AS crowd")
    with with_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            COALESCE_PARTITIONS_KEY: "false",
        },
    ):
        tiles_df = probe_tiles(members_df, "crowd", F.expr("node < 300"), F.lit(0.01))
        tile_stats_df = tiles_df.groupBy("crowd", "tile").applyInArrow(
            summarise_tile, "pairs long, rows long"
        )
        pair_counts, row_counts, partition_ids = zip(
            *tile_stats_df.select("*", F.spark_partition_id()).collect()
        )
    assert (
        sum(pair_counts) == 300 * 1000
        and max(row_counts) < 300
        and len(set(partition_ids)) > 4
    )


def test_pass_count_grows_with_row_count_to_maintain_recall():
    pass_counts = [
        RandomProjectionConfig().passes_for(num_rows)
        for num_rows in (0, 10**4, 10**6, 10**9)
    ]
    assert pass_counts == sorted(set(pass_counts)) and pass_counts[0] >= 1


def test_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_embeddings * 2),
        *[(20, [1.0, 2.0])] * 2,
        (None, [1e30, 2e30]),
        (21, [1.0, 2.0, 0.0]),
        (22, [-1.0, -2.0]),
        (None, [2.0, -1.0]),
    ]
    assert collect_multiset(
        cluster_embeddings(with_conflicting_columns(create_df(spark, rows, SCHEMA)))
    ) == Counter(
        [
            *((vec_id, 0, vec_id, True) for vec_id in [*range(12), 21, 22, None]),
            *[(20, 2, 20, True)] * 2,
            (None, 2, 20, False),
        ]
    )


def test_empty_input_and_invalid_threshold(spark):
    assert cluster_embeddings(create_df(spark, [], SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        cluster_embeddings(
            create_df(spark, [], SCHEMA), RandomProjectionConfig(threshold=0)
        )
