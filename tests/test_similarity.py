"""Test overlap, connected components, group positions and nearest peers against brute force."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.support import AS_OF, values
from tiltbook.analytics.components import connected_components
from tiltbook.analytics.neighbours import find_nearest_peers
from tiltbook.analytics.overlap import overlap_families, find_overlapping_pairs
from tiltbook.operators.ranking import add_group_positions
from tiltbook.terms import STYLE_COLUMNS


@pytest.fixture(scope="module")
def holdings() -> dict[int, set[str]]:
    """Build asset sets with duplicates, near-duplicates, a long overlap chain and extreme sizes."""
    rng = Random(0)
    core = {f"core{i}" for i in range(12)}
    asset_sets = [set(core) for _ in range(15)]
    asset_sets += [
        set(rng.sample(sorted(core), rng.randint(6, 12))) | {f"own{i % 25}"}
        for i in range(60)
    ]
    asset_sets += [{f"chain{i + offset}" for offset in range(4)} for i in range(40)]
    asset_sets += [set(rng.sample("abcdefg", rng.randint(1, 5))) for _ in range(50)]
    asset_sets += [
        core | {f"wide{i}" for i in range(size)} for size in (3000, 1795, 1796)
    ]
    rng.shuffle(asset_sets)
    return dict(enumerate(asset_sets, start=-5))


@pytest.fixture
def held(spark, holdings):
    rows = [(key, AS_OF, asset) for key, assets in holdings.items() for asset in assets]
    return spark.createDataFrame(
        rows + rows[:99], "portfolio_id bigint, as_of date, asset_id string"
    )


def brute_force_pairs(holdings, threshold):
    return [
        (a, b, len(left & right), len(left | right))
        for (a, left), (b, right) in combinations(holdings.items(), 2)
        if len(left & right) >= threshold * len(left | right)
    ]


@pytest.mark.parametrize(
    ("threshold", "crowd_size"), [(Fraction(3, 5), 500), (Fraction(1, 3), 7)]
)
def test_overlapping_pairs_match_brute_force(held, holdings, threshold, crowd_size):
    pairs_df = find_overlapping_pairs(held, threshold, crowd_size)
    columns = "portfolio_id other_id shared_assets all_assets"
    assert values(pairs_df, columns) == brute_force_pairs(holdings, threshold)


@pytest.mark.parametrize("crowd_size", [500, 7])
def test_overlap_clusters_match_transitive_closure(held, holdings, crowd_size):
    clusters = {key: {key} for key in holdings}
    for a, b, *_ in brute_force_pairs(holdings, Fraction(3, 5)):
        merged = clusters[a] | clusters[b]
        clusters |= dict.fromkeys(merged, merged)
    expected = [(key, min(members), len(members)) for key, members in clusters.items()]
    actual = overlap_families(held, crowd_size=crowd_size)
    assert values(actual, "portfolio_id family_id family_size") == expected


def test_connected_components_are_computed_per_group(spark):
    edges = [("a", i, i + 1) for i in range(30)] + [
        ("b", 0, 1),
        ("b", 1, 0),
        ("b", 2, 2),
    ]
    edges_df = spark.createDataFrame(edges, "graph string, node bigint, other bigint")
    sizes_df = (
        connected_components(edges_df, ["graph"]).groupBy("graph", "component").count()
    )
    assert values(sizes_df, "graph count") == [("a", 31), ("b", 1), ("b", 2)]


def test_group_positions_match_window_functions_on_skewed_data(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "if(id % 5 = 0, id % 7, 9) AS team",
        "if(id % 2 = 0, 0, xxhash64(id)) AS score",
    )
    comparison_df = add_group_positions(df, ["team"], ["score", "id"]).selectExpr(
        "position = row_number() OVER (PARTITION BY team ORDER BY score, id) - 1 AS placed",
        "group_size = count(*) OVER (PARTITION BY team) AS sized",
    )
    assert values(comparison_df, "placed sized") == [(True, True)] * 3000


def collect_peers(spark, points, **options) -> pd.DataFrame:
    pdf = pd.DataFrame(points, columns=STYLE_COLUMNS).assign(as_of=AS_OF)
    vectors_df = spark.createDataFrame(pdf.reset_index(names="portfolio_id"))
    peers = find_nearest_peers(vectors_df, **options).toArrow().to_pandas()
    return peers.sort_values(["portfolio_id", "rank_no"], ignore_index=True)


def compute_distances(points, index) -> np.ndarray:
    distances = np.linalg.norm(points - points[index], axis=1)
    distances[index] = np.inf
    return distances


@pytest.mark.parametrize("size", [1, 3, 80])
def test_nearest_peers_are_exact_on_small_input(spark, size):
    points = np.random.default_rng(0).integers(0, 2, size=(size, 8)).astype(float)
    expected = [
        np.argsort(compute_distances(points, i), kind="stable")[: min(5, size - 1)]
        for i in range(size)
    ]
    assert (
        collect_peers(spark, points)["peer_id"].tolist()
        == np.concatenate(expected).tolist()
    )


def test_nearest_peers_have_high_recall_on_large_input(spark):
    rng = np.random.default_rng(0)
    random_points = rng.normal(size=(14_000, 8))
    points = np.vstack([random_points, np.ones((7000, 8)), np.full((1, 8), 1e4)])
    peers = collect_peers(spark, points)

    assert peers["rank_no"].tolist() == [1, 2, 3, 4, 5] * len(points)
    assert not peers.duplicated(["portfolio_id", "peer_id"]).any()
    assert (peers["portfolio_id"] != peers["peer_id"]).all()
    true_distance = np.linalg.norm(
        points[peers["portfolio_id"]] - points[peers["peer_id"]], axis=1
    )
    np.testing.assert_allclose(peers["distance"], true_distance)

    actual = peers["distance"].to_numpy().reshape(-1, 5)
    hits = [
        actual[i] <= np.sort(compute_distances(points, i))[4] + 1e-12
        for i in range(0, len(random_points), 20)
    ]
    assert np.mean(hits) >= 0.95
