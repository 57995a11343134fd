"""Tests for weighted MinHash against brute-force all-pairs weighted Jaccard similarity."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_multiset,
    documents,
    replace_random_words,
    prose,
    compute_component_labels,
    split_on_whitespace,
)
from tests.support import values
from tiltbook.llm import minhash
from tiltbook.llm.batches import mix_bits
from tiltbook.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    compute_weighted_minhash,
)
from tiltbook.llm.tiles import probe_tiles


def brute_force_clusters(texts: list[str], floor: float = 0.5) -> list[int]:
    def count_shingles(text: str) -> Counter:
        words = split_on_whitespace(text.lower())
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    shingle_counts = {text: count_shingles(text) for text in texts}
    doc_freq = Counter(itertools.chain.from_iterable(shingle_counts.values()))
    idf = {
        key: 1 + math.log((1 + len(shingle_counts)) / (1 + n))
        for key, n in doc_freq.items()
    }
    min_idf = floor * (1 + math.log((1 + len(shingle_counts)) / 2))
    tfidf_vectors = [
        {key: n * max(idf[key], min_idf) for key, n in shingle_counts[text].items()}
        for text in texts
    ]

    def weighted_jaccard(left: dict, right: dict) -> float:
        intersection = sum(
            min(left[key], right[key]) for key in left.keys() & right.keys()
        )
        return intersection / (sum(left.values()) + sum(right.values()) - intersection)

    weightings = (
        [tfidf_vectors, [shingle_counts[text] for text in texts]]
        if floor
        else [tfidf_vectors]
    )
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if any(weighted_jaccard(vecs[a], vecs[b]) >= 0.8 for vecs in weightings)
    ]
    return compute_component_labels(len(texts), edges)


def collect_cluster_ids(
    spark, texts: list[str], config: MinHashConfig = MinHashConfig()
) -> list[int]:
    clusters_df = cluster_near_duplicates(documents(spark, texts), config)
    rows = values(clusters_df, "doc_id class_id kept")
    assert all(is_kept == (doc_id == class_id) for doc_id, class_id, is_kept in rows)
    return [class_id for _, class_id, _ in rows]


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_collision_rate_matches_weighted_jaccard(spread):
    rng = np.random.default_rng(1)
    keys = mix_bits(np.arange(1, 41, dtype=np.uint64))
    left = rng.uniform(0.5, 20, 40).astype(np.float32)
    right = (left * rng.lognormal(0, spread, 40)).astype(np.float32)
    weights = np.concatenate([left, right])
    offsets = np.array([0, 40, 80])
    signatures = compute_weighted_minhash(
        np.tile(keys, 2), weights, offsets, count=4000, seed=0
    )
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.03
    )


def test_clusters_match_brute_force_above_and_below_threshold(spark):
    originals = [prose(seed, 150) for seed in range(60)]
    copies = [
        replace_random_words(text, i % 7, seed=i) for i, text in enumerate(originals)
    ]
    edit_chain = [prose(100, 150)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 2, seed=100 + step))
    repeated = [
        prose(200, 30),
        " ".join([prose(200, 30)] * 9),
        " ".join([prose(200, 30)] * 10),
    ]
    with_shared_passage = [
        f"{prose(300, 60)} {prose(301 + seed, 60)}" for seed in range(20)
    ]
    texts = [
        *originals,
        *copies,
        *edit_chain,
        *repeated,
        *with_shared_passage,
        originals[0].upper(),
    ]

    expected = brute_force_clusters(texts)
    assert collect_cluster_ids(spark, texts) == expected
    assert 15 < sum(expected[60 + i] == i for i in range(60)) < 45
    assert len(set(expected[120:133])) == 1
    assert expected[133:136] == [133, 134, 134]


def test_clusters_much_larger_than_tile_size_match_brute_force(spark):
    template = prose(1, 400)
    similar_template = replace_random_words(template, 12, seed=999)
    variants = [
        replace_random_words(text, 1, seed)
        for text in (template, similar_template)
        for seed in range(40)
    ]
    outliers = [
        replace_random_words(variants[i], 3 + i % 5, seed=500 + i)
        for i in range(0, 80, 3)
    ]
    texts = [*variants, *outliers, *(prose(seed) for seed in range(10, 200))]

    expected = brute_force_clusters(texts)
    assert expected[:80] == [0] * 40 + [40] * 40
    assert collect_cluster_ids(spark, texts, MinHashConfig(tile_texts=6)) == expected


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    def spy_probe_tiles(members, group, probe, load):
        probe_counts.append(members.filter(probe).count())
        return probe_tiles(members, group, probe, load)

    probe_counts = []
    monkeypatch.setattr(minhash, "probe_tiles", spy_probe_tiles)
    pages = [f"{prose(1, 150)} {prose(seed, 50)}" for seed in range(2, 122)]
    texts = [*pages, *(f"{page} again" for page in pages)]
    assert (
        collect_cluster_ids(spark, texts, MinHashConfig(tile_texts=8))
        == [*range(120)] * 2
    )
    # Only the few texts not yet matched with their near-duplicate still need to be compared.
    assert probe_counts[0] < len(texts) / 10


@pytest.mark.parametrize("floor, classes", [(0.5, 1), (0.0, 100)])
def test_idf_floor_keeps_large_clusters_detectable(spark, floor, classes):
    words = prose(1, 104).split()
    texts = [
        " ".join([*words[:50], f"a{i} b{i} c{i}", *words[53:]]) for i in range(100)
    ]
    texts = [f"{text} {prose(2, 30)}" for text in texts] + [
        prose(seed) for seed in range(3, 50)
    ]
    cluster_ids = collect_cluster_ids(
        spark, texts, MinHashConfig(rarity_floor=floor, block_bytes=2000)
    )
    assert cluster_ids == brute_force_clusters(texts, floor)
    assert len(set(cluster_ids[:100])) == classes


@pytest.mark.parametrize("tile_texts", [512, 6])
def test_finds_near_duplicates_regardless_of_cluster_size(spark, tile_texts):
    # Each copy differs from the page in 20 of 180 shingles, a similarity of exactly 0.8.
    page = prose(1, 184).split()
    copies = [
        " ".join(
            f"edit{copy_idx}" if i in range(9 + copy_idx % 30, 160, 40) else word
            for i, word in enumerate(page)
        )
        for copy_idx in range(60)
    ]
    below_threshold = copies[0].replace("edit0", "other words")
    texts = [" ".join(page), *copies, below_threshold]
    assert collect_cluster_ids(spark, texts, MinHashConfig(tile_texts=tile_texts)) == [
        0
    ] * 61 + [61]


def test_common_footer_is_weighted_lower_than_unique_passage(spark):
    page, footer = prose(1, 104), prose(2, 35)
    other_pages = [f"{prose(seed)} {footer}" for seed in range(10, 50)]
    texts = [page, f"{page} {footer}", f"{page} {prose(3, 35)}", *other_pages]
    assert collect_cluster_ids(spark, texts) == [0, 0, *range(2, 43)]


def test_edge_case_rows(odd_docs):
    assert collect_multiset(cluster_near_duplicates(odd_docs)) == Counter(
        [
            *((doc_id, 1, doc_id == 1) for doc_id in (1, 2, 3, None)),
            *((doc_id, doc_id, True) for doc_id in (4, 5, 6, 7, 8, 8, 8, None, -3)),
            (None, 8, False),
        ]
    )


def test_deduplication_keeps_one_full_row_per_cluster(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    rows = collect_multiset(deduped_df)
    assert rows <= collect_multiset(odd_docs)
    assert Counter(row[0] for row in rows.elements()) == Counter(
        [1, 4, 5, 6, 7, 8, 8, None, -3]
    )


def test_empty_input(no_docs):
    assert cluster_near_duplicates(no_docs).collect() == []
