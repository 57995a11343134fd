"""Tests for source mixing against hand-computed targets and a sequential reference schedule."""

import bisect
import itertools
import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    collect_multiset,
    documents,
    create_df,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    split_on_whitespace,
)
from tests.support import values
from tiltbook.llm.mixing import (
    materialise_mix,
    plan_mix,
    assign_cyclic_weights,
    count_sampled_words,
)

BLOCK_WORDS = 50


def create_weights_df(spark, **weights):
    return create_df(spark, weights.items(), "source string, weight double")


@pytest.fixture(scope="module")
def docs(spark):
    """A 10,000-word corpus: 8,000 words from source a, 1,000 from b, 900 from c and 100 from d."""
    sizes_by_source = {
        "a": [20, 180] * 40,
        "b": [100] * 10,
        "c": [1, 299] * 3,
        "d": [100],
    }
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return documents(
        spark, [(i, prose(i, n), source) for i, (source, n) in enumerate(rows)]
    )


@pytest.fixture(scope="module")
def mix(spark, docs):
    return plan_mix(
        docs, create_weights_df(spark, a=3, b=1, c=2, d=4), block_words=BLOCK_WORDS
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(mix):
    # Source d is capped at 300 first. Its excess takes c to 3,233, over its 2,700 cap, leaving 7,000 for a and b.
    targets = {"a": 5250, "b": 1750, "c": 2700, "d": 300}
    sampled_words = Counter()
    for row in count_sampled_words(mix).collect():
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target / row.source_size
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
        sampled_words[row.source] += row.taken
    assert sampled_words == targets


def test_slots_follow_golden_ratio_sequence(mix):
    remaining_blocks = {"a": 105, "b": 35, "c": 54, "d": 6}
    bounds = list(itertools.accumulate(remaining_blocks.values()))
    expected = []
    for slot in range(400):
        point = (slot + 1) * (math.sqrt(5) - 1) / 2 % 1
        source = "abcd"[bisect.bisect_right(bounds, point * 200)]
        remaining_blocks[source] -= 1
        if remaining_blocks[source] >= 0:
            expected.append((slot, source))
    assert (
        values(mix.spans.select("slot", "source").distinct(), "slot source") == expected
    )
    running_a_counts = itertools.accumulate(source == "a" for _, source in expected)
    assert all(
        abs(count - 0.525 * n_slots) < 3
        for n_slots, count in enumerate(running_a_counts, 1)
    )


def test_spans_fill_fixed_size_blocks_and_use_each_word_once_per_epoch(mix):
    block_offsets = defaultdict(list)
    word_indices = defaultdict(list)
    for span in mix.spans.collect():
        block_offsets[span.slot] += range(
            span.slot_offset, span.slot_offset + span.n_words
        )
        word_indices[span.doc_id, span.epoch] += range(
            span.first_word, span.first_word + span.n_words
        )
    assert all(
        sorted(offsets) == list(range(BLOCK_WORDS))
        for offsets in block_offsets.values()
    )
    assert all(
        sorted(indices) == list(range(len(indices)))
        for indices in word_indices.values()
    )


def test_sampling_depends_on_seed_not_partitioning(spark, docs, mix):
    weights_df = create_weights_df(spark, a=3, b=1, c=2, d=4)
    baseline = collect_multiset(count_sampled_words(mix))
    assert (
        collect_multiset(count_sampled_words(plan_mix(docs.repartition(5), weights_df)))
        == baseline
    )
    assert (
        collect_multiset(count_sampled_words(plan_mix(docs, weights_df, seed=1)))
        != baseline
    )


def test_materialise_repeats_whole_documents_by_sample_count(docs, mix):
    mixed_df = materialise_mix(docs, mix)
    repeats = {
        row.doc_id: int(row.taken / row.size + 0.5)
        for row in count_sampled_words(mix).collect()
    }
    assert collect_multiset(mixed_df) == Counter(
        {row: repeats[row[0]] for row in collect_multiset(docs)}
    )
    assert not any(
        node in get_executed_plan(mixed_df)
        for node in ("Python", "Arrow", "Cartesian", "Nested")
    )


def test_skips_unweighted_sources_and_respects_caps_when_data_is_exhausted(spark, docs):
    sampled_df = count_sampled_words(
        plan_mix(docs, create_weights_df(spark, a=0, b=1, c=None, absent=5))
    )
    assert all(
        row.taken == 3 * row.size * (row.source == "b") for row in sampled_df.collect()
    )


def test_edge_case_rows(odd_docs):
    weights_df = assign_cyclic_weights(odd_docs, (1, 2, 3))
    assert dict(weights_df.collect()) == {"": 1, "a": 2, "b": 3, "é": 1, None: 2}
    mix = plan_mix(odd_docs, weights_df)
    rows = count_sampled_words(mix).collect()
    sizes = Counter(
        (doc_id, len(split_on_whitespace(text)), source)
        for doc_id, text, source in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.size, row.source) for row in rows) == sizes
    assert sum(row.taken for row in rows) == sum(row.size for row in rows)
    assert all(row.taken == 3 * row.size for row in rows if row.source != "b")

    mixed_df = materialise_mix(odd_docs, mix)
    assert mixed_df.columns == odd_docs.columns
    assert mixed_df.filter("doc_id = 8 AND source = 'a'").count() == 6


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", "b")]])
def test_empty_or_blank_input(spark, rows):
    docs = documents(spark, rows)
    sampled_df = count_sampled_words(
        plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    )
    assert values(sampled_df, "size target taken") == [(0, 0.0, 0)] * len(rows)
