"""Tests for template decontamination, using synthetic word problems and an n-gram reference."""

import re

import pytest

from tests.llm.corpus import (
    collect_multiset,
    documents,
    create_df,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import values
from tiltbook.llm import decontamination
from tiltbook.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)

WALK_TEMPLATE = (
    "{a} walks {n} {unit} to the market and meets {b} there. If {b} walks {m} {unit} "
    "back with {a}, how much farther than {n} {unit} has {a} walked?"
)
SLOT_VALUES = {"a": "Tom", "b": "Ann", "n": 3, "m": 5, "unit": "miles"}
BENCHMARK_ITEMS = [
    (1, WALK_TEMPLATE.format(**SLOT_VALUES)),
    (2, "Who painted the old lighthouse green?"),
    (3, "Sort 4, 8, 15, 16, 23, 42, 7, 1, 9, 12, 77, 3, 5, 6."),
    (4, "Why not?"),
    (5, None),
    (6, ""),
]
ALTERNATE_SLOT_VALUES = {
    "a": "Mary Jane",
    "b": "Élodie",
    "n": "1,200.5",
    "m": 7,
    "unit": "km",
}
INCONSISTENT_SLOTS_TEXT = WALK_TEMPLATE.replace("has {a}", "has Zed").format(
    **ALTERNATE_SLOT_VALUES
)
CLEAN_RESULT = (False, None, None)
CASES = {
    "verbatim": (BENCHMARK_ITEMS[0][1], (True, 1, False)),
    "shouted": (BENCHMARK_ITEMS[0][1].upper().replace(" ", "!!\n"), (True, 1, False)),
    "other values": (WALK_TEMPLATE.format(**ALTERNATE_SLOT_VALUES), (True, 1, True)),
    "two versions": (
        f"{WALK_TEMPLATE.format(**ALTERNATE_SLOT_VALUES)} and {WALK_TEMPLATE.format(**SLOT_VALUES | {'n': 9})}",
        (True, 1, True),
    ),
    "a word put in": (
        WALK_TEMPLATE.replace("there.", "over there.").format(**ALTERNATE_SLOT_VALUES),
        (True, 1, True),
    ),
    "one name for two": (INCONSISTENT_SLOTS_TEXT, CLEAN_RESULT),
    "one number for two": (
        WALK_TEMPLATE.replace("than {n}", "than 8").format(**ALTERNATE_SLOT_VALUES),
        CLEAN_RESULT,
    ),
    "slots of other types": (
        WALK_TEMPLATE.format(a=1, b=2, n="Al", m="Bo", unit=3),
        CLEAN_RESULT,
    ),
    "a phrase only": ("so Tom walks 3 miles to the market and rests", CLEAN_RESULT),
    "short item": ("who painted the old lighthouse green", (True, 2, False)),
    "most of a short item": ("who painted the old lighthouse red", CLEAN_RESULT),
    "same figures": (BENCHMARK_ITEMS[2][1], (True, 3, False)),
    "other figures": ("Sort " + ", ".join(map(str, range(100, 130))), CLEAN_RESULT),
    "too short to tell": ("Why not?", CLEAN_RESULT),
}


def create_benchmark_df(spark, items):
    return create_df(spark, items, "item_id long, text string")


def collect_contamination_flags(
    spark, config=ContaminationConfig()
) -> dict[str, tuple]:
    texts = [f"{prose(1)}\n{text}\n{prose(2)}" for text, _ in CASES.values()]
    flagged_df = flag_contaminated(
        documents(spark, texts), create_benchmark_df(spark, BENCHMARK_ITEMS), config
    )
    rows = values(flagged_df, "doc_id contaminated item_id reparameterised")
    return {name: row[1:] for name, row in zip(CASES, rows, strict=True)}


@pytest.fixture(scope="module")
def verdicts(spark):
    return collect_contamination_flags(spark)


@pytest.mark.parametrize("name", CASES)
def test_contamination_flags(verdicts, name):
    assert verdicts[name] == CASES[name][1]


def test_max_conflicts_allows_inconsistent_slots(spark):
    assert collect_contamination_flags(spark, ContaminationConfig(max_conflicts=1))[
        "one name for two"
    ] == (True, 1, True)


def test_results_are_unchanged_when_benchmark_is_too_large_to_broadcast(
    spark, verdicts, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MOST_WINDOWS_BROADCAST", 0)
    monkeypatch.setattr(decontamination, "_MOST_KEYS_BROADCAST", 0)
    plan = get_executed_plan(
        flag_contaminated(
            documents(spark, [BENCHMARK_ITEMS[0][1]]),
            create_benchmark_df(spark, BENCHMARK_ITEMS),
        )
    )
    assert not any(
        operator in plan for operator in ("Broadcast", "Python", "Arrow", "Cartesian")
    )
    assert collect_contamination_flags(spark) == verdicts


def test_verbatim_leaks_match_ngram_reference(spark):
    items = [re.findall(r"\w+", prose(100 + i, 10 + 3 * i).lower()) for i in range(12)]
    excerpts = [" ".join(items[i % 12][i % 5 : i % 5 + 6 + i // 4]) for i in range(60)]
    texts = [
        f"{prose(i)} {excerpts[i]} zz {excerpts[i - 7]}".lower() for i in range(60)
    ]

    expected = []
    for doc_id, text in enumerate(texts):
        normalised_text = " ".join(["", *re.findall(r"\w+", text), ""])
        for item_id, item in enumerate(items):
            match_starts = [
                i
                for i in range(len(item) - 7)
                if f" {' '.join(item[i:][:8])} " in normalised_text
            ]
            num_covered = len(
                {start + offset for start in match_starts for offset in range(8)}
            )
            if num_covered >= 13 or num_covered / len(item) >= 0.6:
                expected.append((doc_id, item_id, num_covered / len(item)))
    benchmark_df = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert (
        values(
            find_benchmark_matches(documents(spark, texts), benchmark_df),
            "doc_id item_id share",
        )
        == expected
    )
    assert 20 < len(expected) < 100


def test_passage_shared_by_many_items_and_documents_avoids_join_explosion(spark):
    passage = prose(9999, 20).lower()
    benchmark_df = create_benchmark_df(
        spark, [(i, f"{passage} item {prose(i, 30 + i)}") for i in range(300)]
    )
    docs = documents(spark, [f"{prose(i, 5)} zz {passage} zz" for i in range(5000)])
    assert set(
        values(flag_contaminated(docs, benchmark_df), "contaminated item_id")
    ) == {(True, 0)}


def test_edge_case_rows(spark, odd_docs):
    passage = " ".join(prose(8).split()[20:50])
    benchmark_df = with_conflicting_columns(
        create_benchmark_df(spark, [(7, passage), (7, passage), (9, passage)])
    )
    flagged_df = flag_contaminated(odd_docs, benchmark_df)
    assert flagged_df.count() == odd_docs.count()
    assert values(flagged_df.filter("contaminated"), "doc_id item_id") == [
        (None, 7),
        (8, 7),
        (8, 7),
    ]
    clean_df = odd_docs.filter(~odd_docs.text.eqNullSafe(prose(8)))
    assert collect_multiset(
        drop_contaminated(odd_docs, create_benchmark_df(spark, [(None, passage)]))
    ) == collect_multiset(clean_df)


def test_empty_input(spark, odd_docs, no_docs):
    assert (
        flag_contaminated(
            no_docs, create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert collect_multiset(
        drop_contaminated(odd_docs, create_benchmark_df(spark, []))
    ) == collect_multiset(odd_docs)
