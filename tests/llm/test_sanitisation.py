"""Tests for sanitisation against reference regexes and hand-computed counts.

All addresses, numbers, names and diagnoses in this file are fictitious.
"""

import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_multiset,
    documents,
    create_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import values
from tiltbook.llm import queries, sanitisation
from tiltbook.llm.identifiers import PII_DETECTORS, find_mentions, build_phrase_detector
from tiltbook.llm.sanitisation import (
    RedactionConfig,
    find_disclosing_terms,
    find_personal_data,
    sanitise,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple[int, int, str]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(char) for char in reversed(candidate) if char.isdigit()]
        luhn_sum = sum(
            int(c) for i, digit in enumerate(digits) for c in str(digit * (1 + i % 2))
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (*match.span(), kind)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


_FRAGMENTS = [
    *"a@.+- (0é",
    "255",
    "256",
    "1.2",
    "a@b.c",
    "+1 555",
    "0000",
    "4111 1111 1111 1111",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join))
def test_detectors_and_prefilters_find_all_reference_matches(text):
    expected = find_reference_spans(text)
    assert [mention[:3] for mention in find_mentions(text, PII_DETECTORS)] == expected
    prefilters = {detector.kind: detector.clue for detector in PII_DETECTORS}
    assert all(re.search(prefilters[kind], text) for *_, kind in expected)


def test_long_character_runs_scan_in_linear_time():
    text = " ".join(
        ["a" * 10**6, "7" * 10**6 + ".1.1.1", "a@" * 10**5, "x@example.org"]
    )
    assert [mention.kind for mention in find_mentions(text, PII_DETECTORS)] == ["email"]


@pytest.fixture(scope="module")
def letters(spark):
    texts_with_email = [
        f"😀 Quillon of Varnhold, dear friend {suffix}: q@example.org"
        for suffix in "abcd"
    ]
    other_texts = [
        "Quillon wrote again",
        *["Only here does Yarrow stand with 10.0.0.7"] * 5,
        "Call +1 4111 1111 1117 or 10.0.0.1@example.org, dear friend",
        *(f"dear friend of {prose(seed, 20)}" for seed in range(200)),
    ]
    return documents(spark, [*texts_with_email, *other_texts])


def test_redacts_disclosing_terms_and_keeps_common_terms(letters):
    texts = dict(values(sanitise(letters), "doc_id text"))
    assert texts[0] == "😀 [REMOVED] of [REMOVED], dear friend a: [EMAIL]"
    assert texts[4] == "[REMOVED] wrote again"
    assert texts[5] == "Only here does Yarrow stand with [IP]"
    assert texts[10] == "Call [PHONE] or [EMAIL], dear friend"
    assert texts[11] == f"dear friend of {prose(0, 20)}"


def test_spans_use_code_point_offsets_and_may_overlap_across_kinds(letters):
    rows = find_personal_data(letters).collect()
    spans = {row.doc_id: [span[:3] for span in row.spans] for row in rows}
    assert spans[0] == [(2, 9, "term"), (13, 21, "term"), (38, 51, "email")]
    assert spans[10] == [(5, 22, "phone"), (26, 46, "email"), (26, 34, "ip")]


@pytest.mark.parametrize("broadcast", [True, False])
def test_flags_terms_in_texts_without_the_entity(
    spark, tmp_path, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(sanitisation, "_MOST_BROADCAST_TERMS", 0)
    texts_with_email = [
        f"quillon@example.org is Quillon {suffix}" for suffix in "abcdefgh"
    ]
    texts_without_email = ["😀 QUILLON, not Quillons: é quillon"] * 2
    docs = documents(
        spark,
        [*texts_with_email, *texts_without_email, *(f"it is {i}" for i in range(200))],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = values(queries.personal_data(spark, str(tmp_path)), "doc_id spans")
    expected = ["email:0:19,term:23:30"] * 8 + ["term:2:9,term:27:34"] * 2 + [""] * 200
    assert [spans for _, spans in rows] == expected


def test_redaction_can_be_limited_to_texts_with_entities(letters):
    texts = dict(
        values(sanitise(letters, RedactionConfig(everywhere=False)), "doc_id text")
    )
    assert texts[0] == "😀 [REMOVED] of [REMOVED], dear friend a: [EMAIL]"
    assert texts[4] == "Quillon wrote again"


def test_generalisation_skips_broader_terms_that_also_disclose(spark, letters):
    broader_terms = [("Quillon", ["Varnhold", "someone"]), ("varnhold", None)]
    taxonomy_df = create_df(spark, broader_terms, "term string, broader array<string>")
    redacted_df = sanitise(letters, RedactionConfig(everywhere=True), taxonomy_df)
    texts = dict(values(redacted_df, "doc_id text"))
    assert texts[1] == "😀 someone of [REMOVED], dear friend b: [EMAIL]"
    assert texts[4] == "someone wrote again"


def test_disclosure_scores_match_pointwise_mutual_information(spark):
    rng = random.Random(3)
    diagnoses = ["grey fever", "moon pox", "lung rust"]
    records = []
    for _ in range(300):
        entities = [entity for entity in diagnoses if rng.random() < 0.06]
        correlated_terms = [
            f"{entity[:4]}{rng.randrange(4)}" for entity in entities for _ in range(2)
        ]
        noise_terms = [f"{rng.choice(diagnoses)[:4]}{rng.randrange(8)}"] * (
            rng.random() < 0.3
        )
        records.append(
            (
                tuple(entities),
                (*correlated_terms, *noise_terms, *rng.sample("abcdefghijklmnop", 4)),
            )
        )
    records += records[:40]

    entity_counts = Counter(entity for entities, _ in records for entity in entities)
    term_counts = Counter(term for _, terms in records for term in set(terms))
    pair_counts, distinct_text_counts = (
        Counter(
            (entity, term)
            for entities, terms in corpus
            for entity in entities
            for term in set(terms)
        )
        for corpus in (records, set(records))
    )
    expected = {}
    for (entity, term), pair_count in pair_counts.items():
        prior = entity_counts[entity] / len(records)
        normalised_pmi = math.log(pair_count / term_counts[term] / prior) / -math.log(
            prior
        )
        if normalised_pmi >= 0.85 and distinct_text_counts[entity, term] >= 3:
            expected[term] = max(normalised_pmi, expected.get(term, 0))

    docs = documents(
        spark, [", ".join([*entities, *terms]).title() for entities, terms in records]
    )
    config = RedactionConfig(
        [build_phrase_detector("diagnosis", diagnoses)], threshold=0.85
    )
    assert dict(find_disclosing_terms(docs, config).collect()) == pytest.approx(
        expected
    )
    assert 3 < len(expected) < 12


def test_entity_in_every_text_has_no_disclosing_terms(spark):
    docs = documents(spark, [f"note {suffix} from a@example.org" for suffix in "abcd"])
    assert find_disclosing_terms(docs).collect() == []


def test_edge_case_rows(spark, no_docs):
    def make_docs_with_address(address: str):
        extra_rows = [
            (doc_id, f"{prose(1, 30_000)} {address}", None) for doc_id in (None, 8, 8)
        ]
        return with_conflicting_columns(
            documents(spark, [*make_edge_case_rows(), *extra_rows]).drop("n_chars")
        )

    docs = make_docs_with_address("z@example.org")
    assert collect_multiset(sanitise(docs)) == collect_multiset(
        make_docs_with_address("[EMAIL]")
    )
    assert Counter(len(row.spans) for row in find_personal_data(docs).collect()) == {
        0: 14,
        1: 3,
    }
    assert find_personal_data(no_docs).collect() == []
