"""Tests for the WordPiece counting automaton against greedy matching and the tokenizers library."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    split_on_whitespace,
)
from tests.support import values
from tiltbook.llm.token_counts import WordPieceAutomaton, count_tokens, read_word_pieces


def count_tokens_greedy(word: str, vocabulary: set[str]) -> int:
    max_piece_len = max(map(len, vocabulary), default=0)
    start = count = 0
    while start < len(word):
        ends = range(min(len(word), start + max_piece_len), start, -1)
        end = next(
            (end for end in ends if "##" * (start > 0) + word[start:end] in vocabulary),
            None,
        )
        if end is None:
            return 0
        start, count = end, count + 1
    return count


_VOCABULARY_STRATEGY = st.sets(st.text("abé", min_size=1, max_size=5), max_size=15)


@settings(max_examples=500, deadline=None, database=None)
@given(
    _VOCABULARY_STRATEGY,
    _VOCABULARY_STRATEGY,
    st.booleans(),
    st.text("abé", max_size=25),
)
def test_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, include_letters, word
):
    letters = set("abé" * include_letters)
    vocabulary = (
        initial_pieces
        | letters
        | {f"##{piece}" for piece in continuation_pieces | letters}
    )
    assert WordPieceAutomaton(vocabulary).count(word) == count_tokens_greedy(
        word, vocabulary
    )


def test_failed_long_match_emits_multiple_pieces():
    automaton = WordPieceAutomaton(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz", "#", "###"]
    )
    expected = {"abcdz": 4, "abcdy": 3, "abcdx": 1, "abcd": 0, "b": 0, "##b": 3}
    assert {word: automaton.count(word) for word in expected} == expected


def test_document_token_counts_match_wordpiece_model(spark, tokenizer_dir):
    vocabulary = read_word_pieces(str(tokenizer_dir / "piece_bpe_32k.model"))
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])}
    )
    texts = [
        *map(prose, range(30)),
        "Unbelievably, naïve tokenisers ᚠᚢᚦ cost $1,024.50!",
    ]
    counts_df = count_tokens(documents(spark, texts), vocabulary)
    expected = [
        sum(len(model.tokenize(word)) for word in split_on_whitespace(text))
        for text in texts
    ]
    assert values(counts_df, "doc_id n_tokens") == list(enumerate(expected))
    assert "Exchange" not in get_executed_plan(counts_df)


def test_edge_case_rows(odd_docs, no_docs, tmp_path):
    vocabulary = {"x", "##xxx", "##x", "word", "ba", "##ba", "##."}
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary))

    def build_expected_row(doc_id, text, _):
        counts = [
            count_tokens_greedy(word, vocabulary) for word in split_on_whitespace(text)
        ]
        return doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0)

    counts_df = count_tokens(odd_docs, read_word_pieces(str(tmp_path / "vocab.txt")))
    assert collect_multiset(counts_df) == Counter(
        build_expected_row(*row) for row in make_edge_case_rows()
    )
    assert count_tokens(no_docs, vocabulary).collect() == []
