"""Count greedy WordPiece tokens in linear time without materialising them.

Implements the LinMaxMatch automaton of Song et al., "Fast WordPiece Tokenization" (EMNLP 2021),
except that each failure link stores only the number of pieces it pops.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tiltbook.llm.batches import split_batches, segment_sums, split_words
from tiltbook.llm.frames import cast_id_to_long, clean_text

CONTINUATION_PREFIX = "##"
_WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# The trie has separate roots for word-initial pieces and continuation pieces.
_FIRST, _LATER, _STUCK = 0, 1, -1


class WordPieceAutomaton:
    """Vocabulary trie with failure links for longest-match tokenization without backtracking."""

    def __init__(self, vocabulary: Iterable[str]):
        """Build the automaton. Pieces prefixed with ``##`` continue a word; all others start one."""
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self._links = [_STUCK] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_FIRST, _LATER])
        while queue:
            parent = queue.popleft()
            for char, node in self._children[parent].items():
                failure = (
                    (_LATER, 1)
                    if node in terminal_nodes
                    else self._failure(parent, char)
                )
                self._links[node], self._popped[node] = failure
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching cannot tokenize it."""
        children = self._children
        failure_links = self._links
        pop_counts = self._popped
        node, count = _FIRST, 0
        for char in word:
            while char not in children[node]:
                count += pop_counts[node]
                node = failure_links[node]
                if node == _STUCK:
                    return 0
            node = children[node][char]
        while node > _LATER:
            count += pop_counts[node]
            node = failure_links[node]
        return 0 if node == _STUCK else count

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _LATER if is_continuation else _FIRST
        for char in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _failure(self, parent: int, char: str) -> tuple[int, int]:
        """Follow failure links from ``parent`` until ``char`` matches; return the link and pop count."""
        node = self._links[parent]
        count = self._popped[parent]
        while node != _STUCK and char not in self._children[node]:
            node, count = self._links[node], count + self._popped[node]
        return (_STUCK, 0) if node == _STUCK else (self._children[node][char], count)


def read_word_pieces(path: str) -> list[str]:
    """Read a vocabulary from a WordPiece file (one piece per line) or a SentencePiece ``.model``.

    SentencePiece marks word-initial pieces rather than continuation pieces, so its markers are
    converted. It also allows any single character to start a word, which is preserved here.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(len(model)):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        pieces.add(
            piece[1:]
            if piece.startswith(_WORD_START_MARKER)
            else CONTINUATION_PREFIX + piece
        )
        if len(piece) == 1:
            pieces.add(piece)
    return sorted(
        piece for piece in pieces if piece and _WORD_START_MARKER not in piece
    )


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. Null and empty texts have zero counts, and duplicate rows are kept.
    """
    automaton = WordPieceAutomaton(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
            piece_counts = np.fromiter(map(automaton.count, distinct_words), np.int64)[
                words.codes
            ]
            unknown_counts = segment_sums(piece_counts == 0, words.offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.offsets),
                    "n_tokens": segment_sums(piece_counts, words.offsets)
                    + unknown_counts,
                    "n_unknown": unknown_counts,
                }
            )

    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return docs.select(cast_id_to_long(), clean_text()).mapInArrow(
        count_partition, schema
    )
