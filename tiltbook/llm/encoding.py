"""Encode a batch of texts with the tokenizers library."""

from itertools import cycle, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tiltbook.llm.batches import (
    lengths_to_offsets,
    pack_bytes,
    split_words,
    unpack_bytes,
)

_TOKEN_ID_DTYPE = np.dtype("<i4")
_MAX_CACHE_BYTES = 48 * 2**20
_MAX_CHUNKS = 256
_WORDS_PER_CALL = 512
_WHITESPACE_PROBE = " One  two,\tthree\r\n4 5.\x0b\x0csix "

# A plain word consists of Latin-1 letters and at most one trailing punctuation mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_TRAILING_PUNCTUATION = ".,"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_TRAILING_PUNCTUATION}]?$"


class TextEncoder:
    """Encodes texts, whole or word by word, into a flat array of token ids and per-text offsets."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = str.maketrans(
            {letter: self._prepared(letter) for letter in _LETTERS}
        )
        self._tokenize = self._tokenizer.model.tokenize
        self._marks = {
            mark: self._tokenize(self._prepared(mark)) for mark in _TRAILING_PUNCTUATION
        }
        self._for_plain_words = (
            self._by_model if self._model_suffices() else self._by_tokenizer
        )
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text as a whole."""
        encoded = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids,
                _TOKEN_ID_DTYPE,
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode word by word, tokenizing only the words missing from a size-limited cache."""
        words = split_words(texts.cast(pa.string()))
        codes = pc.index_in(self._known["word"], words.vocabulary)
        cache_hits = pa.table({"code": codes, "ids": self._known["ids"]}).drop_null()
        missing_codes = np.delete(
            np.arange(len(words.vocabulary), dtype=np.int32), cache_hits["code"]
        )
        new_entries = self._learn(
            pa.table(
                {"code": missing_codes, "word": words.vocabulary.take(missing_codes)}
            )
        )
        if self._known.nbytes < _MAX_CACHE_BYTES:
            self._remember(new_entries.drop_columns("code"))
        ids = pa.concat_tables([cache_hits, new_entries.drop_columns("word")]).sort_by(
            "code"
        )["ids"]
        data, word_offsets = unpack_bytes(ids.combine_chunks().take(words.codes))
        return (
            data.view(_TOKEN_ID_DTYPE),
            word_offsets[words.offsets] // _TOKEN_ID_DTYPE.itemsize,
        )

    def drops_white_space(self) -> bool:
        """Check that ``by_word`` and ``by_text`` return the same ids for mixed whitespace."""
        probe = pa.array([_WHITESPACE_PROBE])
        return np.array_equal(self.by_word(probe)[0], self.by_text(probe)[0])

    def _learn(self, words: pa.Table) -> pa.Table:
        """Append each word's token ``ids`` as a binary column. Row order is not preserved."""
        is_plain = pc.match_substring_regex(words["word"], _PLAIN_WORD_PATTERN)
        plain_words = words.filter(is_plain)
        other_words = words.filter(pc.invert(is_plain))
        id_chunks = [
            encode(batch["word"].to_numpy(zero_copy_only=False).tolist())
            for encode, subset in (
                (self._for_plain_words, plain_words),
                (self._by_tokenizer, other_words),
            )
            for batch in subset.to_batches(_WORDS_PER_CALL)
        ]
        ids = pa.chunked_array(id_chunks, pa.binary())
        return pa.concat_tables([plain_words, other_words]).append_column("ids", ids)

    def _remember(self, words: pa.Table) -> None:
        self._known = pa.concat_tables([self._known, words.combine_chunks()])
        if self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()

    def _by_tokenizer(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pack_bytes(
            np.array(encoding.ids, _TOKEN_ID_DTYPE), offsets * _TOKEN_ID_DTYPE.itemsize
        )

    def _by_model(self, words: list[str]) -> pa.Array:
        """Encode plain words, replacing slow normalisation and pre-tokenization with a lookup."""
        tokenize = self._tokenize
        translation_table = self._spellings
        punctuation_tokens = self._marks
        tokens = [
            tokenize(word.rstrip(_TRAILING_PUNCTUATION).translate(translation_table))
            + punctuation_tokens.get(word[-1], [])
            for word in words
        ]
        ids = np.array(
            [token.id for word_tokens in tokens for token in word_tokens],
            _TOKEN_ID_DTYPE,
        )
        return pack_bytes(
            ids, lengths_to_offsets(list(map(len, tokens))) * _TOKEN_ID_DTYPE.itemsize
        )

    def _model_suffices(self) -> bool:
        """Check whether the ``_by_model`` fast path is safe to use.

        It must match the full tokenizer on all letter pairs, and no added token may consist solely
        of plain-word characters.
        """
        probes = zip(
            product(_LETTERS, repeat=2), cycle(["", *_TRAILING_PUNCTUATION, "ing"])
        )
        words = [first + second + suffix for (first, second), suffix in probes]
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            set(token.content) <= {*_LETTERS, *_TRAILING_PUNCTUATION}
            for token in added_tokens
        ):
            return False
        return self._by_model(words).equals(self._by_tokenizer(words))

    def _prepared(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to ``text``."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        return text
