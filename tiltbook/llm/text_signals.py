"""Document-level text quality features for any language with whitespace-delimited words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiltbook.llm.batches import (
    dictionary_encode_words,
    owners,
    segment_sums,
    hash_shingles,
    split_words,
    unpack_bytes,
)

_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": _PUNCTUATION,
    "exclamations": "!?",
    "symbols": "".join(sorted(set(string.punctuation) - set(_PUNCTUATION + "!?"))),
    "line_ends": "\n",
}
# Unigram and bigram repetition grows with text length, so it is counted within fixed-size segments.
# This makes a book score like a chapter, even though the trusted reference texts include no books.
_SEGMENT_WORDS = 1000

# All features except the last are fractions, square-root transformed to spread out small values.
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "words_without_letters",
    "doubled_words",
    "repeated_1_grams",
    "repeated_2_grams",
    "repeated_5_grams",
    "repeated_lines",
    "log_words",
)


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order."""
    words = split_words(texts)
    hashes, offsets = words.hashes(), words.offsets
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    trimmed = pc.ascii_trim(words.vocabulary, string.punctuation + string.digits)
    has_no_letters = pc.binary_length(trimmed).to_numpy() == 0
    repeats_previous = np.diff(words.codes, prepend=-1) == 0
    repeats_previous[offsets[offsets < len(repeats_previous)]] = False
    lines = dictionary_encode_words(pc.split_pattern(texts, "\n"))
    fractions = [
        *_byte_class_fractions(texts),
        *(
            _flagged_fraction(mask[words.codes], offsets)
            for mask in (lengths <= 3, lengths >= 20, has_no_letters)
        ),
        _flagged_fraction(repeats_previous, offsets),
        _duplicate_fraction(hashes, offsets, _SEGMENT_WORDS),
        _duplicate_fraction(*hash_shingles(hashes, offsets, 2), _SEGMENT_WORDS),
        _duplicate_fraction(*hash_shingles(hashes, offsets, 5)),
        _duplicate_fraction(lines.hashes(), lines.offsets),
    ]
    log_words = np.log1p(np.minimum(np.diff(offsets), _SEGMENT_WORDS))
    return np.column_stack([*np.sqrt(fractions), log_words]).astype(np.float32)


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    data, offsets = unpack_bytes(texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES.values(), 1):
        class_lookup[list(chars.encode())] = class_id
    match_positions = np.flatnonzero(class_lookup[data])
    text_indices = owners(match_positions.searchsorted(offsets))
    bin_indices = (class_lookup[data[match_positions]].astype(np.int64) - 1) * len(
        texts
    ) + text_indices
    counts = np.bincount(bin_indices, minlength=len(_BYTE_CLASSES) * len(texts))
    return counts.reshape(len(_BYTE_CLASSES), -1) / np.maximum(np.diff(offsets), 1)


def _flagged_fraction(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(flags, offsets) / np.maximum(np.diff(offsets), 1)


def _duplicate_fraction(
    hashes: np.ndarray, offsets: np.ndarray, segment_size: int = 2**62
) -> np.ndarray:
    """Return the fraction of each text's items that duplicate an earlier item in the same segment."""
    positions = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    segment_ids = np.cumsum(positions % segment_size == 0, dtype=np.uint64)
    segment_bits = int(segment_ids.max(initial=1)).bit_length()
    keys = np.sort(segment_ids << (64 - segment_bits) | hashes >> segment_bits)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[1:] = keys[1:] == keys[:-1]
    return _flagged_fraction(is_duplicate, offsets)
