"""Array views of the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# A task's working arrays are some twenty times the size of the text that it has in hand.
TARGET_BATCH_BYTES = 4 * 2**20


class TokenizedTexts(NamedTuple):
    """The words of many texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    Whatever depends on a word alone is worked out once for the vocabulary and then looked up.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each running word."""
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxh3_64_intdigest, spellings), np.uint64)[self.codes]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds about ``PIECE_BYTES`` of ``text``."""
    for batch in batches:
        for first, last in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), TARGET_BATCH_BYTES
        ):
            yield batch.slice(first, last - first)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Consecutive index ranges whose sizes, not counting the last of each, stay under ``limit``."""
    firsts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*firsts.tolist(), len(sizes)])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts, none of them null, at ASCII white space."""
    return dictionary_encode_words(pc.ascii_split_whitespace(texts))


def dictionary_encode_words(parts: pa.ListArray) -> TokenizedTexts:
    """Dictionary-code lists of strings, leaving out the empty strings."""
    strings = parts.flatten()
    filled = pc.greater(pc.binary_length(strings), 0)
    gaps = np.flatnonzero(~filled.to_numpy(zero_copy_only=False))
    offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
    found = (strings.filter(filled) if gaps.size else strings).dictionary_encode()
    return TokenizedTexts(
        found.dictionary, found.indices.to_numpy(), offsets - gaps.searchsorted(offsets)
    )


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column end to end, and the offsets of its rows."""
    lengths = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The inverse of ``unpack_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column end to end, and the offsets of its rows."""
    wide = strings.cast(pa.large_binary())
    _, bounds, data = wide.buffers()
    offsets = np.frombuffer(bounds, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``unpack_bytes``, as a binary column."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each segment starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """The number of the segment that each value lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment, in 64 bits. An empty segment sums to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``width`` words, and their offsets. A shorter text is one run."""
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = hashes
    runs = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(width):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs += padded[step : step + len(runs)]
    counts = np.maximum(lengths - width + 1, 1)
    return mix_bits(
        runs[concat_ranges(padded_offsets[:-1], counts)]
    ), lengths_to_offsets(counts)
