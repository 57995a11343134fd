"""TF-IDF vectors of word shingles, with document frequencies counted over the whole corpus.

A corpus has about as many shingles as words, too many to shuffle as rows. Instead, distinct texts
are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its shingle counts and
sends them as packed arrays to buckets partitioned by hash range. Each bucket sums the counts and
returns the totals in request order. Even a very common shingle costs only one entry per block.
"""

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.llm.batches import (
    lengths_to_offsets,
    owners,
    pack_bytes,
    pack_lists,
    segment_sums,
    hash_shingles,
    split_words,
    unpack_bytes,
    unpack_lists,
)
from tiltbook.llm.frames import DIGEST_BYTES, clean_text

IdfFunction = Callable[[np.ndarray], np.ndarray]

_BLOCKS_PER_BUCKET = 2
# A bucket holds a few million shingles regardless of corpus size, so truncating hashes to six bytes
# gives a collision rate of about one in a hundred million.
_SHUFFLED_HASH_BYTES = 6
_VECTOR_SCHEMA = """node binary, shingles array<long>, length long,
    weights array<float>, total double, counts array<float>, total_count double"""


class _Postings(NamedTuple):
    """Per-text shingle counts in compressed sparse row (CSR) format.

    For ``offsets[i] <= j < offsets[i + 1]``, shingle ``keys[codes[j]]`` occurs ``counts[j]`` times
    in text ``i``.
    """

    keys: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def inverse_frequency(
    frequencies: np.ndarray, n_texts: int, floor: float
) -> np.ndarray:
    """Return the IDF ``1 + ln((1 + n_texts) / (1 + frequency))``, at least ``floor`` times its max.

    Without a floor, the more near-duplicates a page has, the less their shared shingles would weigh
    relative to their few edits, so the largest duplicate clusters would go undetected.
    """
    idf = 1 + np.log((1 + n_texts) / (1 + frequencies.astype(np.float64)))
    return np.maximum(idf, floor * (1 + np.log((1 + n_texts) / 2)))


def build_shared_shingle_vectors(
    docs: DataFrame,
    num_blocks: int,
    shingle_size: int,
    idf_fn: IdfFunction,
    min_shared: float,
) -> DataFrame:
    """Vectorise the distinct texts with at least ``min_shared`` of their weight in shared shingles.

    A shingle is ``shingle_size`` words long and is shared if it occurs in multiple distinct texts.
    Its weight is its term frequency times ``idf_fn`` of its document frequency over distinct texts.
    Each row has the text's digest as ``node``, its shared ``shingles``, their ``weights``, their
    number as ``length``, and the ``total`` weight of all its shingles. Shingles unique to one text
    affect similarity only through that total.

    ``counts`` and ``total_count`` are the equivalents without IDF weighting. A text is included if
    it meets ``min_shared`` under either weighting.
    """
    num_buckets = -(-num_blocks // _BLOCKS_PER_BUCKET)

    def request_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, texts in zip(batch["block"].to_pylist(), batch["texts"]):
                yield _build_frequency_requests(
                    block_id, _build_postings(texts.values, shingle_size), num_buckets
                )

    def vectorise_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        frequencies, _ = unpack_lists(responses.sort_by("bucket")["frequencies"])
        texts = block["texts"][0].values
        return _build_vectors(
            texts, _build_postings(texts, shingle_size), frequencies, idf_fn, min_shared
        )

    # Texts are deduplicated map-side before this shuffle, and both passes reuse its output.
    block_id = F.pmod(F.xxhash64(clean_text()), F.lit(num_blocks)).alias("block")
    text_blocks = docs.groupBy(block_id).agg(F.collect_set(clean_text()).alias("texts"))
    responses = (
        text_blocks.mapInArrow(
            request_frequencies,
            "block long, bucket long, keys binary, counts array<int>",
        )
        .groupBy("bucket")
        .applyInArrow(
            _build_frequency_responses,
            "block long, bucket long, frequencies array<float>",
        )
    )
    cogrouped = text_blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(vectorise_block, _VECTOR_SCHEMA)


def _build_postings(texts: pa.Array, shingle_size: int) -> _Postings:
    words = split_words(texts)
    word_hashes = words._replace(vocabulary=pc.utf8_lower(words.vocabulary)).hashes()
    shingle_hashes, offsets = hash_shingles(word_hashes, words.offsets, shingle_size)
    keys, codes = np.unique(shingle_hashes, return_inverse=True)
    pairs, counts = np.unique(owners(offsets) * len(keys) + codes, return_counts=True)
    posting_offsets = pairs.searchsorted(np.arange(len(texts) + 1) * len(keys))
    return _Postings(keys, pairs % len(keys), counts, posting_offsets)


def _build_frequency_requests(
    block_id: int, postings: _Postings, num_buckets: int
) -> pa.RecordBatch:
    """Return one row per bucket with the block's shingles in its hash range and their local counts."""
    key_buckets = (((postings.keys >> 32) * num_buckets) >> 32).astype(np.int64)
    bucket_ids, bucket_sizes = np.unique(key_buckets, return_counts=True)
    offsets = lengths_to_offsets(bucket_sizes)
    low_bytes = (
        postings.keys.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :_SHUFFLED_HASH_BYTES]
    )
    return pa.record_batch(
        {
            "block": np.full(len(bucket_ids), block_id),
            "bucket": bucket_ids,
            "keys": pack_bytes(low_bytes, offsets * _SHUFFLED_HASH_BYTES),
            "counts": pack_lists(np.bincount(postings.codes).astype(np.int32), offsets),
        }
    )


def _build_frequency_responses(questions: pa.Table) -> pa.Table:
    counts, offsets = unpack_lists(questions["counts"])
    keys = np.zeros((len(counts), 8), np.uint8)
    low_bytes, _ = unpack_bytes(questions["keys"].combine_chunks())
    keys[:, :_SHUFFLED_HASH_BYTES] = low_bytes.reshape(-1, _SHUFFLED_HASH_BYTES)
    _, codes = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    frequencies = np.bincount(codes, counts).astype(np.float32)[codes]
    return questions.select(["block", "bucket"]).append_column(
        "frequencies", pack_lists(frequencies, offsets)
    )


def _build_vectors(
    texts: pa.Array,
    postings: _Postings,
    frequencies: np.ndarray,
    idf_fn: IdfFunction,
    min_shared: float,
) -> pa.Table:
    weights = (postings.counts * idf_fn(frequencies)[postings.codes]).astype(np.float32)
    is_shared = (frequencies > 1)[postings.codes]
    total_weights = segment_sums(weights, postings.offsets)
    total_counts = segment_sums(postings.counts, postings.offsets)
    text_mask = (
        segment_sums(weights * is_shared, postings.offsets)
        >= min_shared * total_weights
    )
    text_mask |= (
        segment_sums(postings.counts * is_shared, postings.offsets)
        >= min_shared * total_counts
    )
    posting_mask = is_shared & text_mask[owners(postings.offsets)]
    lengths = segment_sums(posting_mask, postings.offsets)[text_mask]
    text_bytes = texts.filter(text_mask).cast(pa.large_binary()).to_pylist()
    digests = [hashlib.sha256(text).digest()[:DIGEST_BYTES] for text in text_bytes]
    keys = postings.keys[postings.codes[posting_mask]].view(np.int64)
    return pa.table(
        {
            "node": pa.array(digests, pa.binary()),
            "shingles": pack_lists(keys, lengths_to_offsets(lengths)),
            "length": lengths,
            "weights": pack_lists(weights[posting_mask], lengths_to_offsets(lengths)),
            "total": total_weights[text_mask],
            "counts": pack_lists(
                postings.counts[posting_mask].astype(np.float32),
                lengths_to_offsets(lengths),
            ),
            "total_count": total_counts[text_mask].astype(np.float64),
        }
    )
