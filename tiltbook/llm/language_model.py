"""Train a log-bilinear language model on a whole corpus, and score documents with it.

The model is class-factored: ``P(word | context) = P(symbol | context) * P(word | symbol)``. The
most frequent words have dedicated symbols, and the rest are hashed into shared symbols by suffix.
The network predicts the first factor. The second comes from exact word counts, which stay in a
DataFrame of any size: tasks receive a bounded list of frequent words, and the remaining words are
looked up with a join.

Each task trains on its entire partition, and Spark averages the weights after each phase.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    pack_lists,
    split_batches,
    segment_sums,
    split_words,
    concat_ranges,
)
from tiltbook.llm.bilinear import Network
from tiltbook.llm.frames import cast_id_to_long, limit_arrow_batch_size, clean_text
from tiltbook.storage.scratch import cut_lineage, staged

# Words are never empty, so the empty string is the end-of-text token. Its symbol also pads contexts.
END = ""
SMOOTHING = 0.5
_ENDING_LETTERS = 2


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model sizes and training settings. None of them truncates the corpus or the vocabulary.

    ``symbols`` is the total number of symbols, of which ``endings`` are shared suffix buckets. Each
    of the ``phases`` is one epoch over all documents, regardless of corpus size. ``common_words``
    does not affect results as long as it is well above ``symbols``.
    """

    symbols: int = 1024
    endings: int = 256
    context: int = 2
    dimension: int = 15
    phases: int = 4
    learning_rate: float = 1.0
    common_words: int = 2**18
    seed: int = 0


@dataclass(frozen=True)
class SymbolVocabulary:
    """The words with dedicated symbols (``own``) and the smoothed count of each symbol (``mass``).

    Each suffix bucket reserves the mass of one unseen word.
    """

    own: pa.Array
    mass: np.ndarray

    @property
    def unigram(self) -> np.ndarray:
        """The smoothed unigram probability of each symbol."""
        return self.mass / self.mass.sum()

    def examples(
        self, tokens: TokenizedTexts, context_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context (the preceding symbols in its text) and its target symbol."""
        dedicated_ids = _lookup_indices(tokens.vocabulary, self.own)
        suffix_ids = len(self.own) + _get_suffix_buckets(
            tokens.vocabulary, len(self.mass) - len(self.own)
        )
        targets = np.where(dedicated_ids < 0, suffix_ids, dedicated_ids)[tokens.codes]
        lengths = np.diff(tokens.offsets)
        positions = concat_ranges(
            lengths_to_offsets(lengths + context_size)[:-1] + context_size, lengths
        )
        padded = np.zeros(positions[-1] + 1, targets.dtype)
        padded[positions] = targets
        return (
            np.column_stack(
                [padded[positions - lag] for lag in range(1, context_size + 1)]
            ),
            targets,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the ``counts`` of every ``word``, the most frequent words and the network."""

    counts: DataFrame
    common: pa.Table
    train_tokens: int
    distinct_tokens: int
    alphabet: SymbolVocabulary
    network: Network
    context: int


def train_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Train a language model on every token of ``docs``.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
    A null or empty text yields only that token, and duplicate rows are each counted. Empty input
    gives a model with an empty vocabulary. The weights depend on how the input is partitioned, but
    the counts do not.
    """
    texts = docs.select(clean_text())
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    with limit_arrow_batch_size(docs.sparkSession):
        counts = cut_lineage(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
    suffix_bucket = (
        F.crc32(F.right("word", F.lit(_ENDING_LETTERS))) % config.endings
    ).alias("ending")
    suffix_stats = counts.groupBy(suffix_bucket).agg(
        F.sum("count").alias("n"), F.count("*").alias("v")
    )
    suffix_stats = suffix_stats.toArrow()
    num_tokens, num_distinct = (
        pc.sum(suffix_stats[name], min_count=0).as_py() for name in "nv"
    )
    frequent_words = _get_most_frequent_words(counts, config.common_words)
    symbol_vocab = _build_symbol_vocabulary(
        frequent_words,
        suffix_stats,
        counts.filter(F.col("word") == END).toArrow(),
        config,
    )

    network = Network.untrained(
        len(symbol_vocab.mass), config.context, config.dimension, config.seed
    )
    for phase in range(config.phases):
        network = _train_phase(texts, network, symbol_vocab, config, phase)
    return LanguageModel(
        counts,
        frequent_words,
        num_tokens,
        num_distinct,
        symbol_vocab,
        network,
        config.context,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and two scores.

    ``score`` is the model's log10 probability of the whole text, including the end-of-text token.
    ``base_score`` is the log10 probability under the smoothed unigram counts alone. A null or empty
    text is scored as a single end-of-text token, and duplicate rows are each scored.
    """
    frequent_words = model.common
    symbol_vocab = model.alphabet
    network = model.network
    context_size = model.context

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.append(
            np.log10(frequent_words["count"].to_numpy() + SMOOTHING), 0
        )
        for batch in split_batches(batches):
            tokens = _tokenize(batch["text"])
            contexts, targets = symbol_vocab.examples(tokens, context_size)
            symbol_log_probs = network.log_probabilities(
                contexts, targets, symbol_vocab.unigram
            ) / math.log(10)
            word_indices = _lookup_indices(
                tokens.vocabulary, frequent_words["word"].combine_chunks()
            )[tokens.codes]
            rare_words = tokens.vocabulary.take(tokens.codes[word_indices < 0])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(tokens.offsets),
                    "n_rare": (
                        n_rare := segment_sums(word_indices < 0, tokens.offsets)
                    ),
                    "rare": pack_lists(rare_words, lengths_to_offsets(n_rare)),
                    "log_common": segment_sums(
                        log_counts[word_indices], tokens.offsets
                    ),
                    "log_symbols": segment_sums(symbol_log_probs, tokens.offsets),
                    "log_masses": segment_sums(
                        np.log10(symbol_vocab.mass)[targets], tokens.offsets
                    ),
                }
            )

    schema = """doc_id long, n_tokens long, n_rare long, rare array<string>,
        log_common double, log_symbols double, log_masses double"""
    partial_scores = docs.select(cast_id_to_long(), clean_text()).mapInArrow(
        score_batches, schema
    )
    log_total = math.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    with_row_ids = partial_scores.withColumn("row_no", F.monotonically_increasing_id())
    with limit_arrow_batch_size(docs.sparkSession), staged(
        with_row_ids
    ) as staged_scores:
        rare_word_stats = (
            staged_scores.select("row_no", F.explode("rare").alias("word"))
            .join(model.counts, "word")
            .groupBy("row_no")
            .agg(
                F.count("*").alias("n_seen"),
                F.expr(f"sum(log10(count + {SMOOTHING})) log_seen"),
            )
        )
        joined = staged_scores.join(rare_word_stats, "row_no", "left").fillna(
            0, ["n_seen", "log_seen"]
        )
        n_unseen = F.expr("n_rare - n_seen")
        log_word_counts = F.expr("log_common + log_seen") + n_unseen * math.log10(
            SMOOTHING
        )
        return cut_lineage(
            joined.select(
                "doc_id",
                "n_tokens",
                (F.col("n_tokens") - n_unseen).alias("n_known"),
                (log_word_counts - F.col("n_tokens") * log_total).alias("base_score"),
                (log_word_counts + F.expr("log_symbols - log_masses")).alias("score"),
            )
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return TokenizedTexts(
        vocabulary, codes, words.offsets + np.arange(len(words.offsets))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        tokens = _tokenize(batch["text"])
        yield pa.record_batch(
            {"word": tokens.vocabulary, "count": np.bincount(tokens.codes)}
        )


def _get_most_frequent_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` words by descending count, using a histogram to find the cutoff."""
    count_bin = F.floor(16 * F.log2("count"))
    histogram = counts.groupBy(count_bin.alias("level")).count().toArrow()
    histogram = histogram.sort_by([("level", "descending")])
    excluded_bins = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > max_words
    ]
    frequent_words = counts.filter(
        count_bin > int(excluded_bins.max(initial=-1))
    ).toArrow()
    return frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).combine_chunks()


def _build_symbol_vocabulary(
    frequent_words: pa.Table,
    suffix_stats: pa.Table,
    end: pa.Table,
    config: LanguageModelConfig,
) -> SymbolVocabulary:
    top_words = frequent_words.filter(pc.field("word") != END).slice(
        0, config.symbols - config.endings - 1
    )
    dedicated_words = pa.array([END, *top_words["word"].to_pylist()])
    dedicated_mass = (
        np.array([sum(end["count"].to_pylist()), *top_words["count"].to_pylist()])
        + SMOOTHING
    )
    smoothed_counts = (
        suffix_stats["n"].to_numpy() + SMOOTHING * suffix_stats["v"].to_numpy()
    )
    total_by_bucket = np.bincount(
        suffix_stats["ending"].to_numpy(), smoothed_counts, config.endings
    )
    dedicated_by_bucket = np.bincount(
        _get_suffix_buckets(dedicated_words, config.endings),
        dedicated_mass,
        config.endings,
    )
    return SymbolVocabulary(
        dedicated_words,
        np.concatenate(
            [
                dedicated_mass,
                np.maximum(total_by_bucket - dedicated_by_bucket, 0) + SMOOTHING,
            ]
        ),
    )


def _train_phase(
    texts: DataFrame,
    start: Network,
    symbol_vocab: SymbolVocabulary,
    config: LanguageModelConfig,
    phase: int,
) -> Network:
    """Train a copy of ``start`` on each partition and average the copies, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = start.with_weights(start.flat())
        num_tokens = 0
        rng = np.random.default_rng(
            [config.seed, phase, TaskContext.get().partitionId()]
        )
        learning_rate = config.learning_rate * (1 - phase / config.phases)
        for batch in split_batches(batches):
            contexts, targets = symbol_vocab.examples(
                _tokenize(batch["text"]), config.context
            )
            network.learn(contexts, targets, symbol_vocab.unigram, learning_rate, rng)
            num_tokens += len(targets)
        if num_tokens:
            weights = network.flat()
            weight_indices = np.arange(len(weights))
            token_counts = np.full(len(weights), float(num_tokens))
            yield pa.record_batch(
                {"cell": weight_indices, "weight": weights, "seen": token_counts}
            )

    partition_weights = texts.mapInArrow(
        train_partition, "cell long, weight float, seen double"
    )
    averaged = partition_weights.groupBy("cell").agg(
        F.expr("sum(weight * seen) / sum(seen) AS weight")
    )
    with limit_arrow_batch_size(texts.sparkSession):
        mean_weights = averaged.toArrow()
    return (
        start.with_weights(mean_weights.sort_by("cell")["weight"].to_numpy())
        if len(mean_weights)
        else start
    )


def _lookup_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def _get_suffix_buckets(words: pa.Array, count: int) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -_ENDING_LETTERS).dictionary_encode()
    bucket_ids = [
        zlib.crc32(suffix.encode()) % count
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(bucket_ids)[suffixes.indices.to_numpy()]
