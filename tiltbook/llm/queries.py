"""Predefined ``(spark, data_dir)`` queries that apply each operator to a full corpus table."""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltbook.llm import (
    decontamination,
    minhash,
    mixing,
    quality,
    sharding,
    token_files,
)
from tiltbook.llm.batches import unpack_lists
from tiltbook.llm.embedding_dedup import cluster_embeddings
from tiltbook.llm.frames import digest, limit_arrow_batch_size, clean_text
from tiltbook.llm.identifiers import PII_DETECTORS
from tiltbook.llm.language_model import score_texts, train_language_model
from tiltbook.llm.sanitisation import TERM_KIND, find_personal_data
from tiltbook.llm.tables import read_corpus_table
from tiltbook.llm.token_counts import count_tokens, read_word_pieces
from tiltbook.storage.scratch import cut_lineage, new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 8
WORD_PIECE_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_ID = 2
QUALITY_THRESHOLD = 0.3
# Documents are assigned to folds by id hash. Each model is evaluated on a held-out fold.
FOLDS = 5
QUALITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return minhash.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2, 3."""
    return mixing.count_sampled_words(
        plan_default_mix(read_corpus_table(spark, data_dir, "documents"))
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    vocabulary = read_word_pieces(_get_tokenizer_path(WORD_PIECE_FILE, tokenizer_dir))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(clean_text()).cast("long") + 1).alias("size"),
        F.crc32(clean_text()).alias("text_crc32"),
        digest(clean_text()).alias("text_digest"),
    )
    assignments = sharding.assign_shards(
        doc_metadata, NUM_SHARDS, F.col("size"), F.col("text_digest"), F.col("doc_id")
    )
    return assignments.selectExpr(
        *("doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot"),
        "int(NULL) AS grown_shard",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges, component and keep flag at a cosine similarity of 0.9."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, and all spans to redact."""

    def serialise_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = [detector.kind for detector in PII_DETECTORS]
    identifiers_expr = serialise_spans(f"filter(spans, s -> s.kind != '{TERM_KIND}')")
    return find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({identifiers_expr}, 256) AS base_sha256",
        f"{serialise_spans('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the test fold's labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.score_quality(
        docs, fit_default_quality_model(docs, data_dir)
    ).select(
        "doc_id",
        _is_in_fold(QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return write_and_checksum_tokens(docs, new_scratch_path(spark, "tokens"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with altered numbers, names or units."""
    return decontamination.flag_contaminated(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on all but the test fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~_is_in_fold(LANGUAGE_TEST_FOLD)))
    return score_texts(docs, model).select(
        "doc_id",
        _is_in_fold(LANGUAGE_TEST_FOLD).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def fit_default_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Fit a quality model using documents labelled as good outside the test fold as positives."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    trusted = labels.filter((F.col("quality") == 1) & ~_is_in_fold(QUALITY_TEST_FOLD))
    return quality.fit_quality_model(docs, trusted)


def plan_default_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix weighted by ``SOURCE_WEIGHTS``, capped at three epochs."""
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def write_and_checksum_tokens(
    docs: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a new ``output_dir``; read back each document's offset, length and CRC."""
    spark = docs.sparkSession
    tokenizer_file = _get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(
        docs, output_dir, tokenizer_file, EOS_ID, by_word=True
    )

    @F.arrow_udf("long")
    def checksum(token_ids: pa.Array) -> pa.Array:
        values, offsets = unpack_lists(token_ids)
        checksums = [
            zlib.crc32(values[start:end].astype("<u4"))
            for start, end in pairwise(offsets)
        ]
        return pa.array(checksums, pa.int64())

    tokens_df = token_files.read_token_files(spark, output_dir)
    summary_df = tokens_df.select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )
    with limit_arrow_batch_size(spark):
        return cut_lineage(summary_df)


def _is_in_fold(fold: int) -> Column:
    """Return whether a document is in ``fold``. Documents with a null id are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
