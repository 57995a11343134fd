"""Tests for the predefined corpus queries and the pipeline, on sample and edge-case tables."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_multiset,
    documents,
    replace_random_words,
    create_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_language_model import compute_unigram_scores
from tests.llm.test_minhash import brute_force_clusters
from tests.llm.test_quality import good, junk
from tests.llm.test_sanitisation import REFERENCE_PATTERNS, find_reference_spans
from tests.llm.test_token_files import make_reference_encoder
from tests.support import values
from tiltbook.llm import queries
from tiltbook.llm.tables import SCHEMAS
from tiltbook.llm.token_files import read_token_files
from tiltbook.storage.editions import get_current_version_path


@pytest.fixture(scope="module")
def texts(medium_dir) -> list[str]:
    table = pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id")
    assert table["doc_id"].to_pylist() == list(range(len(table)))
    return table["text"].to_pylist()


def collect_sorted(df) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def get_fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


def test_near_duplicates(spark, small_dir):
    small_texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = collect_sorted(queries.near_duplicates(spark, small_dir))
    assert [row.class_id for row in rows] == brute_force_clusters(small_texts)


def test_source_mix(spark, medium_dir, texts):
    rows = collect_sorted(queries.source_mix(spark, medium_dir))
    assert [row.size for row in rows] == [len(text.split()) for text in texts]
    sources = sorted({row.source for row in rows})
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    size_per_weight = sum(row.size for row in rows) / sum(weights.values())
    for source, weight in weights.items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].target == pytest.approx(weight * size_per_weight)
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=0.5
        )


def test_balanced_shards(spark, medium_dir, texts):
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row, text in zip(
        collect_sorted(queries.balanced_shards(spark, medium_dir)), texts, strict=True
    ):
        assert (row.size, row.text_crc32) == (
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
        )
        assert (row.law, row.grown_shard) == ("bytes", None)
        shard_sizes[row.shard] += row.size
        shards_by_text[text].add(row.shard)
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.1 * min(shard_sizes.values())
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_personal_data(spark, medium_dir, texts):
    for row, text in zip(
        collect_sorted(queries.personal_data(spark, medium_dir)), texts, strict=True
    ):
        base_spans = [
            f"{kind}:{start}:{end}" for start, end, kind in find_reference_spans(text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(kind in span for span in base_spans) for kind in REFERENCE_PATTERNS
        )
        assert [
            span for span in row.spans.split(",") if span and "term" not in span
        ] == base_spans


def test_quality_scores(spark, medium_dir):
    rows = collect_sorted(queries.quality_scores(spark, medium_dir))
    assert all(row.held_out == (get_fold(row.doc_id) == 0) for row in rows)
    correct_by_label = defaultdict(list)
    for label in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist():
        if (row := rows[label["doc_id"]]).held_out:
            correct_by_label[label["quality"]].append(row.predicted == label["quality"])
    assert np.mean(correct_by_label[1]) > 0.98 and np.mean(correct_by_label[0]) > 0.9


def test_token_id_files(spark, medium_dir, texts, tokenizer_dir):
    encode = make_reference_encoder(str(tokenizer_dir / queries.TOKENIZER_FILE))
    offset = 0
    for row, text in zip(
        collect_sorted(queries.token_id_files(spark, medium_dir)), texts, strict=True
    ):
        token_ids = np.array(encode(text), "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (
            offset,
            len(token_ids),
            zlib.crc32(token_ids),
        )
        offset += len(token_ids)


def test_benchmark_leaks(spark, medium_dir, texts):
    items = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    expected = [any(item.upper() in text.upper() for item in items) for text in texts]
    rows = collect_sorted(queries.benchmark_leaks(spark, medium_dir))
    assert [row.contaminated for row in rows] == expected and any(expected)


def test_language_model_scores(spark, medium_dir, texts):
    rows = collect_sorted(queries.language_model_scores(spark, medium_dir))
    train_texts = [text for doc_id, text in enumerate(texts) if get_fold(doc_id) != 1]
    actual = [(row.n_tokens, row.n_known, row.base_score) for row in rows]
    np.testing.assert_allclose(
        actual, compute_unigram_scores(train_texts, texts), rtol=1e-10
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.token_counts,
        queries.personal_data,
        queries.token_id_files,
        queries.language_model_scores,
    ],
)
def test_invalid_utf8_is_read_as_replacement_characters(spark, tmp_path, query):
    # The first text is deliberately invalid UTF-8.
    raw_rows = [(1, b"caf\xe9 a@example.org"), (2, "caf\ufffd a@example.org".encode())]
    docs = create_df(spark, raw_rows, "doc_id long, text binary").selectExpr(
        "doc_id", "string(text) text"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        query(spark, str(tmp_path))
        .drop("doc_id", "kept", "start", "held_out")
        .collect()
    )
    assert rows == [rows[0]] * 2


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a corpus: IDs under 300 are good, 300s junk, 400s duplicates and 500 contaminated."""
    benchmark_item = prose(9000, 30)
    rows = [
        *((i, good(i), "ab"[i % 2]) for i in range(300)),
        *((i, junk(i), "a") for i in range(300, 360)),
        *((400 + i, replace_random_words(good(i), i % 2, i), "b") for i in range(4, 9)),
        (500, f"{good(500)} {benchmark_item}", "a"),
    ]
    tables = {
        "documents": documents(spark, rows),
        "labels": create_df(
            spark, [(i, 1, 0) for i in range(0, 300, 2)], SCHEMAS["labels"]
        ),
        "benchmark": create_df(spark, [(1, benchmark_item)], SCHEMAS["benchmark"]),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_each_stage_and_resumes_after_interruption(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    early_stages = corpus_pipeline.STAGES[:3]
    late_stages = corpus_pipeline.STAGES[3:]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*early_stages, ("mixing", interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, interrupt) for name, _ in early_stages), *late_stages],
    )
    tokens_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))

    def read_stage_output(stage: str):
        return spark.read.parquet(
            get_current_version_path(spark, str(tmp_path / stage))
        ).collect()

    assert sorted(row.doc_id for row in read_stage_output("quality")) == [
        *range(300),
        *range(404, 409),
        500,
    ]
    assert sorted(row.doc_id for row in read_stage_output("near_duplicates")) == [
        *range(300),
        500,
    ]
    assert sorted(row.doc_id for row in read_stage_output("decontamination")) == list(
        range(300)
    )
    word_counts = Counter()
    for row in read_stage_output("mixing"):
        word_counts[row.source] += len(row.text.split())
    assert word_counts["b"] / word_counts["a"] == pytest.approx(2, abs=0.05)
    assert values(tokens_df, "doc_id") == sorted(
        (row.doc_id,) for row in read_stage_output("mixing")
    )
    token_files_df = read_token_files(
        spark, get_current_version_path(spark, str(tmp_path / "token_files"))
    )
    assert values(token_files_df, "doc_id start n_tokens") == values(
        tokens_df, "doc_id start n_tokens"
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_handle_edge_case_and_empty_input(spark, corpus_dir, name, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    if name == "token_ids":
        assert values(result, "doc_id") == values(docs, "doc_id")
    else:
        assert result.dtypes == docs.dtypes
        output_rows = set(collect_multiset(result))
        assert output_rows <= set(collect_multiset(docs)) and bool(output_rows) == bool(
            rows
        )
