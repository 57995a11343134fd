"""Tests for token files: lossless round trips, Parquet layout and selective reads."""

import itertools
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import values
from tiltbook.llm.encoding import TextEncoder
from tiltbook.llm.token_files import (
    ParquetLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)

EOS_ID = 2


@pytest.fixture(scope="module")
def word_file(tokenizer_dir):
    return str(tokenizer_dir / "word_bpe_49k.json")


def make_reference_encoder(tokenizer_path: str):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: (
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_ID,
    )


def test_per_word_encoding_matches_whole_text_encoding(word_file):
    encoder = TextEncoder(Path(word_file).read_text(encoding="utf-8"))
    edge_case_chars = "aZéÉßµªİΣ1'\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}"
    fragments = st.sampled_from(
        [*edge_case_chars, *" \n.,", "'s", "the", "<|endoftext|>"]
    )

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(st.lists(fragments | st.text(max_size=2)).map("".join), min_size=1))
    def assert_encodings_match(texts):
        for by_word, by_text in zip(
            encoder.by_word(pa.array(texts)), encoder.by_text(pa.array(texts))
        ):
            assert by_word.tolist() == by_text.tolist()

    assert_encodings_match()


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_edge_case_rows_round_trip(spark, tokenizer_dir, tmp_path, name, by_word):
    edge_case_text = "a<|endoftext|>b \N{COMBINING ACUTE ACCENT}x ΟΔΟΣ 's \N{EM SPACE} \x1c \x00 \x85 12"
    rows = [*make_edge_case_rows(), (9, edge_case_text, None)]
    tokenizer_path = str(tokenizer_dir / f"{name}.json")
    docs = with_conflicting_columns(documents(spark, rows))
    write_token_files(docs, str(tmp_path), tokenizer_path, EOS_ID, by_word)

    stored_rows = values(
        read_token_files(spark, str(tmp_path)), "start doc_id n_tokens ids"
    )
    starts, doc_ids, lengths, ids = zip(*stored_rows)
    encode = make_reference_encoder(tokenizer_path)
    assert Counter(zip(doc_ids, map(tuple, ids))) == Counter(
        (r[0], encode(r[1])) for r in rows
    )
    assert doc_ids == (None, None, None, -3, 1, 2, 3, 4, 5, 6, 7, 8, 8, 8, 9)
    assert lengths == tuple(map(len, ids))
    assert starts == (0, *itertools.accumulate(lengths[:-1]))


@pytest.mark.parametrize(
    "encoding, parquet_name",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_and_selective_reads(
    spark, word_file, tmp_path, encoding, parquet_name
):
    texts = [prose(seed, 900) for seed in range(900)]
    output_dir = str(tmp_path)
    layout = ParquetLayout(encoding, row_group_bytes=2**17, page_bytes=2**13)
    write_token_files(
        documents(spark, texts), output_dir, word_file, EOS_ID, True, layout
    )

    file_metadata = [
        pq.ParquetFile(path).metadata for path in sorted(tmp_path.glob("tokens/part-*"))
    ]
    assert len(file_metadata) > 1 and file_metadata[0].num_row_groups > 1
    row_group = file_metadata[0].row_group(0)
    columns = {
        row_group.column(i).path_in_schema: row_group.column(i)
        for i in range(row_group.num_columns)
    }
    assert parquet_name in columns["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(
        column.has_column_index and column.has_offset_index
        for column in columns.values()
    )

    encode = make_reference_encoder(word_file)
    tokens_df = read_token_files(spark, output_dir)
    assert values(tokens_df.filter("doc_id = 617"), "ids") == [
        (list(encode(texts[617])),)
    ]
    assert "EqualTo(doc_id,617)" in get_executed_plan(tokens_df.filter("doc_id = 617"))
    assert "ids" not in get_executed_plan(
        tokens_df.select("doc_id", "start", "n_tokens")
    )

    token_stream = [token for text in texts for token in encode(text)]
    n_tokens = len(token_stream)
    for start, stop in [
        (0, 1),
        (5000, 9000),
        (7, n_tokens - 7),
        (n_tokens - 3, n_tokens + 9),
        (4, 4),
    ]:
        rows = values(read_token_range(spark, output_dir, start, stop), "start ids")
        assert [token for _, ids in rows for token in ids] == token_stream[start:stop]


def test_empty_input_and_invalid_writes(
    spark, no_docs, tokenizer_dir, word_file, tmp_path
):
    write_token_files(no_docs, str(tmp_path), word_file, EOS_ID, by_word=True)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(no_docs, str(tmp_path), word_file, EOS_ID)
    with pytest.raises(ValueError, match="white space"):
        byte_bpe_path = str(tokenizer_dir / "byte_bpe_50k.json")
        write_token_files(
            no_docs, str(tmp_path / "other"), byte_bpe_path, EOS_ID, by_word=True
        )
