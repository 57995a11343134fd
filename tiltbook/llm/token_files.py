"""Store token ids in Parquet list columns, laid out for predicate pushdown and column pruning.

A token directory contains two tables. ``tokens/`` has one row per document, sorted by ``doc_id``,
with its ``part`` (one per file), the ``offset`` and ``stop`` of its tokens within that part, and the
``ids`` list. ``parts/`` is written last and records the global token offset of each part. Because
document ids and offsets are sorted, range queries on either can skip data using row-group statistics
and page indexes. Document lengths can be read without scanning the token ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltbook.llm.batches import pack_lists, split_batches
from tiltbook.llm.encoding import TextEncoder
from tiltbook.llm.frames import (
    broadcast_if_small,
    cast_id_to_long,
    limit_arrow_batch_size,
    clean_text,
)

_TOKENS_SCHEMA = "doc_id long, offset long, stop long, ids array<int>"
_PARTS_SCHEMA = "part int, part_start long, part_tokens long, part_documents long"
_MAX_BROADCAST_PARTS = 2_000_000


@dataclass(frozen=True)
class ParquetLayout:
    """Encoding, compression, row group and page settings for token files.

    Dictionary encoding stores each id in only as many bits as the row group's vocabulary needs.
    Delta encoding suits vocabularies too large for a dictionary page. Other columns are always
    delta-encoded.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 1024
    compression: str = "snappy"

    def options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )
        return {
            "compression": self.compression,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # A single row can be several megabytes, so check the page size every few rows.
            "parquet.page.size.row.check.min": 4,
            "parquet.page.size.row.check.max": 16,
        }


def write_token_files(
    docs: DataFrame,
    token_dir: str,
    tokenizer_file: str,
    eos_token_id: int,
    by_word: bool = False,
    layout: ParquetLayout = ParquetLayout(),
) -> None:
    """Tokenize each text, append ``eos_token_id``, and write the ids under ``token_dir``.

    ``token_dir`` must be a new directory, and ``tokenizer_file`` a Hugging Face ``tokenizers`` JSON
    file. Set ``by_word`` if the tokenizer splits on whitespace and discards it: each distinct word
    is then encoded only once, producing the same ids.

    Null and empty texts produce only the EOS token. Rows with a null ``doc_id`` sort first. Rows
    with a duplicate ``doc_id`` are all written, ordered deterministically by text hash.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_word and not TextEncoder(tokenizer_json).drops_white_space():
        raise ValueError(
            "by_word needs a tokenizer that splits at white space and drops it"
        )
    # Workers reuse a broadcast value across tasks, so it also serves as a per-worker encoder cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, tokens_written = broadcast_state.value, 0
        if "encoder" not in state:
            state["encoder"] = TextEncoder(state["definition"])
        encode = state["encoder"].by_word if by_word else state["encoder"].by_text
        for batch in split_batches(batches):
            ids, offsets = encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "offset": tokens_written + offsets[:-1],
                    "stop": tokens_written + offsets[1:],
                    "ids": pack_lists(ids, offsets),
                }
            )
            tokens_written += len(ids)

    # The last two partition keys act as a salt, spreading even rows with the same id and text.
    texts = docs.select(cast_id_to_long(), clean_text()).withColumns(
        {"text_hash": F.xxhash64("text"), "read_by": F.spark_partition_id()}
    )
    ordered = texts.repartitionByRange("doc_id", "text_hash", "read_by")
    ordered = ordered.sortWithinPartitions("doc_id", "text_hash").select(
        "doc_id", "text"
    )
    tokens = ordered.mapInArrow(encode_partition, _TOKENS_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    with limit_arrow_batch_size(docs.sparkSession):
        tokens.write.options(**layout.options()).parquet(f"{token_dir}/tokens")
    _write_part_offsets(docs.sparkSession, token_dir)


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the page indexes, and ``ids`` is read only if selected.
    """
    return _add_global_offsets(
        _read_tokens(spark, token_dir), _read_parts(spark, token_dir)
    )


def read_token_range(
    spark: SparkSession, token_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the documents that overlap the token range ``[start, stop)``, sliced to that range."""
    parts = _read_parts(spark, token_dir).filter(
        f"part_start < {stop} AND part_start + part_tokens > {start} AND {start} < {stop}"
    )
    bounds = parts.selectExpr(
        "min(part)", "min(part_start)", "max(part)", "max(part_start)"
    )
    first_part, first_start, last_part, last_start = (
        bound or 0 for bound in bounds.first()
    )
    overlapping_docs = _read_tokens(spark, token_dir).filter(
        f"part BETWEEN {first_part} AND {last_part}"
        f" AND (part > {first_part} OR stop > {start - first_start})"
        f" AND (part < {last_part} OR offset < {stop - last_start})"
    )
    slice_offset = f"int(greatest({start} - start, 0))"
    slice_length = f"least(n_tokens, {stop} - start) - {slice_offset}"
    return _add_global_offsets(overlapping_docs, parts).selectExpr(
        "doc_id",
        f"start + {slice_offset} AS start",
        f"{slice_length} AS n_tokens",
        f"slice(ids, {slice_offset} + 1, int({slice_length})) AS ids",
    )


def _write_part_offsets(spark: SparkSession, token_dir: str) -> None:
    part_sizes = (
        _read_tokens(spark, token_dir)
        .groupBy("part")
        .agg(F.max("stop").alias("part_tokens"), F.count("*").alias("part_documents"))
    )
    # An unpartitioned window is safe here because there is only one row per file.
    part_start = "sum(part_tokens) OVER (ORDER BY part) - part_tokens AS part_start"
    part_sizes.selectExpr("*", part_start).write.parquet(f"{token_dir}/parts")


def _read_tokens(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(f"{_TOKENS_SCHEMA}, part int").parquet(
        f"{token_dir}/tokens"
    )


def _read_parts(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(_PARTS_SCHEMA).parquet(f"{token_dir}/parts")


def _add_global_offsets(tokens: DataFrame, parts: DataFrame) -> DataFrame:
    return tokens.join(
        broadcast_if_small(parts, _MAX_BROADCAST_PARTS), "part"
    ).selectExpr(
        "doc_id", "part_start + offset AS start", "stop - offset AS n_tokens", "ids"
    )
