"""Helpers for building small test corpora. All text, names and identifiers are synthetic."""

import itertools
import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiltbook.llm.tables import SCHEMAS

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
VOCABULARY = [
    "".join(word) for n in (1, 2, 3) for word in itertools.product(_SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / (rank + 3) for rank in range(len(VOCABULARY)))
)

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """key row rest node size score spans slot shard weight target class_id kept rank count
    row_no origin words tokens window range_no position a.b""".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""
    sampled_words = random.Random(seed).choices(
        VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=words
    )
    return " ".join(
        " ".join(sampled_words[i : i + 9]).capitalize() + "."
        for i in range(0, words, 9)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` random words in ``text`` with unique placeholders."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text, source) rows with nulls, blanks, very long texts, ties and duplicates."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n", "a"),
        (4, "word", "b"),
        (5, prose(5, 30_000), "b"),
        (6, "x" * 50_000, None),
        (
            7,
            "Ünï\N{NO-BREAK SPACE}çödé 日本語 😀 İ ß e\N{COMBINING ACUTE ACCENT}\x0bit's",
            "é",
        ),
        (8, prose(8), "a"),
        (8, prose(8), "a"),
        (8, prose(9), "b"),
        (None, prose(10), "a"),
        (None, prose(8), None),
        (None, None, None),
        (-3, prose(11), ""),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple | str]) -> DataFrame:
    """Build a documents DataFrame from texts (numbered from 0) or (id, text, source) tuples."""
    normalised_rows = [
        row if isinstance(row, tuple) else (i, row, "web") for i, row in enumerate(rows)
    ]
    records = [
        (doc_id, text, None, source, len(text or ""))
        for doc_id, text, source in normalised_rows
    ]
    return create_df(spark, records, SCHEMAS["documents"])


def create_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow so the JVM can rescan it without calling Python."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def collect_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def compute_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node in ``range(num_nodes)`` with the smallest ID in its connected component."""
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
