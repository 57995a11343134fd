"""Redact PII and the terms from which it could be inferred.

Protected entities are detected by pattern matching. An entity ``c`` has information content
``IC(c) = -log p(c)``, of which a term ``t`` discloses ``PMI(c, t) = log(p(c | t) / p(c))``. All
probabilities are estimated from document frequencies in the corpus. Terms that disclose too much
are generalised or removed (Sanchez and Batet, "C-sanitized", JASIST 2016).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tiltbook.llm.batches import lengths_to_offsets, owners, split_batches
from tiltbook.llm.frames import (
    broadcast_if_small,
    digest,
    cast_id_to_long,
    limit_arrow_batch_size,
    clean_text,
    with_packed_row,
)
from tiltbook.llm.identifiers import PII_DETECTORS, EntityDetector, find_mentions
from tiltbook.skew import join_summary
from tiltbook.storage.scratch import cut_lineage, staged

TERM_KIND = "term"
REMOVED = "[REMOVED]"

_MOST_BROADCAST_TERMS = 500_000
_TERM = r"[\p{L}\p{M}\p{N}]++"
_SPANS = "array<struct<start: int, end: int, kind: string, replacement: string>>"
_ARROW_SPANS = pa.list_(
    pa.struct(
        {"start": "int32", "end": "int32", "kind": "string", "replacement": "string"}
    )
)


@dataclass(frozen=True)
class RedactionConfig:
    """Entity detectors and disclosure thresholds used for redaction.

    A term discloses an entity if it reveals at least ``threshold`` of its information content and
    co-occurs with it in at least ``min_texts`` distinct texts. The minimum support is needed because
    any word unique to one text identifies that text. By default these terms are redacted in all
    texts, since they can reveal the entity even where it is not mentioned. Set ``everywhere`` to
    False to redact them only in texts that contain a protected entity.
    """

    detectors: Sequence[EntityDetector] = PII_DETECTORS
    threshold: float = 0.9
    min_texts: int = 3
    everywhere: bool = True


def find_personal_data(
    docs: DataFrame,
    config: RedactionConfig = RedactionConfig(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` to redact.

    Each span has ``start``, ``end``, ``kind`` and ``replacement``. Offsets are in code points and
    ``end`` is exclusive. Spans are ordered by start, then by detector.

    An entity is generalised to its kind. A disclosing term has the kind ``term`` and is replaced by
    its first non-disclosing ``broader`` term in ``taxonomy`` (``term``, array ``broader``), or
    removed if there is none. Null and empty texts have no spans; identical texts get the same spans.
    """
    keyed_docs = docs.select(cast_id_to_long(), _text_key())
    joined = keyed_docs.join(_find_spans_by_text(docs, config, taxonomy), "key", "left")
    return joined.select(
        "doc_id", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans")
    )


def sanitise(
    docs: DataFrame,
    config: RedactionConfig = RedactionConfig(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return ``docs`` with the spans from ``find_personal_data`` redacted in ``text``.

    Overlapping spans are merged and use the first span's replacement. All other data is unchanged.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [text and _replace(text, text_spans) for text, text_spans in pairs],
            pa.string(),
        )

    spans = _find_spans_by_text(docs, config, taxonomy)
    joined = with_packed_row(docs, _text_key()).join(spans, "key", "left")
    text_to_redact = F.when(F.col("spans").isNotNull(), clean_text("row.text"))
    text = F.coalesce(redact(text_to_redact, "spans"), "row.text")
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def find_disclosing_terms(
    docs: DataFrame, config: RedactionConfig = RedactionConfig()
) -> DataFrame:
    """Return each lowercase ``term`` meeting the threshold and its max ``disclosure`` (0 to 1)."""
    with staged(_detect_and_mask_entities(docs, config.detectors)) as masked_texts:
        return cut_lineage(_compute_disclosure_scores(docs, masked_texts, config))


def _find_spans_by_text(
    docs: DataFrame, config: RedactionConfig, taxonomy: DataFrame | None
) -> DataFrame:
    with staged(_detect_and_mask_entities(docs, config.detectors)) as masked_texts:
        disclosing_terms = cut_lineage(
            _compute_disclosure_scores(docs, masked_texts, config)
        )
        terms = broadcast_if_small(
            _with_replacements(disclosing_terms, taxonomy), _MOST_BROADCAST_TERMS
        )
        term_spans = _find_term_spans(masked_texts.select("key", "text"), terms)
        if config.everywhere:
            # Texts with entities were searched above, masked so no part of an entity matches a term.
            corpus_spans = _find_term_spans(
                docs.select(_text_key(), clean_text()), terms
            ).distinct()
            term_spans = term_spans.unionByName(
                corpus_spans.join(masked_texts.select("key"), "key", "anti")
            )
        term_spans_by_text = term_spans.groupBy("key").agg(
            F.collect_list("span").alias("hidden")
        )
        affected_texts = masked_texts.select("key", "spans").join(
            term_spans_by_text, "key", "full"
        )
        # The sort is stable, so entities with the same start offset stay in detector order.
        all_spans_expr = "flatten(array_compact(array(spans, hidden)))"
        sorted_spans_expr = f"array_sort({all_spans_expr}, (one, other) -> one.start - other.start) AS spans"
        with limit_arrow_batch_size(docs.sparkSession):
            return cut_lineage(affected_texts.selectExpr("key", sorted_spans_expr))


def _find_term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the text ``key`` and ``span`` of each occurrence of ``terms``, without shuffling text."""
    occurrences = texts.mapInArrow(
        _extract_term_occurrences, "key binary, start int, spelling string"
    )
    end_expr = "start + length(spelling) AS end"
    return occurrences.join(terms, F.lower("spelling") == F.col("term")).selectExpr(
        "key", f"struct(start, {end_expr}, '{TERM_KIND}' AS kind, replacement) AS span"
    )


def _detect_and_mask_entities(
    docs: DataFrame, detectors: Sequence[EntityDetector]
) -> DataFrame:
    """Return the masked text, entity ``spans`` and entity hashes of each distinct text with entities.

    Masking first ensures that raw entity values are never shuffled or written to scratch storage.
    """

    def detect_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            masked_texts, spans, entity_hashes = [], [], []
            for text in batch["text"].to_pylist():
                mentions = find_mentions(text, detectors)
                masked_texts.append(
                    _mask_spans(text, [(m.start, m.end) for m in mentions])
                )
                spans.append([(*m[:3], f"[{m.kind.upper()}]") for m in mentions])
                entity_hashes.append(
                    sorted({xxh3_128_digest(repr(m[2:]).encode()) for m in mentions})
                )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "text": pa.array(masked_texts, pa.string()),
                    "spans": pa.array(spans, _ARROW_SPANS),
                    "entities": pa.array(entity_hashes, pa.list_(pa.binary())),
                }
            )

    prefilter_pattern = "|".join(detector.clue for detector in detectors)
    candidates = docs.filter(F.col("text").rlike(prefilter_pattern)).select(
        _text_key(), clean_text()
    )
    schema = f"key binary, text string, spans {_SPANS}, entities array<binary>"
    detected = candidates.mapInArrow(detect_entities, schema).filter("size(spans) > 0")
    return detected.groupBy(detected.columns).agg(F.count("*").alias("copies"))


def _compute_disclosure_scores(
    docs: DataFrame, masked_texts: DataFrame, config: RedactionConfig
) -> DataFrame:
    n_docs = docs.count()
    term = F.explode(F.array_distinct(F.transform(_spellings(), F.lower))).alias("term")
    text_count = F.count("*").alias("texts")
    doc_count = F.sum("copies")
    has_min_support = F.col("texts") >= config.min_texts

    def disclosure_score(n_joint: Column, n_entity: Column) -> Column:
        information_content = F.log(n_docs / n_entity)
        return 1 + F.try_divide(F.log(n_joint / F.col("n_term")), information_content)

    # Deduplicate entities that occur in exactly the same texts, such as those in a repeated list.
    mentions = masked_texts.select(
        "key", "copies", F.explode("entities").alias("entity")
    )
    entities = (
        mentions.groupBy("entity")
        .agg(
            text_count,
            doc_count.alias("n_entity"),
            F.bit_xor(F.xxhash64("key")).alias("company"),
        )
        .filter(has_min_support)
        .groupBy("company", "n_entity")
        .agg(F.min("entity").alias("entity"))
    )
    # Before joining, prune terms that would miss the threshold even for the rarest possible entity.
    occurrences = masked_texts.select("key", "copies", term)
    doc_frequencies = (
        docs.select(term).groupBy("term").agg(F.count("*").alias("n_term"))
    )
    candidate_terms = (
        occurrences.groupBy("term")
        .agg(text_count, doc_count.alias("n_protected"))
        .filter(has_min_support)
        .join(doc_frequencies, "term")
        .filter(
            disclosure_score(F.col("n_protected"), F.lit(config.min_texts))
            >= config.threshold
        )
    )
    cooccurrences = join_summary(mentions, entities.drop("company"), ["entity"]).join(
        join_summary(
            occurrences.drop("copies"),
            candidate_terms.select("term", "n_term"),
            ["term"],
        ),
        "key",
    )
    return (
        cooccurrences.groupBy("entity", "n_entity", "term", "n_term")
        .agg(
            text_count,
            disclosure_score(doc_count, F.col("n_entity")).alias("disclosure"),
        )
        .filter(has_min_support & (F.col("disclosure") >= config.threshold))
        .groupBy("term")
        .agg(F.max("disclosure").alias("disclosure"))
    )


def _with_replacements(terms: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
    if taxonomy is None:
        return terms.select("term", F.lit(REMOVED).alias("replacement"))
    candidates = taxonomy.selectExpr(
        "lower(term) AS term", "posexplode(broader) AS (level, option)"
    )
    unsafe_terms = terms.selectExpr("term AS unsafe")
    safe_candidates = candidates.dropna().join(
        unsafe_terms, F.lower("option") == F.col("unsafe"), "anti"
    )
    most_specific = safe_candidates.groupBy("term").agg(
        F.expr("min(struct(level, option)).option AS option")
    )
    replacement = F.coalesce("option", F.lit(REMOVED)).alias("replacement")
    return terms.join(most_specific, "term", "left").select("term", replacement)


def _text_key() -> Column:
    return digest(clean_text()).alias("key")


def _spellings() -> Column:
    return F.array_distinct(F.regexp_extract_all("text", F.lit(_TERM), 0))


def _extract_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    split = regex.compile(f"({_TERM})").split
    for batch in split_batches(batches):
        # The split alternates between separators and terms, starting with a separator.
        part_lists = pa.array(
            map(split, batch["text"].to_pylist()), pa.list_(pa.string())
        )
        parts = part_lists.flatten()
        offsets = lengths_to_offsets(part_lists.value_lengths().to_numpy())
        starts = lengths_to_offsets(pc.utf8_length(parts).to_numpy())
        text_indices = owners(offsets)
        first_part_indices = offsets[text_indices]
        term_indices = np.flatnonzero((np.arange(len(parts)) - first_part_indices) % 2)
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indices[term_indices]),
                "start": pa.array(
                    starts[term_indices] - starts[first_part_indices[term_indices]],
                    pa.int32(),
                ),
                "spelling": parts.take(term_indices),
            }
        )


def _mask_spans(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """Overwrite each span in ``text`` with spaces. ``spans`` must be sorted by start."""
    parts, cursor = [], 0
    for start, end in spans:
        parts += [text[cursor:start], " " * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _replace(text: str, spans: Iterable[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], span["replacement"]]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
