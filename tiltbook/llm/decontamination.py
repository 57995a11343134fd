"""Detect benchmark items in documents, including copies with different numbers, names or units.

Each text is tokenized into two variants: a template, which replaces those values with typed slots,
and a case-insensitive literal variant. Token windows (n-grams) of both variants are hashed and
joined to the benchmark's windows. An alignment counts only if its slots are bound consistently: a
name or number that repeats in the item must map to a single value in the document. Only DataFrame
operations are used.

A passage can appear in a third of all documents and in thousands of items. Documents are therefore
reduced to their *evidence*, the windows that they share with the benchmark, and the evidence is
deduplicated before it is joined to the items.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltbook.llm.frames import (
    broadcast_if_small,
    digest,
    document_key,
    cast_id_to_long,
    clean_text,
    with_packed_row,
)
from tiltbook.skew import join_summary
from tiltbook.storage.scratch import cut_lineage

# Units of money, length, mass, volume, time and angle. Plurals are listed only if irregular.
UNITS = tuple("""
    % $ € £ ¥ ° percent cent dollar euro pound yen
    mm cm km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile mph
    mg kg gram kilogram ounce oz lb ton tonne
    ml liter litre cup pint quart gallon
    second minute hour day week month year degree
    """.split())

# English words that are capitalised at the start of a sentence but are not names.
SENTENCE_OPENERS = tuple("""
    A After All An And Are As At Before But By Calculate Can Compute Did Do Does During Each Every
    Find For From Given How I If In Is It Let Of On Since So Solve Suppose That The Then There These
    This To Was We What When Where Which While Who Why With You
    """.split())

# Templates encode a slot as its type code and a word as a negative hash.
_NUMBER, _NAME, _UNIT = 1, 2, 3
_SIGN_BIT = -(2**63)

# Broadcast join thresholds, in rows. The rows are fixed-width: 8 and about 40 bytes respectively.
_MOST_WINDOWS_BROADCAST = 10_000_000
_MOST_KEYS_BROADCAST = 1_000_000


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``min_tokens`` of the item's tokens,
    or a ``min_share`` fraction of them. Items shorter than a window must match in full, and items
    with fewer than ``shortest_item`` tokens are ignored. An alignment may have at most
    ``max_conflicts`` inconsistent slot bindings.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.6
    shortest_item: int = 4
    max_conflicts: int = 0
    units: Sequence[str] = UNITS
    sentence_openers: Sequence[str] = SENTENCE_OPENERS


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its best-matching benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``share`` is the fraction of the item
    that matched, and ``reparameterised`` is true if its slot values were changed. Both are null for
    clean rows, as is ``item_id``. Ties are broken by the smallest item id. Null and empty texts are
    clean, null and empty items match nothing, and duplicate rows get the same result.
    """
    candidates, matches = _match_documents(docs, benchmark, config)
    match_order = F.struct(-F.col("share"), "reparameterised", "item_id", "share")
    best_per_evidence = matches.groupBy("evidence").agg(
        F.min(match_order).alias("best")
    )
    variant_matches = join_summary(candidates, best_per_evidence, ["evidence"])
    best_per_doc = variant_matches.groupBy("key").agg(F.min("best").alias("best"))
    keyed_docs = docs.select(document_key(), cast_id_to_long())
    return keyed_docs.join(
        broadcast_if_small(best_per_doc, _MOST_KEYS_BROADCAST), "key", "left"
    ).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "best.item_id",
        "best.share",
        "best.reparameterised",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_contaminated`` would not flag."""
    candidates, matches = _match_documents(docs, benchmark, config)
    matched_evidence = matches.select("evidence").distinct()
    contaminated_keys = (
        join_summary(candidates, matched_evidence, ["evidence"])
        .select("key")
        .distinct()
    )
    keyed_docs = with_packed_row(docs, document_key())
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys, _MOST_KEYS_BROADCAST), "key", "anti"
    ).select("row.*")


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per distinct document and matching item, for auditing a benchmark.

    Items are deduplicated by text, keeping the smallest ``item_id``.
    """
    candidates, matches = _match_documents(docs, benchmark, config)
    best_variant = F.min(F.struct(-F.col("share"), "reparameterised", "share")).alias(
        "best"
    )
    variant_matches = candidates.join(matches, "evidence")
    doc_matches = variant_matches.groupBy("key", "doc_id", "item_id").agg(best_variant)
    return doc_matches.select("doc_id", "item_id", "best.share", "best.reparameterised")


def _match_documents(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the ``evidence`` digest of each document variant, and the items each digest matches."""
    items = benchmark.groupBy(clean_text()).agg(
        F.min(cast_id_to_long("item_id")).alias("item_id")
    )
    items = cut_lineage(_build_token_variants(items, config)).filter(
        F.size("tokens") >= config.shortest_item
    )
    items = items.withColumn("width", F.least(F.size("tokens"), F.lit(config.window)))
    widths = sorted(items.agg(F.collect_set("width")).first()[0]) or [config.window]
    item_windows = _hash_windows(items, widths).filter("width = span")
    benchmark_hashes = broadcast_if_small(
        item_windows.select("window").distinct(), _MOST_WINDOWS_BROADCAST
    )

    doc_variants = _build_token_variants(
        docs.select(document_key(), cast_id_to_long(), clean_text()), config
    )
    relative_hit_sql = "struct(hit.at - hits[0].at AS at, hit.window, hit.fillers)"
    candidates = cut_lineage(
        _hash_windows(doc_variants, widths)
        .join(benchmark_hashes, "window", "semi")
        .groupBy("key", "doc_id", "reading")
        .agg(F.expr("sort_array(collect_set(struct(at, window, fillers))) AS hits"))
        .withColumn("hits", F.expr(f"transform(hits, hit -> {relative_hit_sql})"))
        .withColumn("evidence", digest(F.col("hits").cast("string")))
    )
    hits = candidates.dropDuplicates(["evidence"]).selectExpr(
        "evidence", "inline(hits)"
    )
    return candidates.select("key", "doc_id", "evidence"), _filter_by_coverage(
        hits, item_windows, config
    )


def _filter_by_coverage(
    hits: DataFrame, item_windows: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the evidence-item pairs whose consistent alignments meet a coverage threshold."""
    item_positions = item_windows.selectExpr(
        "window",
        "item_id",
        "span",
        "size(tokens) length",
        "at item_at",
        "fillers item_fillers",
    )
    match_keys = ["evidence", "item_id", "length"]
    bindings = F.zip_with(
        "item_fillers",
        "fillers",
        lambda item_value, doc_value: F.xxhash64(item_value, doc_value),
    )
    # A literal word always binds to itself, so only slots can have conflicting or changed values.
    conflicts = F.size(_collect_array_union(bindings)) - F.size(
        _collect_array_union(F.col("item_fillers"))
    )
    return (
        hits.join(item_positions, "window")
        .groupBy(*match_keys, F.expr("at - item_at AS shift"))
        .agg(
            _collect_array_union(F.expr("sequence(item_at, item_at + span - 1)")).alias(
                "covered"
            ),
            conflicts.alias("conflicts"),
            F.expr("any(item_fillers != fillers) AS reparameterised"),
        )
        .filter(F.col("conflicts") <= config.max_conflicts)
        .groupBy(match_keys)
        .agg(
            F.size(_collect_array_union(F.col("covered"))).alias("n_covered"),
            F.expr("any(reparameterised) AS reparameterised"),
        )
        .withColumn("share", F.col("n_covered") / F.col("length"))
        .filter(
            (F.col("n_covered") >= config.min_tokens)
            | (F.col("share") >= config.min_share)
        )
    )


def _build_token_variants(texts: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Tokenize each ``text`` into two variant rows with hashed ``tokens`` and ``template`` arrays.

    The ``reading`` column identifies the variant. Variant 0 has slots and treats consecutive
    capitalised words as one name. Variant 1 has no slots and is case-insensitive, to catch copies
    whose capitalisation no longer distinguishes names from other words.
    """
    letter_pattern = r"[\p{L}\p{M}]"
    opener_pattern = rf"(?:{'|'.join(config.sentence_openers)})(?!{letter_pattern})"
    name_pattern = rf"(?=\p{{Lu}})(?!{opener_pattern}){letter_pattern}++"
    number_or_symbol_pattern = r"[0-9]++(?:[.,][0-9]++)*+|[%°\p{Sc}]"
    units = [unit + suffix for unit in config.units for suffix in ("", "s")]

    def hash_token(token: Column) -> Column:
        return F.xxhash64(token).bitwiseOR(F.lit(_SIGN_BIT))

    def get_slot_type(token: Column) -> Column:
        return (
            F.when(token.isin(units), _UNIT)
            .when(token < ":", _NUMBER)
            .when(~token.between("a", "{") & token.rlike(f"^{name_pattern}"), _NAME)
        )

    def hash_value(token: Column, template_code: Column) -> Column:
        return F.when(template_code < 0, template_code).otherwise(
            hash_token(
                F.when(template_code == _UNIT, F.rtrim(token, F.lit("s"))).otherwise(
                    token
                )
            )
        )

    casefolded = F.replace(F.lower("text"), F.lit("ß"), F.lit("ss"))
    token_pattern = F.lit(
        rf"{name_pattern}(?: {name_pattern})*+|{letter_pattern}++|{number_or_symbol_pattern}"
    )
    tokenizations = F.array(
        F.regexp_extract_all("text", token_pattern, 0),
        F.regexp_extract_all(
            casefolded, F.lit(f"{letter_pattern}++|{number_or_symbol_pattern}"), 0
        ),
    )
    passthrough_cols = [column for column in texts.columns if column != "text"]
    slot_template = F.transform(
        "words", lambda word: F.coalesce(get_slot_type(word), hash_token(word))
    )
    has_slots = F.col("reading") == 0
    return (
        texts.select(
            *passthrough_cols, F.posexplode(tokenizations).alias("reading", "words")
        )
        .withColumn(
            "template",
            F.when(has_slots, slot_template).otherwise(
                F.transform("words", hash_token)
            ),
        )
        .withColumn(
            "tokens",
            F.when(has_slots, F.zip_with("words", "template", hash_value)).otherwise(
                F.col("template")
            ),
        )
        .drop("words")
    )


def _hash_windows(variants: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode each variant into sliding windows of the given widths and hash them.

    Each row has the ``window`` hash of ``span`` tokens starting at position ``at``, and those
    tokens' values as ``fillers``. A window that is mostly slots would match any table of numbers,
    so it is hashed by value instead of by template.
    """

    def hash_window(width: int) -> Column:
        template, tokens = (
            [F.col(column)[F.col("at") + offset] for offset in range(width)]
            for column in ("template", "tokens")
        )
        word_count = sum(F.shiftrightunsigned(code, 63) for code in template)
        value_hash = F.xxhash64("reading", *tokens)
        return F.when(
            2 * word_count >= width, F.xxhash64("reading", *template)
        ).otherwise(value_hash)

    spans = variants.select("*", F.explode(F.lit(list(widths))).alias("span"))
    starts_sql = "explode(if(size(tokens) >= span, sequence(0, size(tokens) - span), NULL)) AS at"
    window_hash = F.coalesce(
        *(F.when(F.col("span") == width, hash_window(width)) for width in widths)
    )
    return spans.selectExpr("*", starts_sql).withColumns(
        {
            "window": F.coalesce(window_hash, F.lit(0)),
            "fillers": F.expr("slice(tokens, at + 1, span)"),
        }
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
