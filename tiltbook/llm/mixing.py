"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated, and split into blocks of a fixed word count.
Each source owns a subinterval of [0, 1). Slot ``k`` is assigned to the source whose subinterval
contains the fractional part of ``k`` times the golden ratio, and a source's n-th slot holds its
n-th block. The sequence is uniform enough that every contiguous range of the mix, not just the
whole, matches the target proportions to within a few blocks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.llm.frames import (
    document_key,
    lookup_documents,
    cast_id_to_long,
    clean_text,
    with_running_totals,
)
from tiltbook.operators.ranking import add_group_positions
from tiltbook.skew import join_summary
from tiltbook.storage.scratch import cut_lineage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Store the golden ratio's fractional part in fixed point to keep precision at large slot numbers.
_FIXED_POINT_SCALE = 2**62
_GOLDEN_RATIO_STEP = (math.isqrt(5 * _FIXED_POINT_SCALE**2) - _FIXED_POINT_SCALE) // 2
_MIN_CELLS = 4096


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    ``documents`` has one row per input row: ``row_no``, ``doc_id``, ``source``, ``size`` in words,
    and its source's ``source_size`` and ``target``. ``spans`` defines the mix: each row places
    ``n_words`` words of document ``row_no``, starting at ``first_word``, at ``slot_offset`` in block
    ``slot`` for a given ``epoch``. The mix is ordered by slot; the last few slots may have gaps.
    """

    documents: DataFrame
    spans: DataFrame


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern``, in code point order, nulls last."""
    sources = docs.select("source").distinct()
    indexed = with_running_totals(sources, [F.asc_nulls_last("source")], place=F.lit(1))
    weight = F.lit([float(weight) for weight in pattern])[F.col("place") % len(pattern)]
    return indexed.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, using each ``source``'s ``weight``.

    No document is used more than ``max_epochs`` times; any shortfall is redistributed to the other
    sources by weight. Each source contributes its target, rounded to a whole word.

    Null is treated as a regular source. Sources without a positive weight are excluded, and a
    source with several weights uses the maximum. Texts without words are never sampled, long texts
    span several blocks, and duplicate rows count as separate documents. The mix is deterministic
    for a given input and ``seed``, regardless of partitioning.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must be at least 0, and max_epochs and block_words at least 1"
        )
    # Wrap the source in a struct to get a null-safe join and grouping key.
    source_key = F.struct("source").alias("origin")
    word_count = (
        F.regexp_count(clean_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    row_no = F.monotonically_increasing_id().alias("row_no")
    doc_sizes = cut_lineage(
        docs.select(
            row_no, document_key("source"), cast_id_to_long(), source_key, word_count
        )
    )

    source_weights = weights.groupBy(source_key).agg(F.max("weight").alias("weight"))
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(
        cut_lineage(sources.join(source_weights, "origin", "left")), share, max_epochs
    )
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    sources = sources.withColumn(
        "blocks", F.expr(f"(quota + {block_words - 1}) DIV {block_words}")
    )
    sources = cut_lineage(
        with_running_totals(
            sources, ["origin"], source_no=F.lit(1), first_block=F.col("blocks")
        )
    )

    documents = join_summary(doc_sizes, sources, ["origin"]).withColumn(
        "source", doc_sizes.origin.source
    )
    spans = _build_block_spans(documents, block_words, seed).join(
        _assign_slots(sources), ["source_no", "block_no"]
    )
    doc_columns = ["row_no", "key", "doc_id", "source", "size"]
    return MixPlan(
        documents.select(*doc_columns, "source_size", "target"),
        spans.select(
            "slot", "slot_offset", *doc_columns, "epoch", "first_word", "n_words"
        ),
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return the number of words sampled from each document as ``taken``, including repeats."""
    sampled_counts = plan.spans.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    return plan.documents.join(sampled_counts, "row_no", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )


def materialise_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the full rows of ``docs``, repeated once per occurrence in the mix.

    A document truncated at its source's target is included if at least half of it is sampled.
    """
    occurrences = plan.spans.groupBy("row_no", "key", "size", "epoch").agg(
        F.sum("n_words").alias("taken")
    )
    return lookup_documents(
        docs, document_key("source"), occurrences.filter("2 * taken >= size")
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target = min(level * weight, cap)``, water-filling ``level`` to use the word budget.

    Sources reach their caps in order of size-to-weight ratio. Each possible number of capped sources
    gives a lower bound on the level and the correct number attains it, so the maximum is used.
    """
    corpus_words, eligible_words = sources.selectExpr(
        "coalesce(sum(source_size), 0)",
        "coalesce(sum(source_size) FILTER (WHERE weight > 0), 0)",
    ).first()
    running_totals = with_running_totals(
        sources.filter("weight > 0").withColumn("room", F.expr("source_size / weight")),
        [F.desc("room"), "origin"],
        size_before=F.col("source_size"),
        weight_before=F.col("weight"),
    )
    capped_words = max_epochs * (eligible_words - F.expr("size_before + source_size"))
    candidate_level = (float(share * corpus_words) - capped_words) / F.expr(
        "weight_before + weight"
    )
    level = running_totals.agg(F.max(candidate_level)).first()[0] or 0.0
    target = F.least(level * F.col("weight"), max_epochs * F.col("source_size"))
    return sources.withColumn(
        "target", F.when(F.col("weight") > 0, target).otherwise(0.0)
    )


def _build_block_spans(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Reshuffle each source for every epoch and split its words into blocks, up to its quota."""
    doc_epochs = documents.filter("size > 0 AND quota > 0").selectExpr(
        *("row_no", "key", "doc_id", "source", "size", "source_no", "quota"),
        "explode(sequence(0, int((quota - 1) DIV source_size))) AS epoch",
    )
    shuffled = doc_epochs.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "key"))
    with_offsets = with_running_totals(
        shuffled, ["epoch", "draw", "key", "row_no"], ["source_no"], start=F.col("size")
    )
    in_quota = with_offsets.filter("start < quota").selectExpr(
        "*", "least(start + size, quota) AS stop"
    )
    block_range = f"sequence(start DIV {block_words}, (stop - 1) DIV {block_words})"
    span_start = f"greatest(start, block_no * {block_words})"
    return in_quota.selectExpr("*", f"explode({block_range}) AS block_no").selectExpr(
        "*",
        f"{span_start} % {block_words} AS slot_offset",
        f"{span_start} - start AS first_word",
        f"least(stop, (block_no + 1) * {block_words}) - {span_start} AS n_words",
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` to a source, with its rank within that source as ``block_no``.

    Every gap between ``m`` golden-ratio points is below ``2 / m``. Generating twice as many slots as
    blocks therefore covers even the smallest source; unused slots drop out in the join with blocks.
    """
    n_blocks, n_sources = sources.selectExpr(
        "coalesce(sum(blocks), 0)", "count(*)"
    ).first()
    # Bin the interval into equal-width cells to turn the range join into an equi-join.
    cell_width = n_blocks // max(n_sources, _MIN_CELLS) + 1
    cell_range = f"sequence(first_block DIV {cell_width}, (first_block + blocks - 1) DIV {cell_width})"
    intervals = sources.filter("blocks > 0").selectExpr(
        "source_no", "first_block", "blocks", f"explode({cell_range}) AS cell"
    )
    fraction = f"pmod(CAST(id + 1 AS DECIMAL(18)) * {_GOLDEN_RATIO_STEP}, {_FIXED_POINT_SCALE})"
    points = sources.sparkSession.range(2 * n_blocks).selectExpr(
        "id AS slot",
        f"({fraction} * {n_blocks}) DIV {_FIXED_POINT_SCALE} AS point",
        f"point DIV {cell_width} AS cell",
    )
    assigned = points.join(intervals, "cell").filter(
        "point - first_block BETWEEN 0 AND blocks - 1"
    )
    ranked = add_group_positions(
        assigned.select("source_no", "slot"), ["source_no"], ["slot"]
    )
    return ranked.selectExpr("slot", "source_no", "position AS block_no")
