"""Find portfolios with similar holdings using a set similarity join.

Overlap is the Jaccard similarity of two portfolios' assets. The join is exact, but avoids an
all-pairs comparison by using prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006):

1. Portfolios with identical holdings are deduplicated into one *set* using a 128-bit fingerprint.
2. With assets ordered by ascending frequency, two sets can meet the threshold only if they share
   one of their first few assets, their *prefix*. Widely held assets rarely appear in a prefix.
3. Candidate pairs that share a prefix asset are pruned by set size and by an upper bound on their
   overlap. The remaining pairs are verified exactly using joins.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.analytics.components import connected_components
from tiltbook.operators.ranking import top_n_per_group
from tiltbook.skew import join_summary
from tiltbook.storage.scratch import cut_lineage
from tiltbook.terms import PORTFOLIO_DATE_KEY

DEFAULT_OVERLAP_THRESHOLD = Fraction(3, 5)

# An asset held by more sets than this is a hot key, and its comparisons are salted or pruned.
DEFAULT_SKEW_THRESHOLD = 500

_TIERS_PER_BAND = 256
_PIVOTS_PER_HOT_KEY = 3
_SET_KEYS = ["as_of", "set_id"]
_ASSET_KEYS = ["as_of", "asset_id"]
_PAIR_KEYS = ["as_of", "set_id", "other_set", "both_sizes"]


@dataclass(frozen=True)
class _HoldingSets:
    """Deduplicated sets of holdings.

    ``owners`` maps each portfolio to its set. ``items`` lists each set's assets that also appear
    in at least one other set.
    """

    owners: DataFrame
    items: DataFrame


def find_overlapping_pairs(
    holdings: DataFrame,
    threshold: Fraction = DEFAULT_OVERLAP_THRESHOLD,
    crowd_size: int = DEFAULT_SKEW_THRESHOLD,
) -> DataFrame:
    """Return every pair of portfolios whose overlap on a date is at least ``threshold``."""
    sets = _deduplicate_sets(holdings)
    prefixes = _init_clusters(_build_prefixes(sets.items, threshold))
    similar_pairs = _verify_pairs(
        _generate_candidate_pairs(prefixes, threshold, crowd_size),
        sets.items,
        threshold,
    )
    identical_pairs = sets.owners.filter(
        "portfolio_id = set_id AND copies > 1"
    ).selectExpr(
        *_SET_KEYS,
        "set_id AS other_set",
        "2 * size AS both_sizes",
        "size AS shared_assets",
    )
    return _expand_to_portfolio_pairs(
        similar_pairs.unionByName(identical_pairs), sets.owners, crowd_size
    )


def overlap_families(
    holdings: DataFrame,
    threshold: Fraction = DEFAULT_OVERLAP_THRESHOLD,
    crowd_size: int = DEFAULT_SKEW_THRESHOLD,
) -> DataFrame:
    """Cluster each date's portfolios into the connected components of the overlap graph.

    ``family_id`` is the smallest portfolio ID in the cluster. Sets that share a hot key are first
    linked through a few pivots, and only pairs in different clusters are compared afterwards. This
    keeps the cost linear for large groups of near-duplicates without missing any connection.
    """
    sets = _deduplicate_sets(holdings)
    prefixes = _build_prefixes(sets.items, threshold)
    hot_prefixes = prefixes.filter(f"holders > {crowd_size}")
    if hot_prefixes.isEmpty():
        candidates = _generate_candidate_pairs(
            _init_clusters(prefixes), threshold, crowd_size
        )
        edges = _verify_pairs(candidates, sets.items, threshold)
    else:
        pivot_edges = cut_lineage(
            _verify_pairs(_pair_with_pivots(hot_prefixes), sets.items, threshold)
        )
        candidates = _generate_candidate_pairs(
            _apply_cluster_labels(prefixes, _compute_clusters(pivot_edges)),
            threshold,
            crowd_size,
        )
        edges = pivot_edges.unionByName(
            _verify_pairs(candidates, sets.items, threshold)
        )

    members = _with_cluster_id(sets.owners, _compute_clusters(edges))
    cluster_stats = members.groupBy("as_of", "family").agg(
        F.expr("min(portfolio_id) AS family_id"), F.expr("count(*) AS family_size")
    )
    labelled = join_summary(members, cluster_stats, ["as_of", "family"])
    return labelled.select(*PORTFOLIO_DATE_KEY, "family_id", "family_size")


def _deduplicate_sets(holdings: DataFrame) -> _HoldingSets:
    distinct_holdings = holdings.distinct()
    fingerprint_keys = ["as_of", "size", "hash_a", "hash_b"]
    fingerprints = distinct_holdings.groupBy(*PORTFOLIO_DATE_KEY).agg(
        F.expr("count(*) AS size"),
        F.expr("bit_xor(xxhash64(1, asset_id)) AS hash_a"),
        F.expr("bit_xor(xxhash64(2, asset_id)) AS hash_b"),
    )
    set_ids = fingerprints.groupBy(*fingerprint_keys).agg(
        F.expr("min(portfolio_id) AS set_id"), F.expr("count(*) AS copies")
    )
    with_set_id = join_summary(fingerprints, set_ids, fingerprint_keys)
    owners = cut_lineage(
        with_set_id.select("portfolio_id", *_SET_KEYS, "size", "copies")
    )

    items = distinct_holdings.join(
        owners.filter("portfolio_id = set_id"), list(PORTFOLIO_DATE_KEY)
    )
    asset_frequencies = items.groupBy(*_ASSET_KEYS).agg(F.expr("count(*) AS holders"))
    shared_items = join_summary(
        items, asset_frequencies.filter("holders > 1"), _ASSET_KEYS
    )
    return _HoldingSets(
        owners, cut_lineage(shared_items.drop("portfolio_id", "copies"))
    )


def _build_prefixes(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix and suffix length (``past``).

    The suffix is too short to meet the threshold on its own. Assets are bucketed into a bounded
    number of tiers by ascending frequency, and a prefix consists of whole tiers. Only the tier
    counts are sorted, which avoids sorting the assets of a large portfolio.
    """
    tier_expr = f"""floor(2 * log2(holders)) * {_TIERS_PER_BAND}
               + pmod(xxhash64(asset_id), {_TIERS_PER_BAND})"""
    tiered = items.selectExpr("*", f"{tier_expr} AS tier")
    reverse_cumsum = "sum(count) OVER (PARTITION BY as_of, set_id ORDER BY tier DESC)"
    cutoffs = (
        tiered.groupBy(*_SET_KEYS, "size", "tier")
        .count()
        .selectExpr("*", f"{reverse_cumsum} AS from_here")
        .filter(f"from_here * {threshold.denominator} >= size * {threshold.numerator}")
        .groupBy(*_SET_KEYS)
        .agg(F.expr("max(tier) AS last_tier"), F.expr("min(from_here - count) AS past"))
    )
    return cut_lineage(
        join_summary(tiered, cutoffs, _SET_KEYS)
        .filter("tier <= last_tier")
        .drop("tier")
    )


def _init_clusters(prefixes: DataFrame) -> DataFrame:
    """Assign each set to its own cluster and mark it for the probe side of the join (``seeks``)."""
    return prefixes.selectExpr("*", "set_id AS family", "true AS seeks")


def _apply_cluster_labels(prefixes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Label sets with known clusters, excluding each asset's largest one from the probe side."""
    labelled = _with_cluster_id(prefixes, clusters)
    largest_clusters = (
        labelled.groupBy(*_ASSET_KEYS, "family")
        .count()
        .groupBy(*_ASSET_KEYS)
        .agg(F.expr("max(struct(count, family)).family AS largest"))
    )
    joined = join_summary(labelled, largest_clusters, _ASSET_KEYS)
    return cut_lineage(joined.selectExpr("*", "family != largest AS seeks"))


def _generate_candidate_pairs(
    prefixes: DataFrame, threshold: Fraction, crowd_size: int
) -> DataFrame:
    """Return cross-cluster set pairs that share a prefix asset and could meet the threshold."""
    salt_count = _salt_count_sql("holders", crowd_size)
    probe_side = prefixes.filter("seeks").selectExpr(
        "*", f"pmod(xxhash64(set_id), {salt_count}) AS lane"
    )
    replicated_side = prefixes.selectExpr(
        "*", f"explode(sequence(0L, {salt_count} - 1)) AS lane"
    )
    matches = (
        probe_side.alias("a")
        .join(replicated_side.alias("b").hint("merge"), [*_ASSET_KEYS, "lane"])
        .filter("a.family != b.family AND (a.set_id < b.set_id OR NOT b.seeks)")
        .filter(
            _meets_threshold_sql("least(a.size, b.size)", "a.size + b.size", threshold)
        )
    )
    # Matches are fully counted up to the end of whichever prefix ends first, so that set's suffix
    # length is an upper bound on any further matches.
    max_suffix_matches = "if(a.last_tier <= b.last_tier, a.past, b.past)"
    return (
        matches.selectExpr(
            *_build_pair_exprs("a", "b"), f"{max_suffix_matches} AS room"
        )
        .groupBy(*_PAIR_KEYS)
        .agg(F.expr("count(*) + min(room) AS at_most"))
        .filter(_meets_threshold_sql("at_most", "both_sizes", threshold))
        .select(*_PAIR_KEYS)
    )


def _pair_with_pivots(hot_prefixes: DataFrame) -> DataFrame:
    pivots = top_n_per_group(
        hot_prefixes, _ASSET_KEYS, "xxhash64(asset_id, set_id)", _PIVOTS_PER_HOT_KEY
    )
    matches = join_summary(hot_prefixes.alias("a"), pivots.alias("b"), _ASSET_KEYS)
    return (
        matches.filter("a.set_id != b.set_id")
        .selectExpr(*_build_pair_exprs("a", "b"))
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that meet the threshold, with their exact ``shared_assets`` count."""
    assets = items.select(*_SET_KEYS, "asset_id")
    return (
        pairs.join(assets, _SET_KEYS)
        .join(
            assets.withColumnRenamed("set_id", "other_set"),
            [*_ASSET_KEYS, "other_set"],
            "left_semi",
        )
        .groupBy(*_PAIR_KEYS)
        .agg(F.expr("count(*) AS shared_assets"))
        .filter(_meets_threshold_sql("shared_assets", "both_sizes", threshold))
    )


def _expand_to_portfolio_pairs(
    set_pairs: DataFrame, owners: DataFrame, crowd_size: int
) -> DataFrame:
    """Expand set pairs into portfolio pairs, salting the join for sets with many portfolios."""
    salt_count = _salt_count_sql("copies", crowd_size)
    salts = owners.filter("portfolio_id = set_id").selectExpr(
        *_SET_KEYS, f"explode(sequence(0L, {salt_count} - 1)) AS lane"
    )
    salted_owners = owners.selectExpr(
        "*", f"pmod(xxhash64(portfolio_id), {salt_count}) AS lane"
    )
    other_owners = owners.selectExpr(
        "as_of", "set_id AS other_set", "portfolio_id AS other_id"
    )
    return (
        set_pairs.join(salts, _SET_KEYS)
        .join(other_owners, ["as_of", "other_set"])
        .join(salted_owners.hint("merge"), [*_SET_KEYS, "lane"])
        .filter("set_id != other_set OR portfolio_id < other_id")
        .selectExpr(
            "as_of",
            "least(portfolio_id, other_id) AS portfolio_id",
            "greatest(portfolio_id, other_id) AS other_id",
            "shared_assets",
            "both_sizes - shared_assets AS all_assets",
            "shared_assets / (both_sizes - shared_assets) AS overlap",
        )
    )


def _compute_clusters(set_pairs: DataFrame) -> DataFrame:
    edges = set_pairs.selectExpr("as_of", "set_id AS node", "other_set AS other")
    return connected_components(edges, ["as_of"]).withColumnRenamed("node", "set_id")


def _with_cluster_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = join_summary(df, clusters, _SET_KEYS, "left")
    return joined.selectExpr(
        "* EXCEPT (component)", "coalesce(component, set_id) AS family"
    )


def _salt_count_sql(count_col: str, crowd_size: int) -> str:
    return f"({count_col} - 1) DIV {crowd_size} + 1"


def _build_pair_exprs(left_alias: str, right_alias: str) -> list[str]:
    return [
        "as_of",
        f"least({left_alias}.set_id, {right_alias}.set_id) AS set_id",
        f"greatest({left_alias}.set_id, {right_alias}.set_id) AS other_set",
        f"{left_alias}.size + {right_alias}.size AS both_sizes",
    ]


def _meets_threshold_sql(
    intersection_size: str, total_size: str, threshold: Fraction
) -> str:
    """Return the SQL threshold predicate, using integer arithmetic to avoid rounding errors."""
    union_size = f"({total_size} - {intersection_size})"
    return f"{intersection_size} * {threshold.denominator} >= {union_size} * {threshold.numerator}"
