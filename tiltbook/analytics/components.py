"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltbook.skew import join_summary
from tiltbook.storage.scratch import cut_lineage


def connected_components(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Assign a ``component`` to every node in a (``node``, ``other``) edge list, per group.

    Each iteration merges every node into its neighbour with the smallest hash. This shrinks any
    graph by a constant factor on average, so even a long chain needs only O(log n) iterations.
    Each component is labelled with the ID of one of its nodes.
    """
    mappings = []
    edges = cut_lineage(edges.select(*group_keys, "node", "other"))
    while True:
        mapping = _contract_nodes(edges, group_keys, seed=len(mappings))
        mappings.append(mapping)
        edges = cut_lineage(_contract_edges(edges, mapping, group_keys))
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.selectExpr(
            *group_keys, "node AS component", "component AS final"
        )
        components = join_summary(
            mapping, final_labels, [*group_keys, "component"], "left"
        ).selectExpr(*group_keys, "node", "coalesce(final, component) AS component")
    return components


def first_pass_priority(node_col: str) -> Column:
    """Return the hash used to rank nodes in the first iteration.

    A star graph centred on its lowest-hash node converges in a single iteration.
    """
    return F.xxhash64(F.lit(0), node_col)


def _contract_nodes(
    edges: DataFrame, group_keys: Sequence[str], seed: int
) -> DataFrame:
    min_hash_endpoint = (
        f"if(xxhash64({seed}, node) < xxhash64({seed}, other), node, other)"
    )
    endpoints = "explode(array(node, other)) AS node"
    candidates = edges.selectExpr(
        *group_keys, f"{min_hash_endpoint} AS offer", endpoints
    )
    representative = F.expr(f"min_by(offer, xxhash64({seed}, offer)) AS component")
    return candidates.groupBy(*group_keys, "node").agg(representative)


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    other_mapping = mapping.selectExpr(*group_keys, "node AS other", "component AS far")
    return (
        edges.transform(join_summary, mapping, [*group_keys, "node"])
        .transform(join_summary, other_mapping, [*group_keys, "other"])
        .filter("component != far")
        .selectExpr(
            *group_keys,
            "least(component, far) AS node",
            "greatest(component, far) AS other",
        )
        .distinct()
    )
