"""Approximate nearest-neighbour search over portfolio style exposures.

Each date's portfolios are sorted along several randomly rotated and shifted Z-order curves, then
partitioned into blocks of bounded size. Neighbours are searched within each block, and the nearest
across all curves are kept. Cost is linear in the number of portfolios, regardless of skew.
All dates use the same algorithm; the result is exact when a date fits in a single block.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.operators.ranking import top_n_per_group, add_group_positions
from tiltbook.skew import join_summary
from tiltbook.storage.scratch import cut_lineage
from tiltbook.terms import PORTFOLIO_DATE_KEY, STYLE_COLUMNS

_BLOCK_KEYS = ["as_of", "curve", "block"]


def find_nearest_peers(
    vectors: DataFrame, count: int = 5, block_size: int = 1024, num_curves: int = 10
) -> DataFrame:
    """Return each portfolio's ``count`` nearest neighbours on the same date, ranked by distance.

    Distances are exact. Increasing ``num_curves`` or ``block_size`` improves recall.
    """
    if block_size < 2 * (count + 1):
        raise ValueError("A block must hold at least twice a portfolio and its peers.")
    points = cut_lineage(
        vectors.selectExpr(
            *PORTFOLIO_DATE_KEY, f"array({', '.join(STYLE_COLUMNS)}) AS point"
        )
    )
    max_abs_by_date = points.groupBy("as_of").agg(
        F.expr("max(greatest(array_max(point), -array_min(point))) AS reach")
    )
    blocks = _assign_z_order_blocks(
        join_summary(points, max_abs_by_date, ["as_of"]), block_size, num_curves
    )
    candidates = _search_blocks(blocks, count).drop("rank_no").distinct()
    nearest = top_n_per_group(
        candidates, PORTFOLIO_DATE_KEY, "distance, peer_id", count
    )
    return nearest.select(*PORTFOLIO_DATE_KEY, "rank_no", "peer_id", "distance")


def _assign_z_order_blocks(
    points: DataFrame, block_size: int, num_curves: int
) -> DataFrame:
    """Split each Z-order curve evenly into blocks of ``block_size / 2`` to ``block_size`` rows."""
    num_dims = len(STYLE_COLUMNS)
    rng = np.random.default_rng(0)
    rotations = np.linalg.qr(rng.normal(size=(num_curves, num_dims, num_dims)))[0]
    shifts = rng.uniform(0.25, 0.75, size=(num_curves, num_dims))

    @F.pandas_udf("binary")
    def encode_z_order(
        point: pd.Series, max_abs: pd.Series, curve: pd.Series
    ) -> pd.Series:
        curve_idx = curve.to_numpy()
        normalised = (
            np.stack(point.to_numpy()) / max_abs.replace(0, 1).to_numpy()[:, None]
        )
        rotated = np.einsum(
            "nij,nj->ni", rotations[curve_idx], normalised / (4 * np.sqrt(num_dims))
        )
        grid = (np.clip(rotated + shifts[curve_idx], 0, 1) * (2**32 - 1)).astype(
            ">u4", order="C"
        )
        bits = np.unpackbits(
            grid.view(np.uint8).reshape(len(grid), num_dims, 4), axis=2
        )
        interleaved = np.packbits(
            bits.transpose(0, 2, 1).reshape(len(grid), -1), axis=1
        )
        return pd.Series([code.tobytes() for code in interleaved])

    encoded = points.selectExpr(
        "*", f"explode(sequence(0, {num_curves - 1})) AS curve"
    ).select(
        *PORTFOLIO_DATE_KEY,
        "point",
        "curve",
        encode_z_order("point", "reach", "curve").alias("code"),
    )
    indexed = add_group_positions(
        cut_lineage(encoded), ["as_of", "curve"], ["code", "portfolio_id"]
    )
    block_expr = f"position * ((group_size - 1) DIV {block_size} + 1) DIV group_size"
    return indexed.selectExpr(
        *PORTFOLIO_DATE_KEY, "point", "curve", f"{block_expr} AS block"
    )


def _search_blocks(blocks: DataFrame, count: int) -> DataFrame:
    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        # Sort by ID so that distance ties resolve to the smallest ID.
        block = block.sort_values("portfolio_id")
        ids = block["portfolio_id"].to_numpy()
        row_idx = np.arange(len(block))
        points = np.stack(block["point"].to_numpy())
        centred = points - np.median(points, axis=0)
        # Squared distances minus a per-row constant, which does not affect the ranking.
        relative_sq_dists = centred @ (-2 * centred.T)
        relative_sq_dists += (centred**2).sum(axis=1)
        relative_sq_dists[row_idx, row_idx] = np.inf

        num_peers = min(count, len(block) - 1)
        peer_idx = np.empty((num_peers, len(block)), dtype=int)
        for rank in range(num_peers):
            peer_idx[rank] = relative_sq_dists.argmin(axis=1)
            relative_sq_dists[row_idx, peer_idx[rank]] = np.inf
        distances = np.linalg.norm(points[peer_idx] - points, axis=2)
        order = np.lexsort((peer_idx, distances), axis=0)
        return pd.DataFrame(
            {
                "portfolio_id": np.tile(ids, num_peers),
                "as_of": block["as_of"].iloc[0],
                "rank_no": np.repeat(
                    np.arange(1, num_peers + 1, dtype=np.int32), len(block)
                ),
                "peer_id": ids[peer_idx[order, row_idx]].ravel(),
                "distance": distances[order, row_idx].ravel(),
            }
        )

    schema = (
        "portfolio_id bigint, as_of date, rank_no int, peer_id bigint, distance double"
    )
    return blocks.groupBy(*_BLOCK_KEYS).applyInPandas(search_block, schema)
