"""Tests for minimax sharding against a dynamic programming reference."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_df, get_executed_plan
from tests.support import values
from tiltbook.llm.sharding import assign_shards, write_shards


def shard(spark, rows, n_shards):
    df = create_df(spark, rows, "id long, size long, name string")
    return assign_shards(df, n_shards, F.col("size"), F.col("name"), F.col("id"))


def compute_shard_loads(spark, sizes, n_shards) -> list[int]:
    sharded_df = shard(
        spark, [(i, size, str(i)) for i, size in enumerate(sizes)], n_shards
    )
    rows = values(sharded_df, "shard slot id size")
    assert [row[2] for row in rows] == list(range(len(sizes)))
    by_shard = [
        list(shard_rows)
        for _, shard_rows in itertools.groupby(rows, key=lambda row: row[0])
    ]
    assert [shard_rows[0][0] for shard_rows in by_shard] == list(
        range(min(n_shards, len(sizes)))
    )
    assert all(
        [row[1] for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in by_shard
    )
    return [sum(row[3] for row in shard_rows) for shard_rows in by_shard]


def compute_optimal_max_load(sizes, n_shards) -> int:
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(n_shards - 1):
        candidates = (
            np.maximum(best[: i + 1], end - prefix_sums[: i + 1])
            for i, end in enumerate(prefix_sums)
        )
        best = np.array([loads.min() for loads in candidates])
    return best[-1]


@pytest.mark.parametrize(
    "count, shards, tail", [(40, 1, 2), (60, 5, 1.1), (5000, 8, 1.3), (3000, 20, 0.8)]
)
def test_minimises_max_shard_load(spark, count, shards, tail):
    rng = random.Random(count)
    sizes = [int(10 * rng.paretovariate(tail)) for _ in range(count)]
    assert max(compute_shard_loads(spark, sizes, shards)) == compute_optimal_max_load(
        sizes, shards
    )


@pytest.mark.parametrize(
    "sizes, shards, loads",
    [
        ([1] * 20 + [500] + [1] * 40, 4, [20, 500, 20, 20]),
        ([1] * 9, 8, [2, 1, 1, 1, 1, 1, 1, 1]),
        ([7, 3], 8, [7, 3]),
        ([], 8, []),
    ],
)
def test_shard_loads_with_skewed_or_few_groups(spark, sizes, shards, loads):
    assert compute_shard_loads(spark, sizes, shards) == loads


def test_group_is_colocated_at_position_of_its_first_row(spark, tmp_path):
    rows = [(i, 1, "hot" if i % 3 == 0 else str(i)) for i in range(90)]
    sharded_df = shard(spark, rows, 3)
    assert not any(
        node in get_executed_plan(sharded_df)
        for node in ("Python", "Arrow", "Cartesian")
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/part-*"))
    written_ids = [
        row_id
        for file in files
        for row_id in pq.ParquetFile(file).read()["id"].to_pylist()
    ]
    assert written_ids == [*range(0, 90, 3), *(i for i in range(90) if i % 3)]
    assert Counter(values(sharded_df, "shard")) == {(0,): 30, (1,): 30, (2,): 30}


def test_edge_case_rows(odd_docs):
    sharded_df = assign_shards(
        odd_docs, 3, F.octet_length("text"), F.col("text"), F.col("doc_id")
    )
    assert sharded_df.columns == odd_docs.columns
    rows = sharded_df.collect()
    assert len({(row.shard, row.slot) for row in rows}) == odd_docs.count()
    assert len({(row.text, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert {row.key for row in rows} == {"mine"}
    with pytest.raises(ValueError):
        assign_shards(odd_docs, 0, F.lit(1), F.col("text"), F.col("doc_id"))
