"""Test table versioning, upserts, staging and concurrent actions."""

from random import Random
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tests.support import to_local_path, values
from tiltbook.plans.parallel import run_concurrently
from tiltbook.storage.editions import (
    get_current_version_path,
    new_edition,
    publish_table,
)
from tiltbook.storage.keyed_table import KeyedTable
from tiltbook.storage.scratch import get_scratch_root, staged

SCHEMA = "key int, value string"


@pytest.fixture
def stored(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], compact_after=3
    )


def test_uncommitted_version_is_never_current(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_current_version_path(spark, root)
    publish_table(spark.range(1), root)
    with pytest.raises(InterruptedError), new_edition(spark, root) as version_path:
        spark.range(2).write.parquet(version_path)
        raise InterruptedError
    assert spark.read.parquet(get_current_version_path(spark, root)).count() == 1

    publish_table(spark.range(3), root)
    assert to_local_path(get_current_version_path(spark, root)).name == "edition=000003"
    assert spark.read.parquet(get_current_version_path(spark, root)).count() == 3


def test_upserts_match_dict_semantics_across_compactions(spark, stored):
    rng, expected_by_key = Random(0), {}
    assert stored.read().collect() == []
    for _ in range(14):
        batch = {
            key: rng.choices(["a", None], k=rng.randint(0, 3))
            for key in rng.sample(range(6), 3)
        }
        rows = [(key, value) for key, group in batch.items() for value in group]
        keys_df = spark.createDataFrame(list(zip(batch)), "key int")
        stored.upsert(spark.createDataFrame(rows, SCHEMA), keys_df)
        expected_by_key |= batch
        expected = [
            (key, value) for key, group in expected_by_key.items() for value in group
        ]
        assert sorted(values(stored.read(), "key value"), key=repr) == sorted(
            expected, key=repr
        )


def test_compaction_rewrites_only_upserted_keys(spark, stored, tmp_path):
    stored.upsert(spark.range(100).selectExpr("int(id) AS key", "'first' AS value"))
    for key in (1, 2, 1):
        stored.upsert(spark.createDataFrame([(key, "later")], SCHEMA))
    assert (
        spark.read.parquet(get_current_version_path(spark, str(tmp_path))).count() == 2
    )
    assert stored.read().count() == 100


def test_failed_upsert_preserves_existing_data(spark, stored):
    stored.upsert(spark.createDataFrame([(1, "kept")], SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "int(id) AS key", "if(id = 7, raise_error('stop'), 'new') AS value"
    )
    with pytest.raises(PySparkException):
        stored.upsert(failing_df)
    assert values(stored.read(), "key value") == [(1, "kept")]
    stored.upsert(spark.createDataFrame([(2, "added")], SCHEMA))
    assert values(stored.read(), "key value") == [(1, "kept"), (2, "added")]


def test_staging_directory_is_cleaned_up_on_failure(spark):
    with pytest.raises(InterruptedError), staged(spark.range(3)) as df:
        staging_dir = to_local_path(df.inputFiles()[0]).parent
        assert df.count() == 3
        raise InterruptedError
    assert staging_dir.parent.exists() and not staging_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=sc, conf={}))


def test_concurrent_actions_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def set_and_get_label(label: str) -> str:
        sc.setLocalProperty("label", label)
        barrier.wait()
        return sc.getLocalProperty("label")

    assert run_concurrently(
        spark, lambda: set_and_get_label("a"), lambda: set_and_get_label("b")
    ) == ["a", "b"]
