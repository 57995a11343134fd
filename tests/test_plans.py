"""Test the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from tiltbook.queries.directory import discover_queries

QUERIES = discover_queries()

# Jobs and models execute eagerly, so their final plans reveal little about the work done.
LAZY_MODULES = ("holdings", "contributors", "daily", "factors", "sectors", "countries")


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    """Yield a function that returns a query's physical plan with auto-broadcast disabled."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")

    def explain(name: str) -> str:
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    yield explain
    spark.conf.set(conf_key, original_value)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if query.__module__.endswith(LAZY_MODULES)
    ],
)
def test_plan_avoids_single_partition_cross_join_python_udf_and_broadcast(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|EvalPython", plan)
    # The only explicit broadcast is the list of twenty assets per date.
    assert ("Broadcast" in plan) == (name == "firmwide_contributors")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("holdings_clean", 0),
        ("return_attribution_series", 0),
        ("catalog_scan", 0),
        ("stock_selection", 1),
        ("risk_decomposition", 4),
        ("top_contributors", 2),
    ],
)
def test_shuffle_counts(plan_of, name, shuffles):
    assert len(re.findall(r"\(\d+\) Exchange", plan_of(name))) == shuffles


@pytest.mark.parametrize(
    "name", ["top_contributors", "firmwide_contributors", "risk_decomposition"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"Arguments: .*(row_number|rank)\(.*Partial", plan_of(name))


def test_monthly_ranking_is_partitioned_by_row_number_bucket(plan_of):
    assert re.search(r"row_no#\d+L div 10000", plan_of("risk_decomposition"))


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("stock_selection")
    assert "EqualTo(report,specific)" in plan
    assert "world_contrib" not in plan


@pytest.mark.parametrize(
    "name", ["report_discovery", "missing_reports", "unused_export_files"]
)
def test_file_matching_does_not_read_file_contents(plan_of, name):
    assert "file_text" not in plan_of(name)


@pytest.mark.parametrize("name", ["report_scan", "subtable_slice"])
def test_file_text_is_never_sorted_and_only_large_files_are_shuffled_twice(
    plan_of, name
):
    plan = plan_of(name)
    pattern = r"\(\d+\) (Exchange|Sort)\nInput.*(file_text|lines)#|length\(file_text#\d+\) (<=|>)"
    steps = [" ".join(filter(None, groups)) for groups in re.findall(pattern, plan)]
    assert steps == [
        "<=",
        "Exchange file_text",
        ">",
        "Exchange file_text",
        "Exchange lines",
    ]
