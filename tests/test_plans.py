"""Plan shape: native expressions only, no pair-producing joins, pruned scans, partial aggregation."""

import pytest

from reelsmith.plans import tables

WRITERS = {"table_replace", "table_create", "table_append", "movies_database_export"}
JOBS = sorted(
    name for name in dir(tables)
    if not name.startswith("_") and callable(getattr(tables, name)) and name not in WRITERS
    and getattr(getattr(tables, name), "__module__", "") == tables.__name__ and name != "read"
)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_pair_joins(spark, sf001, name):
    plan = plan_of(getattr(tables, name)(spark, sf001))
    for node in ("EvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"


def test_rating_counts_read_only_needed_columns_and_combine_map_side(spark, sf001):
    plan = plan_of(tables.group_count(spark, sf001))
    assert "ReadSchema: struct<userId:bigint,movieId:bigint,rating:double>" in plan
    assert "partial_count" in plan


def test_keep_first_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(tables.dedup_keep_first(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_movies_with_ratings_joins_aggregated_counts(spark, sf001):
    plan = plan_of(tables.movies_with_ratings(spark, sf001))
    assert "film_ratings" not in plan
    assert "HashAggregate" in plan


def test_catalog_scan_prunes_columns(spark, sf001):
    plan = plan_of(tables.flag_to_boolean(spark, sf001))
    assert "ReadSchema: struct<id:string,video:string>" in plan
