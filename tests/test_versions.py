"""Tables that change together, whatever stops a run."""

import pytest
from reelsmith.plans import tables
from reelsmith.sources.versions import TableSet


def deliveries(spark, folder):
    return tables.read(spark, folder, "film_catalog_update"), tables.read(spark, folder, "rating_arrivals")


def test_tables_appear_together_and_keep_unchanged_folders(spark, scratch):
    root = scratch("set")
    first = TableSet(spark, root)
    assert (first.version, first.tables) == (0, {})
    first.replace("a", spark.range(3))
    first.replace("b", spark.range(4))
    assert TableSet(spark, root).version == 0
    first.commit()
    second = TableSet(spark, root)
    assert second.append("a", spark.range(5)).count() == 8
    second.marks["seen"] = "7"
    assert TableSet(spark, root).read("a").count() == 3
    assert second.commit() == 2
    third = TableSet(spark, root)
    assert (third.read("a").count(), third.read("b").count(), third.marks) == (8, 4, {"seen": "7"})
    assert third.tables["b"] == first.tables["b"]
