"""Loads that must not lose rows, whatever the cluster or the files look like."""

import os
import time

import pytest

from reelsmith.operators import records


def test_many_and_awkward_keys(spark):
    table = records.parse_records(spark.createDataFrame([(1, '{"ord": 5, "a`b": 1}'), (2, "{}")], "ord long, record string"))
    assert records.records_to_table(table).columns == ["ord#row", "a`b", "ord"]
    assert records.key_presence_filter(table, any_of=[f"k{i}" for i in range(40)] + ["ord"], none_of=["z"]).count() == 1
