"""Positions, quantiles and deep slices against sorting in one place."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsmith.operators import profile


def test_deep_slices(spark):
    df = spark.range(3000).select((2999 - F.col("id")).alias("at"), F.col("id").alias("other"))
    rows = profile.ordered_slice(df, "at", 2, 2, [(1, 4), (2500, 2502), (2998, 3005), (9000, 9002)]).collect()
    assert [tuple(r) for r in rows] == [(p, 2999 - p, p) for p in (0, 1, 2, 3, 2500, 2501, 2998, 2999)]
