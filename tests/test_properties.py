"""Property: formatting a dollar amount and parsing it back gives the amount."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelsmith.functions import text as T

scaled = st.tuples(st.integers(0, 99_999), st.integers(0, 9), st.sampled_from(["million", "billion", "Million", "millon"]))
grouped = st.integers(1_000, 10**15)


def money_text(kind, value):
    if kind == "scaled":
        whole, tenth, word = value
        return f"${whole}.{tenth} {word}", float(Decimal(f"{whole}.{tenth}").scaleb(9 if "b" in word.lower() else 6))
    return f"${value:,}", float(value)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(scaled.map(lambda v: ("scaled", v)), grouped.map(lambda v: ("grouped", v))), min_size=1, max_size=40))
def test_formatted_amounts_parse_back(spark, amounts):
    cases = [money_text(kind, value) for kind, value in amounts]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = [r["v"] for r in T.with_money(df, F.col("t"), "v", "s").orderBy("i").collect()]
    assert got == [v for _, v in cases]
