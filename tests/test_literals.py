"""Python literals read by Spark expressions, against Python's own reader."""

import ast
import json

from pyspark.sql import functions as F

from reelsmith.functions.literals import python_literal


def test_literals_match_python(spark):
    values = [
        [{"id": 18, "name": "Drama"}], {"name": "Children's \"best\"", "id": None}, [], None, True, [1, -2.5, [False]],
        "tab\t, nul\x00, nbsp\xa0, zero width​, \U0001f600, \U000e0001, back\\slash, \\n, \\'", "None, True: null", "", "a\nb"]
    texts = [repr(v) for v in values] + ["[1, 2,]", "{'a': 'x' , \"b\":'y',}", " [ ] ", r"'\d\v\a'", r"'\101\7\0089\377'"]
    spoiled = ["", "[", "[1", "'open", "null", "[true]", "1, 2", "{'a' 1}", "[Nonesuch]", "{'a': it's}", None]
    table = spark.createDataFrame([(t,) for t in texts + spoiled], "t string")
    found = [r[0] for r in table.select(F.to_json(python_literal(F.col("t")))).collect()]
    assert [json.loads(x)[0] if x else x for x in found[: len(texts)]] == [ast.literal_eval(t.strip()) for t in texts]
    assert found[len(texts):] == [None] * len(spoiled)
