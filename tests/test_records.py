"""Record operators on small made-up records, including odd ones."""

import json

from pyspark.sql import functions as F

from reelsmith.functions import variants as V
from reelsmith.operators import clean, records
from reelsmith.plans import films


def recs(spark, objs):
    rows = [(i, json.dumps(o)) for i, o in enumerate(objs)]
    return records.parse_records(spark.createDataFrame(rows, "ord long, record string")).select("ord", "rec")


def test_presence_counts_even_for_null(spark):
    df = recs(spark, [
        {"Director": None, "imdb_link": "x"},
        {"Directed by": "d", "imdb_link": "x", "No. of episodes": 3},
        {"imdb_link": "x"},
        {"director": "d", "imdb_link": "x"},
        {"Directed by": "d", "imdb_link": None},
    ])
    assert [r.ord for r in films.film_records(df).orderBy("ord").collect()] == [0, 4]


def test_fold_absent_when_no_alt_key(spark):
    df = recs(spark, [{"title": "a"}, {"Hangul": "한", "Russian": None, "title": "b"}])
    folded = records.folded_keys(df, films.ALT_TITLE_KEYS)
    out = df.select("ord", F.transform_values(folded, lambda k, v: V.as_string_list(v)).alias("a")).orderBy("ord").collect()
    assert out[0].a is None
    assert out[1].a == {"Hangul": ["한"], "Russian": None}


def test_synonym_priority_and_null_winner(spark):
    df = recs(spark, [
        {"Written by": "w", "Story by": "s", "Director": "d", "Directed by": None},
        {"Released": "a", "Release date": "b"},
        {"Release Date": "c", "Original release": "o"},
        {"Length": 90},
    ])
    merged = records.merge_synonym_keys(df, films.SYNONYMS)
    m = F.col("rec")
    out = merged.select(
        "ord", V.as_string_list(m["Writer(s)"]).alias("w"), V.as_string_list(m["Director"]).alias("d"),
        V.as_string_list(m["Release date"]).alias("r"), V.as_string_list(m["Running time"]).alias("t"),
        F.map_keys(m).alias("keys"),
    ).orderBy("ord").collect()
    assert out[0].w == ["w"] and out[0].d is None and "Directed by" not in out[0].keys
    assert out[1].r == ["a"] and out[2].r == ["c"]
    assert out[3].t == ["90"]


def test_keep_first_null_ids_share_one_key(spark):
    df = spark.createDataFrame([(5, None), (2, None), (7, "tt1"), (3, "tt1")], "ord long, imdb_id string")
    got = sorted((r.ord, r.imdb_id) for r in clean.dedup_keep_first(df, ["imdb_id"], ["ord"]).collect())
    assert got == [(2, None), (3, "tt1")]


def test_keep_first_is_idempotent_and_split_independent(spark):
    rows = [(i, f"tt{i % 7}" if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "ord long, imdb_id string")
    once = clean.dedup_keep_first(df, ["imdb_id"], ["ord"])
    twice = clean.dedup_keep_first(once, ["imdb_id"], ["ord"])
    shuffled = clean.dedup_keep_first(df.repartition(13).orderBy(F.rand(3)), ["imdb_id"], ["ord"])
    a = sorted(map(tuple, once.collect()))
    assert a == sorted(map(tuple, twice.collect())) == sorted(map(tuple, shuffled.collect()))
    assert len(a) == 8


def test_sparse_threshold_is_strict(spark):
    objs = [{"a": 1, "b": 1} for _ in range(10)]
    for o in objs[:8]:
        o["a"] = None
    for o in objs[:9]:
        del o["b"]
    df = recs(spark, objs)
    kept = clean.kept_columns(df, {k: F.col("rec")[k] for k in ("a", "b")}, threshold=0.9)
    assert kept == {"a": True, "b": False}


def test_text_lists(spark):
    df = recs(spark, [{"v": "s"}, {"v": ["a", "b "]}, {"v": [1, "a"]}, {"v": None}, {"v": 5}, {}, {"v": []}])
    out = [r[0] for r in df.orderBy("ord").select(V.join_text_list(F.col("rec")["v"])).collect()]
    assert out == ["s", "a b ", None, None, None, None, ""]


def test_census_and_non_strings(spark):
    df = recs(spark, [{"a": "x", "A": None, "b": ["p"], "n": 5, "o": {"z": 1}, "t": True}])
    census = {r.key: r for r in records.raw_key_census(df).collect()}
    assert census["A"].nulls == 1 and census["a"].strings == 1 and census["b"].lists == 1
    assert census["n"].numbers == 1 and census["o"].others == 1 and census["t"].others == 1
    kinds = {r.key: r.value_type for r in records.non_string_rows(df).collect()}
    assert kinds == {"b": "array", "n": "number", "o": "object", "t": "boolean"}


def test_widen_keeps_case_distinct_keys(spark):
    df = recs(spark, [{"Release date": "a"}, {"Release Date": "b", "x": None}])
    wide = records.records_to_table(df)
    assert sorted(wide.columns) == sorted(["ord", "Release Date", "Release date#2", "x"])
    assert wide.filter(F.col("x").isNotNull()).count() == 0
