"""The filter audit against one that applies every order of the filters to every document."""

import re
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql import functions as F

from made_up import awkward_documents, frame, prose
from reelsmith.llm import audit

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def failed(docs):
    first = {}
    for doc_id, text, *_ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    out = []
    for doc_id, text, *_ in docs:
        text = text or ""
        words = [word for word in SPACE.split(text) if word]
        out.append({name for name, hit in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < doc_id}.items() if hit})
    return out


def brute_force(docs, labels):
    """Each row of the audit as a tuple, by removing documents one step after the other."""
    fails, good, toxic = failed(docs), {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    rows, shapley = {}, {}
    for part in {lang or "" for _, _, lang, *_ in docs}:
        inside = [i for i, d in enumerate(docs) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = inside
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in fails[i] for i in inside) - len(gone),
                    sum(fails[i] == {name} for i in inside),
                    sum(docs[i][0] in good for i in gone), sum(docs[i][0] in toxic for i in gone))
    return {(*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_audit_equals_applying_every_order(spark):
    docs = awkward_documents()
    docs += [(200 + i, prose(i % 7, 130) + " #" * (i % 2), ["en", "fr", None][i % 3], "a", 1) for i in range(30)]
    docs += [(300 + i, " ".join(f"w{k}" for k in range(120)), "en", "a", 1) for i in range(5)]
    labels = [(d[0], i % 2, i % 3 % 2) for i, d in enumerate(docs) if i % 4] + [(9999, 1, 1), (200, None, None)]
    found = audit.audit_text_filters(frame(spark, docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == 3 * 120 * 5
    assert set(rows) == brute_force(docs, labels)


def test_repeated_rows_and_null_ids(spark):
    docs = [(1, "same", "en", None, 1)] * 3 + [(2, "same", "fr", None, 1), (None, "same", "en", None, 1), (None, "lone", "en", None, 1)]
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int")
    rows = {row["part"]: row for row in audit.audit_text_filters(frame(spark, docs), labels).where("filter_order = 'EABCD' AND step = 1").collect()}
    assert (rows["en"].removed, rows["en"].kept, rows["fr"].removed) == (1, 4, 1)
    assert rows["en"].good_lost == 0


def test_an_empty_table_gives_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit.audit_text_filters(frame(spark, []), labels).isEmpty()


@pytest.mark.parametrize("filters", [1, 2, 3, 5, 6])
def test_least_squares_gives_the_marginal_means(filters):
    weights = audit.shapley_weights(filters)
    for i in range(filters):
        expected = [0] * (1 << filters)
        for mask in range(1 << filters):
            if not mask >> i & 1:
                times = factorial(mask.bit_count()) * factorial(filters - mask.bit_count() - 1)
                expected[mask | 1 << i] += times
                expected[mask] -= times
        # What the empty coalition removes is 0, so its factor doesn't matter.
        assert weights[i][1:] == expected[1:]


def test_other_filters_and_parts(spark):
    rows = spark.range(100).withColumn("kind", F.when(F.col("id") < 50, "low"))
    found = audit.audit_filters(rows, {"x": F.col("id") % 2 == 0, "y": F.col("id") % 3 == 0}, F.col("kind"), {"big": F.col("id") > 90})
    low = found.where("part = 'low' AND filter_order = 'yx'").orderBy("step").collect()
    assert [(r.removed, r.kept, r.redundant) for r in low] == [(17, 33, 0), (16, 17, 9)]
    with pytest.raises(ValueError, match="filters"):
        audit.audit_filters(rows, {}, F.lit("a"), {})
