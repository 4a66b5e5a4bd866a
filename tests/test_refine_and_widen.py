"""The widened record table and the pattern-refinement report, against plain Python."""

import json
import re

import pytest

import film_model as M
from compare import assert_same
from reelsmith.plans import refine, tables


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_widened_records(spark, folder):
    recs = M.records(folder)
    keys = sorted({k for _, r in recs for k in r})
    names, seen = {}, {}
    for k in keys:
        seen[k.lower()] = seen.get(k.lower(), 0) + 1
        names[k] = k if seen[k.lower()] == 1 else f"{k}#{seen[k.lower()]}"
    df = tables.records_to_table(spark, folder)
    assert sorted(c for c in df.columns if c != "ord") == sorted(names.values())
    got = {r["ord"]: r for r in df.collect()}
    for o, r in recs:
        for k in keys:
            v = r.get(k)
            text = got[o][names[k]]
            assert (json.loads(text) if text is not None else None) == v, (o, k)


def test_refinement_counts(spark, folder):
    kept = M.dedup([(o, M.canonical(r)) for o, r in M.records(folder) if M.is_film(r)])
    texts = {"box_office": [], "budget": [], "running_time": []}
    for o, r in kept:
        box = M.flat(r.get("Box office"))
        if box is not None:
            texts["box_office"].append((o, re.sub(r"\$.*[-—–](?![a-z])", "$", box)))
        bud = M.flat(r.get("Budget"))
        if bud is not None:
            texts["budget"].append((o, re.sub(r"\[\d+\]\s*", "", re.sub(r"\$.*[-—–](?![a-z])", "$", bud))))
        items = M.as_list(r.get("Running time", M.ABSENT))
        if items is not None:
            texts["running_time"].append((o, " ".join(x for x in items if x is not None)))
    want, unmatched = [], []
    for field, stages in refine.FIELD_STAGES.items():
        flags = re.IGNORECASE if refine.IGNORE_CASE[field] else 0
        for i, (label, pats) in enumerate(stages):
            hits = [any(re.search(p, t, flags) for p in pats) for _, t in texts[field]]
            misses = sorted((o, t) for (o, t), h in zip(texts[field], hits) if not h)
            unmatched += [(field, i + 1, o, t) for o, t in misses]
            if texts[field]:
                want.append((field, i + 1, len(hits), sum(hits), tuple(t for _, t in misses[:5])))
    df = tables.pattern_refinement_loop(spark, folder)
    rows = df.collect()
    got = [(r.field, r.stage, r.values, r.matched, tuple(r.unmatched_examples)) for r in rows if r.ord is None]
    assert_same(got, want, "pattern_refinement_loop")
    assert [(r.field, r.stage, r.ord, r.text) for r in rows if r.ord is not None] == unmatched
    kept_stages = df.filter("kept").collect()
    assert len(kept_stages) == len({w[0] for w in want})


def test_refinement_examples_are_limited_before_the_shuffle(spark, sf001):
    plan = tables.pattern_refinement_loop(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
