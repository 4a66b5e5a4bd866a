"""Mixing, packing, language, quality, urls, fingerprints and tool calls."""

import json
import os
from collections import defaultdict

import numpy as np
import pytest
from made_up import SCHEMA, awkward_documents, frame, prose
from pyspark.sql import functions as F

from reelsmith.llm import language, minhash, mixing, packing, queries, quality, reputation, toolcalls


def test_poisson_inverts_the_distribution(spark):
    rates = [0.0, 0.3, 1.0, 7.5, 900.0]
    draws = spark.range(4000).select(((F.col("id") + 0.5) / 4000).alias("u"))
    row = draws.select(*(mixing.poisson(F.lit(rate), F.col("u")).alias(f"n{i}") for i, rate in enumerate(rates))).agg(
        *(f(f"n{i}") for i in range(len(rates)) for f in (F.avg, F.var_pop))).first()
    assert np.allclose(row[::2], rates, rtol=0.01, atol=0.01) and np.allclose(row[1::2], rates, rtol=0.05, atol=0.01)


def test_mixing_meets_target_shares(spark):
    rows = [(i, f"text {i:05d}", None, "ab"[i % 10 == 0] if i % 50 else None, None) for i in range(6000)]
    docs = frame(spark, rows).selectExpr("*", "7 AS copy", "8 AS rate", "9 AS target")
    mixed = mixing.mix_sources(docs, {"b": 2.0}, tempering=0.0)
    assert mixed.columns == [*SCHEMA.replace(",", "").split()[::2], "rate", "target", "copy"]
    counts = {r.source: r.n for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert counts["a"] == pytest.approx(1500, rel=0.08) and counts["b"] == pytest.approx(3000, rel=0.08)
    assert counts[None] == pytest.approx(1500, rel=0.2)
    again = mixing.mix_sources(docs.repartition(7), {"b": 2.0}, tempering=0.0)
    assert again.exceptAll(mixed).isEmpty() and mixed.exceptAll(again).isEmpty()
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_schedule(queues, length):
    """Deficit round-robin as a loop over rounds; a piece goes out once its phase is paid for."""
    total, order, turn = sum(map(sum, queues.values())), defaultdict(list), 0
    heads = {name: [(row, at, min(packing.PIECE, n - at)) for row, n in enumerate(queue) for at in range(0, n, packing.PIECE)]
             for name, (queue, _) in {k: (v, 0) for k, v in queues.items()}.items()}
    balance = dict.fromkeys(queues, 0.0)
    while any(heads.values()):
        for name, queue in heads.items():
            balance[name] += length * sum(queues[name]) / total
            while queue and 0.5 * queue[0][2] < balance[name]:
                row, at, size = queue.pop(0)
                balance[name] -= size
                order[name, row].append((at, turn))
        turn += 1
    return order


def test_schedule_is_deficit_round_robin(spark, monkeypatch):
    draw = np.random.default_rng(1)
    queues = {"a": draw.integers(1, 3000, 60).tolist(), "b": draw.integers(1, 900, 40).tolist()}
    rows = [(1000 * i + k, name, int(n)) for i, (name, queue) in enumerate(queues.items()) for k, n in enumerate(queue)]
    found = packing.schedule(spark.createDataFrame(rows, "row long, source string, tokens long")).collect()
    rounds = plain_schedule(queues, 2048)
    # Phases differ by source, which moves a piece by a round at most; sequences may lag by one more.
    for piece in found:
        name, row = "ab"[piece.row // 1000], piece.row % 1000
        turn = next(t for at, t in reversed(rounds[name, row]) if at <= piece.start)
        assert abs(turn - piece.sequence_id) <= 3


def test_packing_is_a_round_trip_in_mixed_sequences(spark, odd):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    table = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text", "lang", "source", "n_chars")
    for rows in (awkward_documents(), [tuple(row) for row in table.collect()]):
        pieces = packing.pack_documents(frame(spark, rows).selectExpr("*", "1 AS row", "2 AS tokens")).collect()
        docs, sequences = defaultdict(list), defaultdict(list)
        for piece in pieces:
            ids = np.frombuffer(piece.token_ids, "<u4").tolist()
            assert len(ids) == piece.length
            docs[piece.doc_id].append((piece.start, ids, piece.doc_tokens))
            sequences[piece.sequence_id].append((piece.offset, piece.length))
        for doc_id, text, *_ in rows:
            parts = sorted(docs[doc_id])
            ids = [i for _, part, _ in parts for i in part]
            assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
            assert [start for start, *_ in parts] == np.cumsum([0] + [len(part) for _, part, _ in parts])[:-1].tolist()
            assert {total for *_, total in parts} == {len(ids)}
        full = 0
        for parts in sequences.values():
            at = 0
            for offset, size in sorted(parts):
                assert offset == at
                at += size
            assert at <= 2048
            full += at == 2048
        assert full >= len(sequences) - 1 - len(sequences) // 200
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = queries.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97 and all(0 <= r.score <= 1 for r in found)


def test_language_of_awkward_texts(spark, monkeypatch):
    docs = frame(spark, awkward_documents())
    model = language.learn(docs)
    found = {r.doc_id: r for r in language.detect_languages(docs, *model).collect()}
    for doc_id, text, *_ in awkward_documents():
        unknown = not any(map(str.isalpha, text or ""))
        assert (found[doc_id].lang_pred == "und") == unknown and (not unknown or found[doc_id].score == 0)
    left = language.keep_recognised(docs, *model)
    assert {r.doc_id for r in left.collect()} == {i for i, r in found.items() if r.lang_pred != "und" and r.score >= 0.5}
    nothing = language.learn(docs.where("false"))
    assert {r.lang_pred for r in language.detect_languages(docs, *nothing).collect()} == {"und"}


def test_long_texts_are_counted_whole(monkeypatch):
    import pandas as pd

    texts = pd.Series([prose(1, 400), "", prose(2, 30), "x"])

    def grams():
        seen = defaultdict(int)
        for codes, owners in language._slices(texts):
            for buckets, own in language._hashed(codes, owners):
                for pair in zip(buckets.tolist(), own.tolist()):
                    seen[pair] += 1
        return seen

    whole = grams()
    monkeypatch.setattr(language, "CHARACTERS", 50)
    assert grams() == whole


def test_factorisation_machine_equals_all_pairs():
    draw = np.random.default_rng(0)
    machine = quality.FactorisationMachine(0.3, draw.normal(size=9), draw.normal(size=(9, 4)))
    x = draw.normal(size=9)
    pairs = sum(x[i] * x[j] * machine.vectors[i] @ machine.vectors[j] for i in range(9) for j in range(i))
    assert machine.logits(np.zeros(9, int), np.arange(9), x, 1)[0] == pytest.approx(0.3 + machine.weights @ x + pairs)


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    found = queries.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    right = [np.mean([r.predicted == q for r in found if r.quality == q]) for q in (0, 1)]
    assert min(right) > 0.85
    docs = frame(spark, awkward_documents())
    machine = quality.learn(docs, labels.where("false"))
    assert {r.score for r in quality.score_quality(docs, machine).collect()} == {0.5}


def test_url_parts_rules_and_reputation(spark):
    # Made-up pages: every labelled page of bad.example.com is bad, all others are good.
    urls = ["http://WWW.Example.net/en/1?a", "http://example.net", "https://x.example.com/de/2#t", "http://a.org/fr/", "nothing", None,
            "http://notexample.net/en/", "s://h?x://y/z"]
    rows = [(i, url) for i, url in enumerate(urls)]
    rows += [(100 + i, f"http://{'bad' if i % 2 else f'good{i % 20}'}.example.com/en/{i}") for i in range(400)]
    labels = [(100 + i, int(i % 2 == 0) if i % 3 else None) for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "1 AS host", "2 AS good")
    found = {r.page_id: r for r in reputation.filter_urls(
        pages, spark.createDataFrame(labels, "page_id long, good int"), queries.URL_RULES).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(8)] == [
        ("www.example.net", "/en/1", "example.net/en/"), ("example.net", "", None), ("x.example.com", "/de/2", "example.com/de/"),
        ("a.org", "/fr/", "org/fr/"), ("", "", None), ("", "", None), ("notexample.net", "/en/", "net/"), ("h", "", None)]
    assert [found[i].verdict for i in (0, 2, 3, 6)] == ["allow", "block", "allow", "block"]
    assert all(found[100 + i].verdict == ("block" if i % 2 else "allow") for i in range(400))
    empty = pages.where("false")
    assert reputation.filter_urls(empty, empty.selectExpr("page_id", "1 AS good")).count() == 0


def test_public_suffixes_can_be_given(spark):
    names = ["a.shop.com.sg", "com.sg", "x.y.b.ck", "z.www.ck", "a.b.example.org", "ck", "", "a.co.uk"]
    hosts = spark.createDataFrame([(name,) for name in names], "host string")
    found = {r.host: (r.domain, r.suffix) for r in reputation.host_domains(hosts, ["com.sg", "sg", "*.ck", "!www.ck"]).collect()}
    assert [found[name] for name in names] == [
        ("shop.com.sg", "com.sg"), ("com.sg", "com.sg"), ("y.b.ck", "b.ck"), ("www.ck", "ck"), ("example.org", "org"), ("ck", "ck"),
        ("", ""), ("co.uk", "uk")]
    assert reputation.host_domains(hosts.where("host = 'a.co.uk'")).first()[1:] == ("a.co.uk", "co.uk")
    # Made-up pages: one bad site must not taint its neighbour under the same public suffix.
    pages = spark.createDataFrame([(i, f"http://{'bad' if i % 2 else 'good'}{i % 40}.{'bad' if i % 2 else 'good'}.com.sg/") for i in range(400)],
                                  "page_id long, url string")
    outcomes = pages.where("page_id < 300").selectExpr("page_id", "1 - page_id % 2 AS good")
    fresh = spark.createDataFrame([(1000, "http://new.bad.com.sg/"), (1001, "http://new.good.com.sg/")], pages.schema)
    scores = {r.page_id: r.reputation for r in reputation.filter_urls(pages.union(fresh), outcomes, suffixes=["com.sg"]).collect()}
    assert scores[1000] < 0.2 and scores[1001] > 0.8


def test_fingerprints_estimate_similarity(spark):
    rows = awkward_documents()
    found = {r.doc_id: r for r in minhash.compare_with_edits(frame(spark, rows).selectExpr("*", "1 AS fingerprint")).collect()}
    order = sorted(rows, key=lambda row: -row[0])

    def shingles(text):
        own = text.split(None) if text.isascii() else [w for w in text.replace("\xa0", "~").split() if w]
        return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    prints = {}
    for (doc_id, text, *_), (_, following, *_) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = found[doc_id]
        assert (row.n_chars, row.edited_text) == (len(text), edited)
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        a, b = shingles(text), shingles(edited)
        assert row.near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=0.17)
    assert minhash.compare_with_edits(spark.createDataFrame([], SCHEMA)).count() == 0


CALLS = "conv_id string, turn int, call_id string, tool string, arguments string, after array<string>"
RESULTS = "conv_id string, call_id string, content string"


def test_tool_calls_are_linked_ordered_and_validated(spark):
    # Made-up calls: a chain, a cycle, an unknown need, faulty arguments, an id that recurs in another conversation and none.
    schemas = {"add": {"properties": {"a": {"type": "integer"}, "b": {"type": "number"}, "u": {"enum": ["x"]}}, "required": ["a"],
                       "additionalProperties": False}}
    calls = [
        ("c", 1, "1", "add", '{"b": 1.5, "a": 2}', None), ("c", 1, "2", "add", '{"a": "2", "z": 1}', ["1"]),
        ("c", 1, "3", "add", "[1]", ["2", "1", None]), ("c", 2, "4", "sub", "{}", ["5"]), ("c", 2, "5", "add", '{"u": "y"}', ["4"]),
        ("c", 3, "6", "add", None, ["9"]), ("c", 3, None, "add", '{"a": 1}', None), ("d", 1, "1", "add", '{"a": 7}', None)]
    results = [("c", "1", "three"), ("c", "1", "two"), ("c", "8", "lost"), ("c", None, "none"), ("d", "1", "four")]
    rows = toolcalls.link_tool_calls(
        spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), schemas).collect()
    assert len(rows) == len(calls)
    other, = (r for r in rows if r.conv_id == "d")
    assert other.message == '{"arguments":{"a":7},"id":"1","name":"add","result":"four"}' and other.errors == []
    found = {r.call_id: r for r in rows if r.conv_id == "c"}
    assert {i: r.step for i, r in found.items()} == {"1": 0, "2": 1, "3": 2, "4": None, "5": None, "6": 0, None: 0}
    assert found["1"].message == '{"arguments":{"a":2,"b":1.5},"id":"1","name":"add","result":["three","two"]}'
    assert found["1"].answered and not found["2"].answered and found["1"].errors == []
    assert found["2"].errors == ["a: not integer", "z: unknown"] and found["3"].errors == ["arguments: not a JSON object"]
    assert found["4"].errors == ["unknown tool", "after: cycle"] and found["5"].errors == ["u: not allowed", "a: missing", "after: cycle"]
    assert "after: unknown call" in found["6"].errors and json.loads(found["6"].message)["id"] == "6"


def test_calls_that_share_an_id_are_all_kept(spark):
    # Made-up calls: three of one conversation share an id, and have four results; a null conversation is one too.
    calls = [("c", 1, "1", "add", "{}", None), ("c", 1, "1", "add", "{}", None), ("c", 2, "1", "add", "{}", ["2", "9"]),
             ("c", 3, "2", "add", "{}", None), ("c", 4, "3", "add", "{}", ["1"]), (None, 1, "1", "add", "{}", None)]
    results = [("c", "1", text) for text in "abbc"] + [(None, "1", "d"), ("c", "2", None)]
    rows = toolcalls.link_tool_calls(
        spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), {"add": {}}).collect()
    again = ["call_id: repeated"]
    assert sorted((r.conv_id or "", r.turn, r.call_id, r.step, r.errors) for r in rows) == [
        ("", 1, "1", 0, []), ("c", 1, "1", 0, again), ("c", 1, "1", 0, again), ("c", 2, "1", 1, [*again, "after: unknown call"]),
        ("c", 3, "2", 0, []), ("c", 4, "3", 2, [])]
    given = [json.loads(r.message)["result"] for r in rows if (r.conv_id, r.call_id) == ("c", "1")]
    assert sorted(text for part in given for text in part) == list("abbc")
    assert {(r.conv_id, r.call_id) for r in rows if not r.answered} == {("c", "3")}


def test_nested_arguments_are_validated(spark):
    # Made-up schema and arguments.
    place = {"type": "object", "properties": {"city": {"type": "string"}, "zip": {"type": ["integer", "null"]}}, "required": ["city"],
             "additionalProperties": False}
    schema = {"type": "object", "description": "a trip", "additionalProperties": {"type": "number"}, "properties": {
        "from": place, "stops": {"type": "array", "items": place}, "grid": {"items": {"items": {"enum": [1, "x", None]}}}}}
    cases = {
        '{"from":{"city":"A","zip":null},"stops":[{"city":"B","zip":7}],"grid":[[1,"x"],[null],[]],"km":1.5}': [],
        '{"from":{"zip":"7","a\\nb":1},"km":"far"}': ["from.zip: not integer or null", "from.city: missing", "from.a\nb: unknown", "km: not number"],
        '{"stops":[{"city":"B"},{"city":1},"C"]}': ["stops[1].city: not string", "stops[2]: not object"],
        '{"from":[],"stops":{},"grid":[[1,"1"],2]}': ["from: not object", "stops: not array", "grid[0][1]: not allowed"],
        '{"from":null}': ["from: not object"], "null": ["arguments: not a JSON object"], "{": ["arguments: not a JSON object"]}
    rows = spark.createDataFrame([(text,) for text in cases], "arguments string")
    found = rows.select("arguments", toolcalls.argument_errors(F.lit("go"), F.col("arguments"), {"go": schema}).alias("errors"))
    assert {r.arguments: r.errors for r in found.collect()} == cases
    numbers = {"12345678901234567890": True, "1.0": True, "-2": True, "1e40": True, "1.5": False, "12345678901234567890.5": False, '"1"': False}
    given = spark.createDataFrame([(f'{{"a": {text}}}', text) for text in numbers], "arguments string, text string")
    errors = toolcalls.argument_errors(F.lit("go"), F.col("arguments"), {"go": {"properties": {"a": {"type": "integer"}}}})
    assert {r.text: r.errors == [] for r in given.select("text", errors.alias("errors")).collect()} == numbers
    for part in ({"minimum": 1}, {"items": {"pattern": "a"}}, {"properties": {"b": {"maxLength": 1}}}, {"items": [{}]}):
        with pytest.raises(ValueError, match="unsupported"):
            toolcalls.argument_errors(F.lit("go"), F.lit("{}"), {"go": {"properties": {"a": part}}})
