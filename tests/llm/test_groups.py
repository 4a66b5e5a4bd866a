"""Exact and near duplicates, repeated passages and connected components against brute force."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from made_up import SCHEMA, awkward_documents, frame, prose

from reelsmith.llm import exact, queries, repeats, simhash
from reelsmith.llm.components import connected_components

WHITE = re.compile(r"[\x20\x09-\x0D]+")


def words(text):
    return [word for word in WHITE.split(text or "") if word]


def documents(spark, folder):
    return [tuple(row) for row in spark.read.parquet(os.path.join(folder, "documents.parquet")).select(
        "doc_id", "text", "lang", "source", "n_chars").collect()]


@pytest.fixture(params=["made up", "sf001", "odd"])
def rows(request, spark, sf001, odd):
    return awkward_documents() if request.param == "made up" else documents(spark, {"sf001": sf001, "odd": odd}[request.param])


def least_reachable(nodes, links):
    top = {node: node for node in nodes}

    def root(x):
        while top[x] != x:
            x = top[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        top[b] = a
    return {node: root(node) for node in nodes}


def test_components_match_union_find(spark):
    draw = np.random.default_rng(3)
    links = [(int(a), int(b)) for a, b in draw.integers(0, 400, (300, 2))] + [(900 + i, 901 + i) for i in range(60)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links + [(None, 4)], "x long, y long")).collect()}
    wanted = least_reachable({n for link in links for n in link}, links)
    assert found == {n: c for n, c in wanted.items() if n in found}
    assert set(wanted) - set(found) == {n for n in wanted if all(a == b for a, b in links if n in (a, b))}


def brute_fingerprint(text):
    low = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in words(text)]
    shingles = [" ".join(low[i : i + 4]) for i in range(max(1, len(low) - 3))] if low else []
    ones = [0] * 64
    for shingle in shingles:
        h = xxhash.xxh64_intdigest(shingle.encode(), seed=42)
        for bit in range(64):
            ones[bit] += h >> bit & 1
    return sum(1 << bit for bit in range(64) if 2 * ones[bit] > len(shingles))


def test_near_duplicates_match_all_pairs(spark, rows):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(frame(spark, rows)).collect()}
    prints = {row[0]: brute_fingerprint(row[1]) for row in rows}
    values = np.array(list(prints.values()), np.uint64)
    ids = list(prints)
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None]) <= 4)
    groups = least_reachable(ids, [(ids[a], ids[b]) for a, b in near if a < b])
    assert found == {i: (f"{prints[i]:016x}", groups[i]) for i in ids}


def close_fingerprints(spark, seed):
    """Random fingerprints, each with twelve others one to six bits away, as a list and a table."""
    draw = np.random.default_rng(seed)
    values = {int(x) for x in draw.integers(0, 2**63, 30, np.int64)}
    for value in list(values):
        for _ in range(12):
            flips = draw.choice(64, draw.integers(1, 7), replace=False)
            values.add(int(np.uint64(value % 2**64 ^ sum(1 << int(bit) for bit in flips)).astype(np.int64)))
    values = sorted(values)
    return values, spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")


def pairs_within(values, most):
    bits = np.array(values, np.int64).view(np.uint64)
    return {(int(a), int(b)) for a, b in np.argwhere(np.bitwise_count(bits[:, None] ^ bits[None]) <= most) if a < b}


@pytest.mark.parametrize("most", [1, 4, 5])
def test_close_pairs_are_complete_and_made_once(spark, most):
    values, table = close_fingerprints(spark, most)
    found = [tuple(sorted((r.a, r.b))) for r in simhash.close_pairs(simhash.segment_keys(table), most).collect()]
    assert len(found) == len(set(found)) and set(found) == pairs_within(values, most)


@pytest.mark.parametrize("most", [1, 2, 3, 4])
@pytest.mark.parametrize("crowded", [0, 6])
def test_crowded_keys_lose_no_link(spark, monkeypatch, most, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    values, table = close_fingerprints(spark, most)
    found = {tuple(sorted((r.a, r.b))) for r in simhash.links(table, most).collect()}
    wanted = pairs_within(values, most)
    assert found <= wanted
    assert least_reachable(range(len(values)), found) == least_reachable(range(len(values)), wanted)


def test_exact_duplicates_match_grouping(spark, rows, monkeypatch):
    monkeypatch.setattr(exact, "LIVE", 8)  # makes digests leave the index early
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[WHITE.sub("", text or "")].append((-len(text or ""), doc_id))
    wanted = {
        doc_id: (min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, group in groups.items() for _, doc_id in group}
    found = exact.exact_duplicates(frame(spark, rows)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == wanted and len(found) == len(rows)


def test_cuckoo_index_inserts_deletes_and_grows():
    draw = np.random.default_rng(0)
    keys = draw.integers(0, 2**63, (20_000, 4)).astype(np.uint64)
    index = exact.CuckooIndex(64)
    assert (index.find(keys) < 0).all()
    numbers = np.concatenate([index.insert(part) for part in np.array_split(keys, 13)])
    assert (index.find(keys) == numbers).all() and index.buckets * exact.SLOTS >= len(keys)
    index.delete(numbers[::3])
    found = index.find(keys)
    assert (found[::3] == -1).all() and (np.delete(found, np.s_[::3]) == np.delete(numbers, np.s_[::3])).all()
    again = index.insert(keys[::3])
    assert (index.find(keys[::3]) == again).all()


def test_cuckoo_index_verifies_hits():
    keys = np.zeros((40, 4), np.uint64)
    keys[:, 3] = range(40)  # all share their buckets and tag
    index = exact.CuckooIndex()
    index.insert(keys[:8])
    assert (index.find(keys)[:8] == range(8)).all() and (index.find(keys)[8:] == -1).all()


def brute_removal(rows, depth):
    """Windows in order of document and start; each after the first of its kind covers its words."""
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        own = words(text)
        gone = set()
        for start in range(len(own) - depth + 1):
            window = tuple(own[start : start + depth])
            if window in seen:
                gone.update(range(start, start + depth))
            seen.add(window)
        out[doc_id] = (len(own), len(gone), " ".join(word for i, word in enumerate(own) if i not in gone))
    return out


def test_repeats_match_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_CHARACTERS", 50_000)
    monkeypatch.setattr(repeats, "SORTED_AT_ONCE", 3_000)
    found = repeats.remove_repeats(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == brute_removal(rows, 20)


def test_rows_without_id_or_with_a_repeated_one(spark):
    text = prose(9, 50)
    twice = frame(spark, [(3, text, None, None, None), (3, text, None, None, None), (None, text, None, None, None)])
    assert {(r.doc_id, r.n_removed) for r in repeats.remove_repeats(twice).collect()} == {(3, 0), (None, 0)}
    assert {(r.doc_id, r.keep_id, r.group_size) for r in exact.exact_duplicates(twice).collect()} == {(3, 3, 3), (None, 3, 3)}
    assert {(r.doc_id, r.component_id) for r in simhash.near_duplicates(twice).collect()} == {(3, 3), (None, 3)}


def test_only_texts_with_repeats_are_shuffled(spark, monkeypatch):
    passage = prose(70, 30)
    docs = frame(spark, [(i, f"{prose(100 + i, 40)} {passage if i % 50 == 0 else ''}", "en", "a", 1) for i in range(400)])
    spans = repeats.repeated_spans(docs)
    marked = {row.doc_id for row in repeats._may_repeat(docs.select("doc_id", "text"), spans).where("repeats").collect()}
    assert marked == {row.doc_id for row in spans.collect()} == set(range(50, 400, 50))
    expected = sorted(repeats.remove_repeats(docs).collect())
    monkeypatch.setattr(repeats, "MARKS", 2)  # every document may have repeats
    assert sorted(repeats.remove_repeats(docs).collect()) == expected
    assert {row.doc_id for row in expected if row.n_removed == 30} == set(range(50, 400, 50))


@pytest.mark.parametrize("job", [exact.exact_duplicates, simhash.near_duplicates, repeats.remove_repeats])
def test_empty_tables_and_extra_columns(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
    clashing = frame(spark, awkward_documents()).selectExpr("*", "1 AS digest", "2 AS node", "3 AS starts", "4 AS fingerprint", "5 AS keep_id")
    assert job(clashing).count() == len(awkward_documents())


def test_dropping_keeps_one_row_per_group(spark):
    docs = frame(spark, awkward_documents()).selectExpr("*", "doc_id AS keep_id", "1 AS _id", "2 AS _hash", "3 AS _digest")
    for drop, groups in ((exact.drop_exact_duplicates, exact.exact_duplicates), (simhash.drop_near_duplicates, simhash.near_duplicates)):
        left = drop(docs)
        assert left.columns == docs.columns
        found = groups(docs).collect()
        key = "keep_id" if hasattr(found[0], "keep_id") else "component_id"
        assert sorted(r.doc_id for r in left.collect()) == sorted({r[key] for r in found})


def test_dropping_tells_rows_with_one_id_apart(spark):
    text, other = prose(6, 50), prose(7, 50)
    rows = [(1, text, None, None, None), (2, text, None, None, None), (2, other, None, None, None), (None, text, None, None, None)]
    for drop in (exact.drop_exact_duplicates, simhash.drop_near_duplicates):
        assert sorted((r.doc_id, r.text) for r in drop(frame(spark, rows)).collect()) == [(1, text), (2, other)]


def test_windows_are_named_by_both_hashes():
    nodes = np.array([(7, 1), (7, 2), (7, 1)], repeats.NODE)
    first, later = repeats._later(nodes, np.arange(3), np.zeros(3, np.int32))
    assert sorted(first) == [0, 1] and list(later) == [2]


def test_the_jobs_read_whole_tables(spark, sf001):
    total = len(documents(spark, sf001))
    for job in (queries.near_duplicate_groups, queries.exact_duplicate_groups, queries.repeated_passages):
        assert job(spark, sf001).count() == total


def test_the_index_of_fingerprints_is_never_broadcast(spark):
    prints = spark.createDataFrame([(n, n * n) for n in range(50)], "node long, fingerprint long")
    plan = simhash.close_pairs(simhash.segment_keys(prints), 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_few_documents_are_searched_without_broadcasting_their_index(spark, monkeypatch):
    searched = []
    monkeypatch.setattr(simhash, "connected_components", lambda links: searched.append(links) or connected_components(links))
    simhash.near_duplicates(frame(spark, awkward_documents()))
    assert "Broadcast" not in searched[0]._jdf.queryExecution().executedPlan().toString()
