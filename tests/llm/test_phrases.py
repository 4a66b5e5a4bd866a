"""Phrases against brute force, and tries against counting by hand."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from made_up import awkward_documents, frame

from reelsmith.llm import phrases, tries
from reelsmith.llm.blocks import pack


def brute_force(docs, top, least=10, longest=3):
    counts, sizes = Counter(), Counter()
    for _, text, lang, *_ in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang or "und", *words[i : i + k]) for i in range(len(words) - k + 1))
    frequent = {key: n for key, n in counts.items() if n >= least and len(key) > 2}
    inside = {(key[0], *key[i:j]) for key, n in frequent.items() for i in range(1, len(key)) for j in range(i + 2, len(key) + 1)
              if j - i < len(key) - 1 and 100 * n >= 50 * counts[(key[0], *key[i:j])]}
    found = {}
    for key, a in frequent.items():
        if key not in inside:
            lang, *words = key
            cuts = [(10**6 * a * a // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append(
                (-score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    return [(lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
            for lang, rows in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)]


def made_up():
    docs = awkward_documents()
    few = "New york city. Was, is; the\tbig Apple!\nof the city the big apple x y ab cd ef gh ij kl".split(" ")
    draw = np.random.default_rng(3)
    docs += [(1000 + i, " ".join(draw.choice(few, 60)) + " new york city", ["en", "fr", None, "und"][i % 4], "a", 1) for i in range(300)]
    return docs


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_made_up_phrases_equal_brute_force(spark, monkeypatch, longest):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 150)  # several tries
    docs = made_up()
    rows = [tuple(row) for row in phrases.collocations(frame(spark, docs), top=40, longest=longest).collect()]
    assert len(rows) > 90
    assert sorted(rows) == sorted(brute_force(docs, 40, longest=longest))


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_phrases_of_documents_equal_brute_force(spark, request, name):
    table = spark.read.parquet(f"{request.getfixturevalue(name)}/documents.parquet")
    docs = [tuple(row) for row in table.select("doc_id", "text", "lang").collect()]
    rows = [tuple(row) for row in phrases.collocations(table).collect()]
    assert sorted(rows) == sorted(brute_force(docs, 2000))


def test_full_counters_lose_nothing(spark, monkeypatch):
    docs = made_up()
    expected = brute_force(docs, 2000)
    # With so few counters nearly every phrase passes.
    monkeypatch.setattr(phrases, "COUNTER_BITS", 3)
    assert sorted(tuple(row) for row in phrases.collocations(frame(spark, docs)).collect()) == sorted(expected)


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    big = 3_000_000_000_017
    words = spark.createDataFrame([("en", "a", big, 1), ("en", "b", big + 5, 2)], "lang string, word string, n long, id long")
    counts = spark.createDataFrame([([1], big), ([2], big + 5), ([1, 2], big - 9)], "ids array<long>, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: (words, counts))
    row = phrases.collocations(None).first()
    assert row.score == 10**6 * (big - 9) ** 2 // (big * (big + 5))


def test_no_documents_no_phrases(spark):
    assert phrases.collocations(frame(spark, [])).isEmpty()
    assert phrases.collocations(frame(spark, [(1, None, "en", "a", 1), (2, "one two", "en", "a", 1)])).isEmpty()


@pytest.mark.parametrize("words", [1, 2, 9, 700])
def test_trie_counts_all_occurrences(words):
    draw = np.random.default_rng(words)
    text, ids = draw.integers(0, words + 1, 5000), draw.permutation(10 * words + 10)[: words + 1].astype(np.int64)
    ids[0] = tries.NONE
    runs = Counter(run for k in (1, 2, 3) for i in range(len(text)) if (run := tuple(ids[text[i : i + k]])) and len(run) == k and tries.NONE not in run)
    chosen = [run for i, run in enumerate(sorted(runs)) if i % 3 != 1] + [(10**9, 5), (int(ids[-1]), 10**9)]
    trie = tries.build(np.array([[*run, *[tries.NONE] * (3 - len(run))] for run in chosen]))
    assert trie.count(text, ids).tolist() == [runs[run] for run in chosen]


def test_words_apart_by_case_and_script(spark):
    docs = [(i, "ÀB ab c Ab. x", "en", "a", 1) for i in range(10)]
    found = [row.phrase for row in phrases.collocations(frame(spark, docs)).collect()]
    assert found == ["Àb ab c ab"]


def test_texts_are_passed_over_equally_often_however_many_phrases(spark, monkeypatch):
    passes = []
    over_blocks = phrases._over_blocks
    monkeypatch.setattr(phrases, "_over_blocks", lambda *given: passes.append(1) or over_blocks(*given))
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 20)
    docs = made_up()
    assert sorted(tuple(row) for row in phrases.collocations(frame(spark, docs)).collect()) == sorted(brute_force(docs, 2000))
    assert len(passes) == 1


def test_blocks_of_a_batch_are_unpacked_one_at_a_time():
    draw = np.random.default_rng(0)
    ids = [draw.integers(0, 1 << 60, 100_000) for _ in range(20)]
    batch = pa.RecordBatch.from_pydict({"codes": [pack(np.arange(9, dtype="<i4"))] * 20, "size": [9] * 20, "ids": [x.tobytes() for x in ids]})
    tracemalloc.start()
    for wanted, (codes, found) in zip(ids, phrases._numbered([batch]), strict=True):
        assert codes.tolist() == list(range(9)) and (found == wanted).all()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * ids[0].nbytes


def test_python_workers_take_a_few_megabytes_at_a_time(spark, monkeypatch):
    sizes = []

    def largest_batch():
        rows = spark.range(0, 20, 1, 1).selectExpr("repeat(cast(id % 10 AS string), 1 << 20) AS text")
        taken = rows.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"rows": [len(batch)]}) for batch in batches), "rows long")
        return max(row.rows for row in taken.collect())

    blocks = phrases.word_blocks
    monkeypatch.setattr(phrases, "word_blocks", lambda docs: sizes.append(largest_batch()) or blocks(docs))
    before = largest_batch()
    phrases.collocations(frame(spark, made_up()))
    assert sizes[0] <= 5 < before == largest_batch()
