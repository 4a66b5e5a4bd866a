"""Made-up documents with awkward rows, for the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Invented words; the texts below mean nothing.
WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "ve") for b in ("", "ra", "nt", "do", "shi", "ql", "é", "w.")]


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(words))


def awkward_documents():
    """Null, empty, blank, short and very long texts, copies, near copies, null sources and languages."""
    base, long = prose(1, 120), prose(2, 30_000)
    texts = [
        base, base, base.replace(" ", "\n", 5), base + " end", None, "", " \t\n ", "one", "one two three", "Ünïcode ÀÉ ß 😀 x",
        long, long[: len(long) // 2], prose(3, 60) + " " + base, base.upper(), "!!! 123 ???", "a\x00b\x0b\x0cc\r\nd", prose(4, 21), prose(4, 20),
        "word " * 300, "1 2 3 4 5 6", " nbsp em", prose(5, 500),
    ]
    sources = ["a", "b", None, "a", "a", "", "c"]
    return [(i * 7 % 101, text, ["en", None, "fr"][i % 3], sources[i % 7], None) for i, text in enumerate(texts)]


def frame(spark, rows, partitions=3):
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)
