"""Packing and the corpus pipeline with texts, sources and labels that are out of the ordinary."""

import logging
import os
from collections import defaultdict

import numpy as np
import pytest
from made_up import SCHEMA, awkward_documents, frame, prose
from tokenizers import Tokenizer

import corpus_pipeline
from reelsmith.llm import packing


def test_white_space_runs_of_any_length_are_packed(spark):
    rows = [(1, " " * 2_000_000, None, "a", None), (2, "a" + "\n" * 1_000_000 + "b<|endoftext|>", None, "a", None), (3, "short", None, "b", None)]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    found = defaultdict(dict)
    for piece in packing.pack_documents(frame(spark, rows)).collect():
        found[piece.doc_id][piece.start] = np.frombuffer(piece.token_ids, "<u4")
    for doc_id, text, *_ in rows:
        ids = np.concatenate([part for _, part in sorted(found[doc_id].items())])
        assert ids.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 1]


def test_a_source_without_share_comes_last(spark):
    lengths = spark.createDataFrame([(i, "abc"[i % 3], 700) for i in range(90)], "row long, source string, tokens long")
    pieces = packing.schedule(lengths, shares={"a": 3, "b": 1, "c": 0}).collect()
    assert sum(piece.length for piece in pieces) == 90 * 700
    ends = max((p.sequence_id, p.offset) for p in pieces if p.row % 3 < 2)
    assert all((p.sequence_id, p.offset) > ends for p in pieces if p.row % 3 == 2)
    with pytest.raises(ValueError, match="negative"):
        packing.schedule(lengths, shares={"a": -1})


def stages(spark, docs):
    """The documents left after each stage but the last, whose pieces come as they are."""
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema if len(kept) < 4 else None)
        kept.append(docs.collect())
    return kept


def test_stages_keep_what_they_should(spark):
    texts = {i: prose(i, 80) for i in range(40)}
    texts |= {100: texts[0] + "\n", 101: texts[1].replace(" ", "  "), 102: "", 103: None, 104: "123 456", 105: texts[2]}
    docs = frame(spark, [(i, text, "en", "ab"[i % 2], None) for i, text in texts.items()])
    recognised, single, apart, mixed, packed = stages(spark, docs)
    assert {row.doc_id for row in recognised} == set(texts) - {102, 103, 104}
    # Of equal texts the longest stays, then the one with the smallest id.
    assert {row.doc_id for row in single} == set(range(2, 40)) | {100, 101}
    assert {row.doc_id for row in apart} == {row.doc_id for row in single}
    assert {row.doc_id for row in mixed} <= {row.doc_id for row in apart} and len(mixed) > 20
    assert all(row.text == texts[row.doc_id] for row in mixed)
    assert sorted(row.doc_id for row in packed if row.start == 0) == sorted(row.doc_id for row in mixed)


def test_without_labels_all_documents_stay(spark, caplog):
    docs = frame(spark, [(i, text, None, source, n) for i, text, _, source, n in awkward_documents()])
    with caplog.at_level(logging.WARNING, logger="reelsmith.llm.language"):
        kept = corpus_pipeline.identified_languages(spark, docs, "")
    assert kept.count() == docs.count() and "no language was learned" in caplog.text


def test_an_empty_table_gives_no_sequences(spark, scratch):
    folder = scratch("corpus")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
