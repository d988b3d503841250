"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from chargewise.llm import substrings
from chargewise.llm.common import kept_columns

SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def test_one_row_of_each_group_survives_whole(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(2000)]
    twice, unnamed, unnamed_twice, renamed, half_named = (" ".join(rng.choices(words, k=60)) for _ in range(5))
    rows = [(1, twice), (1, twice), (None, unnamed), (None, unnamed_twice), (None, unnamed_twice), (5, renamed),
            (3, renamed), (3, renamed), (None, half_named), (7, half_named), (8, None), (8, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    expected = Counter([(1, twice), (None, unnamed), (None, unnamed_twice), (3, renamed), (7, half_named), (8, None)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert Counter(map(tuple, kept.select("doc_id", "text").collect())) == expected
    cleaned = corpus_pipeline.drop_repeated_passages(spark, kept, "")
    assert Counter(map(tuple, cleaned.select("doc_id", "text").collect())) == expected


def test_tasks_get_kept_texts_once_and_clean_them_in_parts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    columns, text = kept_columns(docs, ["doc_id", "text"], "text")
    assert docs.select(*columns).columns == ["keep_0", "keep_1"] and text == "keep_1"
    columns, text = kept_columns(docs, ["doc_id"], "text")
    assert [tuple(r) for r in docs.select(*columns).collect()] == [(1, b"a b"), (2, b"")] and text == "text"

    texts = ["word  " * 50_000, None] * 10
    batch = pa.table({"keep_0": pa.array(texts), "spans": pa.nulls(20, SPANS)}).to_batches()[0]
    parts = list(substrings._without_spans(iter([batch]), "keep_0", digest=False))
    assert len(parts) > 1 and [t for p in parts for t in p["keep_0"].to_pylist()] == texts
    assert [n for p in parts for n in p["n_words"].to_pylist()] == [50_000, 0] * 10
