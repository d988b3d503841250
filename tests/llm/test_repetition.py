"""Shared lines and periodic runs against plain re-computations on small made-up rows."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from chargewise.llm import lines, periodic
from chargewise.llm.queries import describe_runs
from chargewise.llm.suffix_tree import SuffixTree

# hashes, dropped, lines, runs and key_a clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, hashes string, dropped string, lines string, runs string, key_a string"
REST = ("a", "b", "c", "d", "e")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _docs(spark, texts):
    """Documents of the texts, with a repeated row and a row without an id."""
    rows = [(i, t, *REST) for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[1], *REST)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_lines_that_many_documents_hold_are_dropped(spark, nothing):
    rng = random.Random(4)
    notes = ["Menu", " menu\t", "MENU\r", "© Éditeur", "© éditeur", "", "  ", "x"]
    texts = ["\n".join(rng.choices([*notes, *(f"line {i}" for i in range(60))], k=rng.randint(1, 30))) for _ in range(60)]
    texts += [None, "", "\n", "\n\n", "one", "Menu\n" * 20_000 + "the end"]
    rows, docs = _docs(spark, texts)
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(lower)
    for min_docs, min_chars in ((10, 1), (25, 2)):
        held = Counter(k for r in rows for k in {key(line) for line in (r[1] or "").split("\n")})
        expected = Counter()
        for r in rows:
            whole = (r[1] or "").split("\n")
            kept = [line for line in whole if len(key(line)) < min_chars or held[key(line)] < min_docs]
            expected[r[0], len(whole), len(whole) - len(kept), "\n".join(kept)] += 1
        found = lines.drop_frequent_lines(docs, min_docs, min_chars)
        assert Counter(map(tuple, found.collect())) == expected
    assert lines.drop_frequent_lines(nothing).collect() == []


def test_lines_are_dropped_alike_whether_common_or_rare(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"all\nsome {i % 3}\nown {i}") for i in range(9)], "doc_id long, text string")
    results = []
    for share in (0.0, 0.5, 1.0):
        monkeypatch.setattr(lines, "HOT_SHARE", share)
        results.append(sorted(map(tuple, lines.drop_frequent_lines(docs, 3, keep=["text"]).collect())))
    assert results[0] == results[1] == results[2] == sorted((f"all\nsome {i % 3}\nown {i}", 3, 2, f"own {i}") for i in range(9))


def _runs(words):
    """All runs by comparing the words with themselves, shifted by every period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def _repetitive_texts():
    rng = random.Random(9)
    texts = []
    for _ in range(400):
        words = rng.choices("abc", k=rng.randint(0, 20))
        while rng.random() < 0.6:
            root = rng.choices("abcdefgh", k=rng.randint(1, 7))
            words += (root * 8)[:rng.randint(3, 7) * len(root) + rng.randint(-1, 2)] + rng.choices("abxyz", k=rng.randint(0, 3))
        texts.append(rng.choice([" ", "\n\t"]).join(words))
    return texts


def test_runs_and_what_is_left_without_them(spark, nothing):
    long = " ".join([*"pqrst" * 8_000, *(str(i) for i in range(20_000)), *"uv" * 5])
    rows, docs = _docs(spark, [*_repetitive_texts(), None, "", " \n", "no no no no no", "no no no no no no", "É É É É É É é"])
    expected = Counter()
    for r in rows:
        words = WORD.findall(r[1] or "")
        found = _runs(words)
        gone = {i for start, length, period in found for i in range(start + period, start + length)}
        expected[r[0], len(words), tuple(found), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    got = periodic.find_runs(docs).collect()
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.kept) for r in got) == expected
    assert sum(len(runs) for _, _, runs, _ in expected) > 300
    row = periodic.find_runs(spark.createDataFrame([(1, long)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(0, 40_000, 5), (60_000, 10, 2)]
    assert periodic.find_runs(nothing).collect() == []
    with pytest.raises(ValueError):
        periodic.find_runs(docs, least_repeats=2)


def test_the_most_repeated_run_is_described(spark):
    texts = ["a a a a a a b c b c b c b c b c b c", "x y z", None, "a a a a a a . b b b b b b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in describe_runs(docs).collect()}
    best = {i: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for i, r in rows.items()}
    assert best == {0: (2, 0, 6, 1, 6000), 1: (0, None, None, None, None), 2: (0, None, None, None, None),
                    3: (2, 0, 6, 1, 6000)}


def test_common_extensions():
    rng = np.random.default_rng(7)
    for _ in range(150):
        words = rng.integers(1, 4, rng.integers(1, 25))
        size, tree = len(words), SuffixTree(words)
        one, other = (a.ravel() for a in np.meshgrid(np.arange(size + 1), np.arange(size + 1)))
        one, other = one[one != other], other[one != other]

        def common(i, j):
            return next((k for k in range(size) if max(i, j) + k >= size or words[i + k] != words[j + k]), size)

        assert tree.common(one, other).tolist() == [common(i, j) for i, j in zip(one, other)]
        suffixes = [tuple(words[i:].tolist()) for i in range(size + 1)]
        assert np.argsort(tree.places).tolist() == sorted(range(size + 1), key=suffixes.__getitem__)
