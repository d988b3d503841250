"""Periodic runs: stretches in which a text says the same words over and over.

A run is a stretch of words with smallest period q, at least ``least_repeats`` periods and ``least_words`` words long,
that no neighbouring word extends. By the runs theorem, each run holds a Lyndon word of its period's length that
is the longest one at its place, in the order of the words or in the reverse order. So one candidate per place
and order is enough; suffix trees of the text and of its reversal tell how far it extends in both directions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.llm.common import slices, text_bytes
from chargewise.llm.suffix_tree import SuffixTree, next_smaller

#: Text whose words are compared at a time; a longer text is taken alone.
SLICE_BYTES = 4 << 20
#: Words that are compared at once to find stretches worth a suffix tree.
GRAM = 5
RUNS = "array<struct<start: long, length: long, period: long>>"
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def runs(words: np.ndarray, least_repeats: int = 4, least_words: int = 6) -> np.ndarray:
    """All runs of a sequence of positive integers, as rows (start, length, period) in this order."""
    size = len(words)
    forward, backward = SuffixTree(words), SuffixTree(words[::-1])
    found = []
    for ranks in (forward.places, forward.reversed_ranks()):
        place = np.arange(size)
        after = next_smaller(ranks)[:-1]  # the longest Lyndon word from here on ends before the next smaller suffix
        fits = (after - place) * least_repeats <= size
        place, after = place[fits], after[fits]
        right = forward.common(place, after)
        left = backward.common(size - place, size - after)
        found.append(np.stack([place - left, after + right - place + left, after - place], axis=1))
    rows = np.concatenate(found)
    rows = rows[rows[:, 1] >= np.maximum(least_words, least_repeats * rows[:, 2])]
    return np.unique(rows, axis=0)


def repetitive_stretches(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Stretches (start, end) that hold all runs of at least 4 periods and 6 words; ``owner`` tells the texts apart.

    In such a run, each word lies in five words that come back after at most three words, or that the run holds
    three times. What has neither is cut away until nothing changes. Ordinary text soon vanishes.
    """
    place, part = np.arange(len(words)), owner
    while True:
        whole = np.flatnonzero(part[GRAM - 1:] == part[:1 - GRAM]) if len(place) >= GRAM else place[:0]
        mixed = part[whole].astype(np.uint64)
        for k in range(GRAM):
            mixed = (mixed ^ words[place[whole + k]].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        order = np.argsort(mixed, kind="stable")
        mixed, at = mixed[order], whole[order]
        again = mixed[1:] == mixed[:-1]
        close = again & (np.diff(at) <= 3)
        thrice = again[1:] & again[:-1]
        chosen = np.zeros(len(at), bool)
        for mask, width in ((close, 2), (thrice, 3)):
            for k in range(width):
                chosen[k:k + len(mask)] |= mask
        covered = np.zeros(len(place) + 1, np.int64)
        np.add.at(covered, at[chosen], 1)
        np.add.at(covered, at[chosen] + GRAM, -1)
        stays = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
        unchanged = len(stays) == len(place)
        place, part = place[stays], part[stays]
        opens = np.ones(len(place), bool)
        opens[1:] = (np.diff(place) > 1) | (np.diff(part) != 0)
        if unchanged or not len(place):
            first = np.flatnonzero(opens)
            return np.stack([place[first], place[np.append(first[1:], len(place)) - 1] + 1], axis=1) if len(
                first) else np.empty((0, 2), np.int64)
        part = np.cumsum(opens)


def runs_of_texts(texts: list[list[bytes]], least_repeats: int, least_words: int) -> list[np.ndarray]:
    """The runs of each text, given as its words."""
    numbers: dict[bytes, int] = {}
    for text in texts:
        for word in text:
            if word not in numbers:
                numbers[word] = len(numbers) + 1
    words = np.fromiter((numbers[word] for text in texts for word in text), np.int64)
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for start, end in repetitive_stretches(words, owner).tolist():
        number = owner[start]
        # Small numbers keep the tree's branches small.
        stretch = np.unique(words[start:end], return_inverse=True)[1] + 1
        rows = runs(stretch, least_repeats, least_words)
        rows[:, 0] += start - (ends[number] - sizes[number])
        found[number].append(rows)
    return [np.concatenate(f) if f else np.empty((0, 3), np.int64) for f in found]


def collapsed(words: list[bytes], found: np.ndarray) -> list[bytes]:
    """The words without those that any run holds after its first period."""
    if not len(found):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def _find(batches: Iterator[pa.RecordBatch], least_repeats: int, least_words: int,
          digest: bool) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text", SLICE_BYTES)):
        texts = [text.as_py().split() for text in batch.column("text")]
        found = runs_of_texts(texts, least_repeats, least_words)
        kept = [b" ".join(collapsed(words, rows)) for words, rows in zip(texts, found)]
        names = [c for c in batch.schema.names if c != "text"]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        rows = np.concatenate(found)
        structs = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], fields=list(RUN_TYPE.value_type))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in names), pa.array([len(t) for t in texts], pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends), structs),
             pa.array([hashlib.sha256(k).hexdigest() for k in kept] if digest else [k.decode() for k in kept],
                      pa.string())],
            [*names, "n_words", "runs", "kept"])


def find_runs(docs: DataFrame, least_repeats: int = 4, least_words: int = 6, text_column: str = "text",
              keep: tuple[str, ...] = ("doc_id",), digest: bool = False) -> DataFrame:
    """The periodic runs of every text, and the text with each run reduced to its first period.

    ``least_repeats`` is 4 or more and ``least_words`` 6 or more. Returns the columns named in ``keep`` and

    * ``n_words``: words of the text,
    * ``runs``: structs of start (number of a word, from 0), length and period in words, by start, then period,
    * ``kept``: the words that no run holds after its first period, joined by one space; with ``digest``, their SHA-256.

    A null or empty text has no words and no runs. Every row is judged alone, so repeated rows and repeated ids give
    repeated results. A text of any length is taken whole; a task needs about 500 bytes for each word of
    its longest repetitive stretch. An empty table gives an empty result.
    """
    if least_repeats < 4 or least_words < 6:
        raise ValueError("runs are found from 4 repeats and 6 words on")
    inputs = docs.select(*(F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)), text_bytes(text_column).alias("text"))
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in inputs.schema if f.name != "text"]
    out = inputs.mapInArrow(partial(_find, least_repeats=least_repeats, least_words=least_words, digest=digest),
                            ", ".join([*kept, "n_words long", f"runs {RUNS}", "kept string"]))
    return out.withColumnsRenamed({f"keep_{i}": c for i, c in enumerate(keep)})
