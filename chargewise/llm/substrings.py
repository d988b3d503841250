"""Removal of passages that occur more than once in a corpus.

A window is ``window`` consecutive words of one document. Every window gets a
rolling polynomial hash (Rabin-Karp). Spark deals the hashes out by value, so equal
windows meet and repeated ones are found; overlapping repeated windows merge into
the longest intervals, and the words in them are removed.

How it holds at scale:

* Each task hashes a batch of texts and sends each hash once per batch, so a passage
  that a third of all documents share arrives once per batch and not once per document.
* Hashes travel in packed blocks, sorted and as differences, in place of a row each.
* The number of blocks' slots follows the size of the corpus; no task gets more than
  about ``SLOT_WINDOWS`` hashes.
* A batch that dealt to very many slots would send blocks of a few hashes. So large corpora deal in two steps: to
  fewer slots first, where the hashes of many batches meet, and from there, each hash once, to the final ones.

Two different windows are taken for equal only if their 64-bit hashes agree.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chargewise.llm.common import (kept_columns, pack_ints, read_texts, row_keys, slices, text_bytes, unpack_ints,
                                   written)

#: Windows that meet in one slot, on average.
SLOT_WINDOWS = 250_000
#: Slots that a batch deals its hashes to directly, at most.
DIRECT_SLOTS = 1024
#: Bytes of text that are hashed together.
BATCH_BYTES = 4 << 20
#: Bytes of text that are cleaned at a time.
CLEANED_BYTES = 1 << 20
#: Odd multiplier of the rolling hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

BLOCKS = pa.schema([("slot", pa.int64()), ("batch", pa.int64()), ("hashes", pa.binary()), ("places", pa.binary()),
                    ("keys_a", pa.binary()), ("keys_b", pa.binary()), ("lengths", pa.binary()),
                    ("batches", pa.binary())])
BLOCKS_DDL = ("slot long, batch long, hashes binary, places binary, "
              "keys_a binary, keys_b binary, lengths binary, batches binary")
SPANS_DDL = "key_a long, key_b long, spans array<struct<start:int,end:int>>"


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Hash of each ``window`` consecutive word hashes; equal sequences have equal hashes."""
    n = len(words) - window + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = np.full(len(words), BASE, np.uint64), np.full(n, INVERSE, np.uint64)
    up[0] = down[0] = 1
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumprod(up, out=up)
    up *= words
    np.cumsum(up, out=sums[1:])
    hashes = sums[window:] - sums[:n]
    hashes *= np.cumprod(down, out=down)
    # Spread the low bits' entropy over all bits; this maps no two values to one.
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _deal(hashes: np.ndarray, places: np.ndarray, slots: int, batch: int | None = None,
          batches: np.ndarray | None = None) -> Iterator[tuple]:
    """A block per slot of sorted hashes, which are all of one batch or each of its own."""
    slot_of = (hashes // np.uint64((1 << 64) // slots + 1)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(slot_of, prepend=-1))
    for start, end in zip(cuts, [*cuts[1:], len(hashes)]):
        yield (int(slot_of[start]), batch, pack_ints(np.diff(hashes[start:end], prepend=np.uint64(0))),
               pack_ints(places[start:end]), None, None, None,
               None if batches is None else pack_ints(batches[start:end]))


def _blocks(rows: list[tuple]) -> list[pa.Array]:
    return [pa.array(c, f.type) for c, f in zip(zip(*rows), BLOCKS)]


def _hash_blocks(batches: Iterator[pa.RecordBatch], window: int, slots: int) -> Iterator[pa.RecordBatch]:
    """Blocks of window hashes by slot, and for each batch one row that describes its documents."""
    for batch in (part for whole in batches for part in slices(whole, "text", BATCH_BYTES)):
        hashed = []
        for text in batch.column("text"):
            words = text.as_py().split()
            hashed.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
        lengths = np.fromiter(map(len, hashed), np.int64, len(hashed))
        hashed = np.concatenate(hashed)
        hashes = window_hashes(hashed, window)
        # The last starts of each document would reach into the next one.
        ends = np.cumsum(lengths)
        inside = np.arange(len(hashes)) + window <= np.repeat(ends, lengths)[:len(hashes)]
        places = np.flatnonzero(inside)
        order = np.argsort(hashes[places], kind="stable")
        places = places[order]
        hashes = hashes[places]
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        again = ~new
        again[:-1] |= again[1:]
        keys = [batch.column(k).to_numpy() for k in ("key_a", "key_b")]
        number = int(np.bitwise_xor.reduce(keys[0] * np.arange(1, 2 * len(lengths), 2)))
        rows = [(number % slots, number, None, pack_ints(np.sort(places[again])), *map(pack_ints, (*keys, lengths)),
                 None)]
        # What isn't needed any more would take up memory next to the blocks.
        places, hashes = places[new], hashes[new]
        del hashed, inside, order, new, again
        rows += _deal(hashes, places, slots, number)
        yield pa.RecordBatch.from_arrays(_blocks(rows), schema=BLOCKS)


def _repeated(slots: int, deal_on: bool = False) -> Callable[[pa.Table], pa.Table]:
    def repeated(blocks: pa.Table) -> pa.Table:
        """Of one slot: the places of hashes that other batches have too; rows without hashes pass through.

        With ``deal_on``, one of each hash goes on to its final slot.
        """
        done = blocks.filter(pa.compute.is_null(blocks["hashes"]))
        blocks = blocks.filter(pa.compute.is_valid(blocks["hashes"]))
        if not blocks.num_rows:
            return done
        hashes = [np.cumsum(unpack_ints(x.as_py()), dtype=np.uint64) for x in blocks["hashes"]]
        batches = np.concatenate([
            np.full(len(h), batch) if each is None else unpack_ints(each).view(np.int64)
            for h, batch, each in zip(hashes, blocks["batch"].to_pylist(), blocks["batches"].to_pylist())])
        places = np.concatenate([unpack_ints(x.as_py()) for x in blocks["places"]])
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes, kind="stable")
        hashes, places, batches = hashes[order], places[order], batches[order]
        later = np.zeros(len(hashes), bool)
        later[1:] = hashes[1:] == hashes[:-1]
        again = later.copy()
        again[:-1] |= later[1:]
        found = np.flatnonzero(again)
        found = found[np.lexsort((places[found], batches[found]))]
        parts = np.split(found, np.flatnonzero(np.diff(batches[found])) + 1) if len(found) else []
        rows = [(int(batches[part[0]]) % slots, int(batches[part[0]]), None, pack_ints(places[part]),
                 None, None, None, None) for part in parts]
        if deal_on:
            rows += _deal(hashes[~later], places[~later], slots, batches=batches[~later])
        return pa.concat_tables([done, pa.Table.from_arrays(_blocks(rows), schema=BLOCKS)]) if rows else done

    return repeated


def _spans_of(window: int) -> Callable[[pa.Table], pa.Table]:
    def spans(rows: pa.Table) -> pa.Table:
        """Of one batch: the merged intervals of repeated windows, per document."""
        described = next(r for r in rows.to_pylist() if r["lengths"] is not None)
        lengths = unpack_ints(described["lengths"]).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        places = np.unique(np.concatenate([unpack_ints(x.as_py()) for x in rows["places"]])).astype(np.int64)
        owner = np.searchsorted(starts + lengths, places, side="right")
        # A window that begins after the end of the one before it, or in another document, opens an interval.
        opens = np.ones(len(places), bool)
        opens[1:] = (np.diff(places) > window) | (np.diff(owner) > 0)
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(places)) - 1 if len(first) else first
        owner = owner[first]
        documents, counts = np.unique(owner, return_counts=True)
        pairs = pa.StructArray.from_arrays(
            [pa.array((places[first] - starts[owner]).astype(np.int32)),
             pa.array((places[last] + window - starts[owner]).astype(np.int32))], ["start", "end"])
        offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
        keys = [pa.array(unpack_ints(described[k]).view(np.int64)[documents]) for k in ("keys_a", "keys_b")]
        return pa.Table.from_arrays([*keys, pa.ListArray.from_arrays(offsets, pairs)], ["key_a", "key_b", "spans"])

    return spans


def repeated_spans(docs: DataFrame, window: int = 35, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Word intervals ``spans`` (start, end; end exclusive) that repeated windows cover.

    One row for each distinct pair of id and text with any such interval, named by
    ``key_a`` and ``key_b`` (``row_keys`` of id and text). The result is written.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    slots = max(64, size // 6 // SLOT_WINDOWS)
    texts = docs.select(*row_keys(id_column, text_column), text_bytes(text_column).alias("text"))
    direct = slots if slots <= DIRECT_SLOTS else math.isqrt(slots)
    blocks = texts.mapInArrow(partial(_hash_blocks, window=window, slots=direct), BLOCKS_DDL)
    if direct < slots:
        # So many batches meet that their blocks are as large again when they are dealt on.
        meeting = F.pmod("batch", F.lit(max(1, size // BATCH_BYTES // direct)))
        blocks = blocks.groupBy("slot", meeting.alias("meeting")).applyInArrow(_repeated(slots, deal_on=True), BLOCKS_DDL)
    found = blocks.groupBy("slot").applyInArrow(_repeated(slots), BLOCKS_DDL)
    spans = found.groupBy("batch").applyInArrow(_spans_of(window), SPANS_DDL)
    return written(spans.dropDuplicates(["key_a", "key_b"]), "repeated-spans")


def _without_spans(batches: Iterator[pa.RecordBatch], text_column: str, digest: bool) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, text_column, CLEANED_BYTES)):
        n_words, n_removed, kept = [], [], []
        for text, spans in zip(read_texts(batch.column(text_column)), batch.column("spans")):
            words = text.split()
            n_words.append(len(words))
            for span in reversed(spans.as_py() or []):
                del words[span["start"]:span["end"]]
            n_removed.append(n_words[-1] - len(words))
            out = b" ".join(words)
            kept.append(hashlib.sha256(out).hexdigest() if digest else out.decode())
        rest = [c for c in batch.schema.names if c not in ("text", "spans")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in rest), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.string())], [*rest, "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text",
                   keep: list[str] | None = None, digest: bool = False) -> DataFrame:
    """Each document without the words that repeated windows cover.

    A window is repeated if its word sequence starts anywhere else in the corpus,
    the same document included. Repeats are judged on the input, so every occurrence
    goes, the first too. Returns the columns named in ``keep`` (the id if None) and

    * ``n_words``: words of the text, ``n_removed``: those removed,
    * ``kept``: the words left, joined by one space; with ``digest``, their SHA-256 in hex.

    A null or empty text has no words; texts shorter than a window stay whole; rows
    that repeat an id and its text are documents of their own, so they repeat each other.
    An empty table gives an empty result.
    """
    keep = keep or [id_column]
    spans = repeated_spans(docs, window, id_column, text_column)
    columns, text = kept_columns(docs, keep, text_column)
    inputs = docs.select(*columns, *row_keys(id_column, text_column))
    joined = inputs.join(spans, ["key_a", "key_b"], "left").drop("key_a", "key_b")
    kept = [f for f in joined.schema if f.name.startswith("keep_")]
    ddl = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept),
                     "n_words long, n_removed long, kept string"])
    out = joined.mapInArrow(partial(_without_spans, text_column=text, digest=digest), ddl)
    return out.withColumnsRenamed({f"keep_{i}": c for i, c in enumerate(keep)})
