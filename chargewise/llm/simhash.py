"""Near-duplicate documents by SimHash fingerprints that are compared bit plane by bit plane.

1. Each text becomes a 64-bit fingerprint: a bit is 1 if it is set in more than half of
   the hashes of the text's word shingles.
2. Equal fingerprints are one node from here on, however many documents share them.
3. Fingerprints within ``radius`` bits of each other agree on at least ``BLOCKS - radius``
   of ``BLOCKS`` bit blocks. For each choice of that many blocks, fingerprints that agree on
   them meet in a task; no pair within the radius is missed.
4. There, candidates lie as bit planes, 64 to a machine word. Carry-save counters add up the
   differing bits of 64 pairs at once, and words in which every pair has passed the radius
   drop out early.
5. Links merge into groups: first inside each task, then across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chargewise.llm.common import text_bytes, written
from chargewise.llm.components import connected_components, merge_labels
from chargewise.llm.tiles import in_tiles

BITS = 64
#: Seed of the shingle hash, as in Spark's own xxhash64().
SEED = 42
#: Blocks that a fingerprint is cut into; more than the largest radius.
BLOCKS = 5
#: Fingerprints of one candidate group that a task compares at once.
TILE_ROWS = 4096
#: Pairs of a fingerprint and a word of 64 candidates that are counted at once.
STEP = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text; zero without a word."""
    words = text.lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(p, SEED) for p in parts], "<u8")
    counts = np.zeros(BITS, np.int64)
    # 255 rows at most fit into counters of a byte, and eight of these are added as one integer.
    for start in range(0, len(hashes), 255):
        bits = np.unpackbits(hashes[start:start + 255].view(np.uint8), bitorder="little")
        counts += bits.view(np.uint64).reshape(-1, 8).sum(axis=0, dtype=np.uint64).view(np.uint8)
    ones = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(ones.view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([fingerprint(text.as_py(), shingle) for text in batch.column("text")], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("id"), found], ["id", "fingerprint"])


def close_pairs(values: np.ndarray, first: np.ndarray, size: np.ndarray,
                radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of values of the same group that differ in at most ``radius`` bits.

    Groups are runs of ``values`` (uint64): ``first`` and ``size`` say where each lies.
    """
    words = -(-size // 64)
    word_start = np.cumsum(words) - words
    group = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(values)) - first[group]
    # planes[b, w]: bit b of the 64 values in word w.
    lanes = np.zeros((words.sum() * 64, 8), np.uint8)
    slot = word_start[group] * 64 + place
    lanes[slot] = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    bits = np.unpackbits(lanes, axis=1, bitorder="little").reshape(-1, 64, 64)
    planes = np.ascontiguousarray(np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")).view("<u8")[:, :, 0]
    filled = np.zeros(words.sum() * 64, bool)
    filled[slot] = True
    filled = np.packbits(filled, bitorder="little").view("<u8")
    value_at = np.full(words.sum() * 64, -1)
    value_at[slot] = np.arange(len(values))

    # Each value meets the words of its group from its own word on.
    own_word = word_start[group] + place // 64
    meets = word_start[group] + words[group] - own_word
    ends = np.cumsum(meets)
    everything = np.uint64(0xFFFFFFFFFFFFFFFF)
    for start in range(0, int(ends[-1]) if len(ends) else 0, STEP):
        pair = np.arange(start, min(start + STEP, int(ends[-1])))
        query = np.searchsorted(ends, pair, side="right")
        word = own_word[query] + pair - (ends[query] - meets[query])
        counters = [np.zeros(len(pair), np.uint64) for _ in range(max(1, radius.bit_length()))]
        over = ~filled[word]
        for b in range(BITS):
            ones = (values[query] >> np.uint64(b)) & np.uint64(1)
            carry = planes[b][word] ^ (np.uint64(0) - ones)
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            # Past the radius: an overflow, or a count whose bits spell more than the radius.
            over |= carry | _more_than(counters, radius)
            if b % 8 == 7:
                alive = over != everything
                query, word, over = query[alive], word[alive], over[alive]
                counters = [c[alive] for c in counters]
                if not len(query):
                    break
        if len(query):
            row, lane = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            left, right = query[row], value_at[word[row] * 64 + lane]
            later = left < right
            yield left[later], right[later]


def _more_than(counters: list[np.ndarray], most: int) -> np.ndarray:
    """Lanes whose count, spelled by bit planes, is above ``most``."""
    above = np.zeros_like(counters[0])
    equal = ~above
    for i in reversed(range(len(counters))):
        if most >> i & 1:
            equal = equal & counters[i]
        else:
            above |= equal & counters[i]
            equal = equal & ~counters[i]
    return above


def _links(radius: int) -> Callable[[pa.Table], pa.Table]:
    def links(rows: pa.Table) -> pa.Table:
        """For one bin of candidate groups: each fingerprint with the first of its local group."""
        columns = [rows[c].to_numpy() for c in ("tile_b", "tile_a", "key", "choice")]
        order = np.lexsort(columns)
        changed = np.zeros(len(order), bool)
        changed[0] = True
        for c in columns:
            changed[1:] |= np.diff(c[order]) != 0
        values = rows["fingerprint"].to_numpy()[order]
        first = np.flatnonzero(changed)
        size = np.diff(np.append(first, len(values)))
        # Groups of one have no pair.
        keep = np.repeat(size > 1, size)
        values, size = values[keep], size[size > 1]
        first = np.cumsum(size) - size
        labels = np.arange(len(values))
        for left, right in close_pairs(values.view(np.uint64), first, size, radius):
            labels = merge_labels(labels, left, right)
        linked = np.flatnonzero(labels != np.arange(len(values)))
        return pa.table({"a": values[linked], "b": values[labels[linked]]})

    return links


def link_fingerprints(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``radius`` bits.

    ``fingerprints`` has one long column of distinct values. Of the pairs in a group only
    as many are returned as hold it together.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be from 0 to {BLOCKS - 1}")
    value, = fingerprints.columns
    cuts = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    choices = []
    for chosen in combinations(range(BLOCKS), BLOCKS - radius):
        mask = sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in chosen)
        choices.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    rows = fingerprints.select(
        F.col(value).alias("fingerprint"),
        F.posexplode(F.array(*(F.col(value).bitwiseAND(F.lit(m)) for m in choices))).alias("choice", "key"))
    tiled = in_tiles(rows, ["choice", "key"], "fingerprint", TILE_ROWS)
    # Several small groups share a bin, as most groups have one or two rows.
    bins = max(64, fingerprints.count() * len(choices) // TILE_ROWS)
    binned = tiled.withColumn("bin", F.pmod(F.xxhash64("choice", "key", "tile_a", "tile_b"), F.lit(bins)))
    return (binned.select("bin", "fingerprint", "choice", "key", "tile_a", "tile_b")
            .groupBy("bin").applyInArrow(_links(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns the id, ``fingerprint`` (16 hex digits) and ``component_id``: the smallest id
    that can be reached over fingerprints within ``radius`` bits, the document's own included.

    Texts are lower-cased (A-Z) and cut at white space; a text of up to ``shingle`` words is one
    shingle. Null texts and texts without a word have fingerprint zero and so are duplicates of
    each other. Repeated rows stay, each with its group. A null id never names a group, unless no
    document in it has an id. An empty table gives an empty result.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    printed = written(
        docs.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text"))
        .mapInArrow(partial(_fingerprints, shingle=shingle), f"id {id_type}, fingerprint long"), "fingerprints")
    classes = written(printed.groupBy("fingerprint").agg(F.min("id").alias("smallest")), "fingerprint-classes")
    labels = connected_components(link_fingerprints(classes.select("fingerprint"), radius))
    members = (classes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = members.groupBy("component").agg(F.min("smallest").alias("component_id"))
    groups = written(members.select("fingerprint", "component")
                     .join(written(smallest, "component-ids"), "component")
                     .select("fingerprint", "component_id"), "fingerprint-groups")
    return (printed.join(groups, "fingerprint")
            .select(F.col("id").alias(id_column),
                    F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
