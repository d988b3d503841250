"""Document quality: word and repetition counts, and compression bands.

Text that zstandard shrinks far more than prose repeats itself; text that it hardly shrinks is
random data, keys or encoded files. Short texts shrink less, so the band of accepted ratios
depends on the length. Chunks of fixed size and the rest after them are judged as well, so that a bad
stretch shows in a long document.

Fixed bands reject what is no prose in any corpus. Where a corpus has enough texts of a length, whole texts must also
lie in a narrower band around their usual ratio, which is measured over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chargewise.llm.common import text_bytes, written
from chargewise.llm.substrings import window_hashes

SYMBOLS = b"#*$%&|<>"
SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes of UTF-8 that continue a character.
CONTINUED = bytes(range(0x80, 0xC0))

#: From this many bytes on: the lowest and highest accepted ratio of compressed to plain size.
#: Shorter texts than the first are not judged, as a ratio says little about them.
BANDS = ((100, 0.45, 1.20), (400, 0.35, 0.90), (1_000, 0.30, 0.80), (4_000, 0.25, 0.75), (16_000, 0.20, 0.70))
CHUNK_BYTES = 4096
#: A document is rejected if a larger share of its chunks lies outside the chunk's band.
MOST_BAD_CHUNKS = 0.2

#: Texts are put together by length, in so many classes from a length to its double, and by bytes per character, as scripts
#: differ in their ratios. Classes with fewer different texts have no measured band.
CLASSES = 2
LEAST_TEXTS = 50
#: How far below and above the median a ratio may lie: so many times the distance between the quartiles, this much at least.
BELOW, ABOVE = (2, 0.02), (4, 0.05)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
COLUMNS = (", ".join(f"{c} long" for c in COUNTS) +
           ", ratio double, bad_chunks double, base_failed boolean, kept boolean, n_bytes long, n_chars long")


def repeated_words(words: Sequence[bytes], window: int = 5) -> int:
    """Words that lie in a window of words found twice or more in the text."""
    hashes = window_hashes(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), window)
    if len(hashes) < 2:
        return 0
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    if not equal.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.union1d(order[1:][equal], order[:-1][equal])
    edges[again] += 1
    edges[again + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def in_band(size: int, ratio: float, bands: Sequence[tuple[int, float, float]] = BANDS) -> bool:
    """Whether a compression ratio is usual for a text of this many bytes."""
    low, high = next(((low, high) for least, low, high in reversed(bands) if size >= least), (0.0, float("inf")))
    return low <= ratio <= high


def compression(text: bytes, compressor: zstandard.ZstdCompressor,
                bands: Sequence[tuple[int, float, float]] = BANDS) -> tuple[float | None, float, bool]:
    """Ratio of the whole text, share of chunks outside their band, and the verdict."""
    if not text:
        return None, 0.0, True
    ratio = len(compressor.compress(text)) / len(text)
    usual = in_band(len(text), ratio, bands)
    if len(text) <= CHUNK_BYTES:
        return ratio, float(not usual), usual
    chunks = [text[i:i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
    # A rest too short for any band can't be judged, so it must not thin out the share of bad chunks.
    if bands and len(chunks[-1]) < bands[0][0]:
        chunks.pop()
    bad = sum(not in_band(len(chunk), len(compressor.compress(chunk)) / len(chunk), bands) for chunk in chunks)
    share = bad / len(chunks)
    return ratio, share, usual and share <= MOST_BAD_CHUNKS


def _judge(batches: Iterator[pa.RecordBatch], bands: Sequence[tuple[int, float, float]],
           schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        rows = []
        for value in batch.column("text"):
            text = value.as_py()
            words = text.split()
            repeated = repeated_words(words)
            failed = len(words) < 10 or 100 * repeated > 20 * len(words)
            ratio, bad, usual = compression(text, compressor, bands)
            rows.append((len(words), len(text.translate(None, CONTINUED + SPACE)),
                         len(text) - len(text.translate(None, SYMBOLS)), repeated_lines(text), repeated,
                         ratio, bad, failed, usual and not failed, len(text), len(text.translate(None, CONTINUED))))
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", *schema.names])


def measured_bands(judged: DataFrame) -> DataFrame:
    """Lowest and highest usual ratio (``lowest``, ``highest``) of each class of texts that has enough of them.

    Texts that fail otherwise don't count, and neither do copies: texts of one length and ratio count once.
    """
    low, middle, high = (F.col("quartiles")[i] for i in range(3))
    reach = lambda times, least: F.greatest(times * (high - low), F.lit(least))
    return (judged.where("kept").select("length_class", "width", "n_bytes", "ratio").distinct()
            .groupBy("length_class", "width")
            .agg(F.count(F.lit(1)).alias("texts"), F.percentile_approx("ratio", [0.25, 0.5, 0.75]).alias("quartiles"))
            .where(F.col("texts") >= LEAST_TEXTS)
            .select("length_class", "width", (middle - reach(*BELOW)).alias("lowest"),
                    (middle + reach(*ABOVE)).alias("highest")))


def quality(docs: DataFrame, bands: Sequence[tuple[int, float, float]] = BANDS, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """Counts, compression figures and the verdict ``kept`` for every document.

    ``base_failed`` marks texts of under ten words and those with more than a fifth of their words
    in repeated five-word windows. Others are kept if their compression ratio lies in the fixed band (``bands``) and in
    the measured one of their length, and few of their chunks lie outside the fixed band. A null or empty text has zero
    counts, no ratio, and fails for its length. Repeated rows are judged each. An empty table gives an empty result.
    Texts of any length are judged whole.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = pa.schema([(name, {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}[kind])
                        for name, kind in (c.split() for c in COLUMNS.split(", "))])
    judged = (docs.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text"))
              .mapInArrow(partial(_judge, bands=tuple(bands), schema=schema), f"id {id_type}, {COLUMNS}"))
    judged = written(judged.withColumns({
        "length_class": F.floor(CLASSES * F.log2(F.greatest("n_bytes", F.lit(1)))),
        "width": F.round(4 * F.col("n_bytes") / F.greatest("n_chars", F.lit(1)))}), "judged-texts")
    usual = F.coalesce(F.col("ratio").between(F.col("lowest"), F.col("highest")), F.lit(True))
    return (judged.join(written(measured_bands(judged), "compression-bands"), ["length_class", "width"], "left")
            .select(F.col("id").alias(id_column), *COUNTS, "ratio", "bad_chunks", "base_failed",
                    (F.col("kept") & usual).alias("kept")))
