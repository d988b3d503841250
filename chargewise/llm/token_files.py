"""Token ids in binary files, packed in patched frame-of-reference blocks.

A file holds the ids of some documents in a row, cut into blocks of 128. Of each block, the smallest
id is taken off; then a width is chosen that fits a set share of the values, all values are packed at this
width, and the high bits of those that don't fit stand in a list of exceptions. An index of block
starts lets any range of ids be read alone.

File layout, all numbers little-endian:

    8 bytes     "PFORIDS1"
    blocks      16 bytes per bit of width: value i at bit i * width;
                then a byte for the place of each exception, then 4 bytes for its high bits
    index       per block: start (8 bytes), smallest id (4), width (1), exceptions (1)
    documents   Arrow stream with columns id and length, in file order
    32 bytes    starts of index and of documents, number of ids, number of documents
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewise.llm import files
from chargewise.llm.common import text_bytes, written
from chargewise.llm.tokens import encoder
from chargewise.session import new_run_dir

MAGIC = b"PFORIDS1"
BLOCK = 128
#: Share of a block's values that its width must fit.
FITTING = 0.95
#: Ids that are packed or unpacked at a time.
STEP = BLOCK * 4096
#: Bytes of text whose ids go to one file.
FILE_TEXT_BYTES = 16 << 20
INDEX = np.dtype([("start", "<u8"), ("least", "<u4"), ("width", "u1"), ("exceptions", "u1")])


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs."""
    return np.frexp(values.astype(np.float64))[1]


def pack_blocks(ids: np.ndarray, fitting: float = FITTING) -> tuple[bytes, np.ndarray]:
    """Pack ids; returns the bytes and the index, whose starts count from these bytes' start."""
    ids = np.append(ids, np.repeat(ids[-1:], -len(ids) % BLOCK)).reshape(-1, BLOCK)
    least = ids.min(axis=1)
    values = ids - least[:, None]
    fit = min(BLOCK - 1, int(BLOCK * fitting))
    widths = _bits(np.partition(values, fit, axis=1)[:, fit])
    high = values >> widths[:, None].astype(np.uint32)
    block, place = np.nonzero(high)
    counts = np.bincount(block, minlength=len(ids))
    sizes = widths * (BLOCK // 8) + 5 * counts
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        columns = np.ascontiguousarray((values[chosen] & np.uint32((1 << int(width)) - 1)).T).astype(np.uint64)
        words = np.zeros((2 * width + 1, len(chosen)), np.uint64)
        for i in range(BLOCK):
            word, shift = divmod(i * int(width), 64)
            words[word] |= columns[i] << np.uint64(shift)
            if shift + width > 64:
                words[word + 1] |= columns[i] >> np.uint64(64 - shift)
        packed = np.ascontiguousarray(words[:-1].T).view(np.uint8)
        out[starts[chosen][:, None] + np.arange(packed.shape[1])] = packed
    # Of each exception: its number in the block.
    number = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = starts[block] + widths[block] * (BLOCK // 8)
    out[places + number] = place
    out[(places + counts[block] + 4 * number)[:, None] + np.arange(4)] = (
        high[block, place].astype("<u4").view(np.uint8).reshape(-1, 4))
    index = np.empty(len(ids), INDEX)
    index["start"], index["least"], index["width"], index["exceptions"] = starts, least, widths, counts
    return out.tobytes(), index


def unpack_blocks(data: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Ids of whole blocks; starts in the index count from the start of ``data``."""
    starts, widths = index["start"].astype(np.int64), index["width"].astype(np.int64)
    values = np.zeros((len(index), BLOCK), np.uint64)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        packed = data[starts[chosen][:, None] + np.arange(width * (BLOCK // 8))]
        words = np.ascontiguousarray(packed.view("<u8").T)
        columns = np.empty((BLOCK, len(chosen)), np.uint64)
        for i in range(BLOCK):
            word, shift = divmod(i * int(width), 64)
            columns[i] = words[word] >> np.uint64(shift)
            if shift + width > 64:
                columns[i] |= words[word + 1] << np.uint64(64 - shift)
        values[chosen] = columns.T & np.uint64((1 << int(width)) - 1)
    counts = index["exceptions"].astype(np.int64)
    block = np.repeat(np.arange(len(index)), counts)
    number = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = starts[block] + widths[block] * (BLOCK // 8)
    high = data[(places + counts[block] + 4 * number)[:, None] + np.arange(4)].copy().view("<u4")[:, 0]
    values[block, data[places + number]] |= high.astype(np.uint64) << widths[block].astype(np.uint64)
    return (values + index["least"][:, None]).astype("<u4").reshape(-1)


def write_file(folder: str, documents: Iterable[tuple[object, bytes]], id_type: pa.DataType) -> dict:
    """Write the ids (unsigned 32-bit) of documents to a new file; returns its place and size."""
    location, out = files.create(folder, ".ids")
    names, lengths, indexes, waiting, held = [], [], [], [], 0

    def flush(everything: bool = False) -> None:
        nonlocal waiting, held
        ids = np.frombuffer(b"".join(waiting), "<u4")
        whole = len(ids) if everything else len(ids) - len(ids) % BLOCK
        for i in range(0, whole, STEP):
            data, index = pack_blocks(ids[i:min(i + STEP, whole)])
            index["start"] += out.tell()
            out.write(data)
            indexes.append(index)
        waiting, held = [ids[whole:].tobytes()], len(ids) - whole

    with out:
        out.write(MAGIC)
        for name, ids in documents:
            names.append(name)
            lengths.append(len(ids) // 4)
            waiting.append(ids)
            held += len(ids) // 4
            if held >= STEP:
                flush()
        flush(everything=True)
        index_start = out.tell()
        out.write(np.concatenate(indexes or [np.empty(0, INDEX)]).tobytes())
        documents_start = out.tell()
        table = pa.table({"id": pa.array(names, id_type), "length": pa.array(lengths, pa.int64())})
        with pa.ipc.new_stream(out, table.schema) as stream:
            stream.write_table(table)
        out.write(np.array([index_start, documents_start, sum(lengths), len(names)], "<u8").tobytes())
    return {"file": location, "documents": len(names), "tokens": sum(lengths)}


class TokenFile:
    """A file of packed ids, open for reading."""

    def __init__(self, location: str):
        self.file = files.read(location)
        if self.file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"not a file of packed ids: {location}")
        self.file.seek(self.file.size() - 32)
        index_start, documents_start, self.tokens, _ = map(int, np.frombuffer(self.file.read(32), "<u8"))
        self.file.seek(index_start)
        self.index = np.frombuffer(self.file.read(documents_start - index_start), INDEX)
        self.blocks_end = index_start
        self.documents = pa.ipc.open_stream(self.file.read(self.file.size() - 32 - documents_start)).read_all()

    def read(self, start: int, length: int) -> np.ndarray:
        """The ids from ``start`` on; only their blocks are read."""
        if length <= 0:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, -(-(start + length) // BLOCK)
        index = self.index[first:last].copy()
        begin = int(index["start"][0])
        end = int(self.index["start"][last]) if last < len(self.index) else self.blocks_end
        self.file.seek(begin)
        index["start"] -= np.uint64(begin)
        ids = unpack_blocks(np.frombuffer(self.file.read(end - begin), np.uint8), index)
        return ids[start - first * BLOCK:start - first * BLOCK + length]

    def each_document(self) -> Iterator[tuple[object, int, np.ndarray]]:
        """Id, start in the file and token ids of the documents, one after another."""
        ends = np.cumsum(self.documents["length"].to_numpy())
        begins, i = ends - self.documents["length"].to_numpy(), 0
        while i < len(ends):
            after = max(i + 1, int(np.searchsorted(ends, begins[i] + STEP, side="right")))
            ids = self.read(int(begins[i]), int(ends[after - 1] - begins[i]))
            for k in range(i, after):
                yield self.documents["id"][k].as_py(), int(begins[k]), ids[begins[k] - begins[i]:ends[k] - begins[i]]
            i = after


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int | None = 2, id_column: str = "doc_id",
                 text_column: str = "text", folder: str | None = None) -> DataFrame:
    """Encode all texts and write the ids to files, in ascending order of document id.

    ``tokenizer`` is a file of the tokenizers library that every executor can open; ``end_id`` closes each
    document. Files go to ``folder``, by default a new one in the session's shared scratch folder. Returns a row per
    file: ``shard`` (its place in the order), ``file``, ``documents``, ``tokens`` and ``first_token``, the number
    of ids in all files before it.

    Null texts count as empty, null ids come first, rows with equal ids follow one another in the order of a hash
    of their text. An empty table gives no file or files without documents.
    """
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "token-ids")
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    rows = docs.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text"),
                       F.xxhash64(text_column).alias("tie"))
    in_order = (rows.repartitionByRange(1 + size // FILE_TEXT_BYTES, "id", "tie")
                .sortWithinPartitions("id", "tie").select("id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(tokenizer).encode_all
        first = next(batches, None)
        if first is None:
            return

        def documents() -> Iterator[tuple[object, bytes]]:
            batch = first
            while batch is not None:
                texts = (text.as_py() for text in batch.column("text"))
                for name, ids in zip(batch.column("id"), encode_all(texts)):
                    yield name.as_py(), ids + end
                batch = next(batches, None)

        made = write_file(folder, documents(), first.schema.field("id").type)
        yield pa.RecordBatch.from_pylist([{"shard": TaskContext.get().partitionId(), **made}])

    shards = written(in_order.mapInArrow(write, "shard long, file string, documents long, tokens long"), "token-files")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return written(shards.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0))), "token-files")


def describe_tokens(token_files: DataFrame, id_type: str = "long") -> DataFrame:
    """Read the files back: per document its id ``doc_id``, ``start`` over all files, ``n_tokens``, ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            file = TokenFile(row["file"])
            found = [(row["first_token"] + start, len(ids), zlib.crc32(ids)) for _, start, ids in file.each_document()]
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [file.documents["id"].combine_chunks(), *(pa.array(c, pa.int64()) for c in columns)],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = token_files.repartition(max(1, token_files.count()))
    return spread.mapInArrow(describe, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
