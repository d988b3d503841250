"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewise.session import new_run_dir

# A word is a run of anything but space, tab, line feed, vertical tab, form feed
# and carriage return. bytes.split() cuts at exactly these.
WORD = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation,
    and lets later joins see the true size of the table.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(column: str) -> Column:
    """The text as UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def kept_columns(docs: DataFrame, keep: list[str | Column], text_column: str) -> tuple[list[Column], str]:
    """The columns ``keep`` as ``keep_0`` and so on, and the name of the one that holds the text.

    A column ``text`` is added for it only if the text isn't kept: texts are most of the data, so a task gets them once.
    """
    columns = [(F.col(c) if isinstance(c, str) else c).alias(f"keep_{i}") for i, c in enumerate(keep)]
    if docs.schema[text_column].dataType.simpleString() == "string":
        for i, c in enumerate(keep):
            if isinstance(c, str) and c == text_column:
                return columns, f"keep_{i}"
    return [*columns, text_bytes(text_column).alias("text")], "text"


def read_texts(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; a null text counts as empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def row_keys(*columns: str) -> list[Column]:
    """Two independent 64-bit hashes of the given columns, which name a row by its content."""
    return [F.xxhash64(*columns).alias("key_a"),
            F.xxhash64(F.lit("b"), *reversed(columns)).alias("key_b")]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most_bytes`` of a text or binary column, one row at least."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def pack_ints(values: np.ndarray) -> bytes:
    """Integers as byte planes of their 64-bit form: equal high bytes lie together and compress away."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_ints(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").reshape(-1)
