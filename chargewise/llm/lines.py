"""Lines that many documents share, such as menus, notices and licence headers.

Lines are normalised, hashed and counted by the documents that hold them; the frequent ones are taken out of every
document, and what is left is put together again in its old order.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewise.llm.common import row_keys, written

#: Stripped from both ends of a line before it is compared.
BLANKS = " \t\n\x0b\f\r"
#: Lines found in more than this share of all (document, line) pairs are joined by broadcast. There can't be more
#: of them than its inverse, so their table stays small at any size of corpus.
HOT_SHARE = 1e-5


def line_key(line: Column) -> Column:
    """A line as it is compared: blanks at both ends stripped, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)


def _line_hashes(text: Column, min_chars: int) -> Column:
    """A 128-bit hash of each line's key, or null for a key of fewer than ``min_chars`` code points."""
    # As text, since arrays of binaries or structs are reduced to distinct values by comparing all pairs.
    return F.transform(F.transform(F.split(text, "\n"), line_key),
                       lambda key: F.when(F.length(key) >= min_chars, F.md5(key.cast("binary"))))


def frequent_lines(hashed: DataFrame, min_docs: int) -> DataFrame:
    """The ``hash`` of the lines found in at least ``min_docs`` rows of ``hashed``, with their count ``docs``.

    A row's repeated lines are reduced to one before anything moves, and each task sends one
    partial count per line, so a line that most documents hold gathers nowhere.
    """
    once = hashed.select(F.explode(F.array_distinct("hashes")).alias("hash")).where("hash is not null")
    return (once.groupBy("hash").agg(F.count(F.lit(1)).alias("docs"))
            .where(F.col("docs") >= min_docs))


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_column: str = "doc_id",
                        text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each document without the lines that at least ``min_docs`` documents hold.

    Lines end at a line feed. They are compared by ``line_key``; those whose key has fewer than ``min_chars`` code
    points always stay. Returns the columns named in ``keep`` (the id if None) and

    * ``n_lines``: lines of the text, ``n_dropped``: those dropped,
    * ``kept``: the other lines as they were, joined by a line feed.

    A null or empty text is one empty line. A line that a document repeats counts once for it; rows that repeat an id
    and its text are documents of their own. A very long text is split and joined in time that grows with its length.
    An empty table gives an empty result.
    """
    keep = keep or [id_column]
    text = F.coalesce(F.col(text_column), F.lit(""))
    hashed = written(docs.select(*row_keys(id_column, text_column), _line_hashes(text, min_chars).alias("hashes")),
                     "line-hashes")
    frequent = written(frequent_lines(hashed, min_docs), "frequent-lines")

    total = frequent.agg(F.sum("docs")).first()[0] or 0
    hot = F.col("docs") > total * HOT_SHARE
    lines = hashed.select("key_a", "key_b", F.posexplode("hashes").alias("place", "hash")).where("hash is not null")
    common, others = F.broadcast(frequent.where(hot).select("hash")), frequent.where(~hot).select("hash")
    found = (lines.join(common, "hash", "left_semi")
             .unionAll(lines.join(common, "hash", "left_anti").join(others, "hash", "left_semi")))
    # Rows that repeat an id and its text have the same places.
    dropped = written(found.groupBy("key_a", "key_b").agg(F.collect_set("place").alias("dropped")), "dropped-lines")

    # Splitting in a generator gives the lines a column of their own, so that they aren't split again for each place.
    split = F.inline(F.array(F.struct(F.split("text", "\n").alias("lines"))))
    inputs = docs.select(*(F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)), text.alias("text"),
                         *row_keys(id_column, text_column))
    cut = (inputs.join(dropped, ["key_a", "key_b"], "left")
           .select(*(f"keep_{i}" for i in range(len(keep))), "text", "dropped", split))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    rest = F.array_join(F.transform(places, lambda i: F.get(F.col("lines"), i)), "\n")
    return cut.select(*(F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)),
                      F.size("lines").cast("long").alias("n_lines"),
                      F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                      F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("kept"))
