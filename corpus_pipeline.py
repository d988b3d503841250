"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept and returns documents, but for the last, which returns
the packed pieces. ``run`` writes each stage's result as Parquet, so a lost executor never costs more
than a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.llm import language, mixing, packing, simhash, substrings
from chargewise.llm.common import written
from chargewise.llm.tokens import default_folder
from chargewise.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without text or without a letter."""
    judged = language.identify(docs, language.train(docs), keep=COLUMNS)
    return judged.where(F.col("lang_pred") != language.UNDETERMINED).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group: one with the smallest id, or one without an id if no other is there."""
    # Ids may be null or repeated, so rows go by a number. It is written, as it could change when counted anew.
    rows = written(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("number")), "numbered-documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*COLUMNS).alias("content"),
                     "number")
    groups = simhash.near_duplicates(rows.withColumn("place", place), shingle=3, radius=3, id_column="place")
    # Few rows go, so it is these that the join sends.
    dropped = written(groups.where("place.number <> component_id.number").select("place.number"), "dropped-documents")
    return rows.join(dropped, "number", "left_anti").select(COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that occur more than once out of the texts; other texts stay as they are."""
    cleaned = substrings.remove_repeats(docs, window=35, keep=COLUMNS)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return cleaned.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share; a row per copy taken."""
    mixed = mixing.mix(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2.0, keep=COLUMNS)
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    return mixed.select(*COLUMNS, copies.alias("copy")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    tokenizer = os.path.join(default_folder(), "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer, end_id=1))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
