"""The corpus operators applied to the tables of one folder.

Each query takes (spark, folder) and reads ``documents``, ``embeddings`` or ``pages`` whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.llm import (language, lines, mixing, packing, periodic, quality, simhash, substrings, token_files,
                            url_rules, vectors, warc)
from chargewise.llm.tokens import default_folder
from chargewise.sources.tables import read_table

URL_RULES = (("net/", url_rules.BLOCK), ("example.net/en/", url_rules.ALLOW), ("example.com/de/", url_rules.BLOCK),
             ("org/fr/", url_rules.ALLOW))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents in packed binary files, described from the files."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    written = token_files.write_tokens(docs, os.path.join(default_folder(), "byte_bpe_50k.json"), end_id=2)
    return token_files.describe_tokens(written)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    tokenizer = os.path.join(default_folder(), "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer, end_id=1))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.98."""
    return vectors.near_duplicates(read_table(spark, folder, "embeddings", ["vec_id", "embedding", "label"]))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and put together again from what the archives hold."""
    records = warc.read_archives(warc.write_archives(read_table(spark, folder, "pages", ["page_id", "url", "html"])))
    # Judge the payloads where they are read, so that they needn't move.
    checked = records.select("archive", "record_type", "record_id", "concurrent_to", "refers_to",
                             F.coalesce(F.octet_length("payload"), "payload_length").cast("long").alias("bytes"),
                             F.coalesce(F.sha2("payload", 256), "payload_digest").alias("digest"))
    response = warc.assemble_captures(checked).select("response.*")
    page = lambda name: F.split_part(name, F.lit(":"), F.lit(3)).try_cast("long")
    return response.select(page(F.col("record_id")).alias("page_id"), F.col("bytes").alias("payload_bytes"),
                           F.col("digest").alias("payload_digest"), "record_type",
                           page(F.col("refers_to")).alias("refers_to"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """All page URLs by the rules above and by what their aliases' rules say."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(pages, url_rules.alias_links(pages), rules)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that passages of 35 words found elsewhere cover, removed from all documents."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return substrings.remove_repeats(docs, window=35, digest=True).withColumnRenamed("kept", "kept_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned from three quarters of those with a label."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    return (language.identify(docs, model, keep=["doc_id", held_out.alias("held_out")])
            .select("doc_id", "held_out", "lang_pred", "score"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of sources weighted 3, 1 and 2 in turn."""
    return mixing.mix(read_table(spark, folder, "documents", ["doc_id", "text", "source"]),
                      weights=(3, 1, 2), budget=1.5, max_epochs=2.0)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of all documents."""
    return simhash.near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]), shingle=3, radius=3)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts, compression ratios and verdict for all documents."""
    return quality.quality(read_table(spark, folder, "documents", ["doc_id", "text"]))


def without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more of them hold."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return (lines.drop_frequent_lines(docs, min_docs=10, min_chars=1)
            .select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")))


def describe_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the most repeated one, and checksums of all runs and of the rest.

    The most repeated run is that with the greatest length in periods; of equal ones the first by start, then period.
    """
    found = periodic.find_runs(docs, digest=True)
    # Quotients of whole numbers far below 2^26 are equal or differ as doubles, just as the fractions do.
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"],
                                                    r["length"]))
    lines_of_runs = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                           F.lit("\n")))
    best = F.array_min(ranked)
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                         F.sha2(F.array_join(lines_of_runs, ""), 256).alias("runs_sha256"), "kept")
            .select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                    F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"), "runs_sha256",
                    F.col("kept").alias("collapsed_sha256")))
