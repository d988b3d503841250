"""Source helpers: staging a landed archive for replay and reading the dictionary file."""

from __future__ import annotations

import os

import golden
import pytest
import support
from pyspark.sql import functions as F

from chargewise.operators.positions import decode_messages
from chargewise.plans import streams
from chargewise.settings import DEFAULT_SETTINGS
from chargewise.sources import tables
from chargewise.sources.dictionary import province_dictionary, read_dictionary_text
from chargewise.sources.topic import MESSAGE_SCHEMA, stage_by_arrival, stage_topic_archive, topic_partition_count


def test_staging_removes_copies_and_caps_file_size(spark, scratch_dir):
    rows = golden.message_rows() + golden.message_rows(range(4)) + golden.message_rows(range(5), partition=1)
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    archive = stage_topic_archive(messages, f"{scratch_dir}/archive", records_per_file=3)
    staged = spark.read.parquet(archive.path)
    assert staged.count() == 16 + 5
    assert staged.select("topic", "partition", "offset").distinct().count() == 21
    per_file = staged.groupBy(F.input_file_name().alias("f")).count().collect()
    assert max(r["count"] for r in per_file) <= 3
    assert archive.partitions == 2 == topic_partition_count(messages)


def test_a_capped_replay_reads_few_files_and_never_more_than_the_cap(spark, scratch_dir):
    archive = streams._stage(spark, support.data_dir("sf0.001"), f"{scratch_dir}/archive", DEFAULT_SETTINGS)
    staged = spark.read.parquet(archive.path)
    cap = DEFAULT_SETTINGS.max_records_per_partition_per_batch * archive.partitions
    sizes = sorted(r["count"] for r in staged.groupBy(F.input_file_name()).count().collect())
    assert len(sizes) == -(-staged.count() // cap)
    assert sizes[-1] * streams._files_per_batch(archive, DEFAULT_SETTINGS) <= cap


def test_whole_records_are_shuffled_to_more_tasks_as_they_grow(spark, scratch_dir, monkeypatch):
    messages = tables.charge_messages(spark, support.data_dir("sf0.001"))
    expected = support.spark_rows(decode_messages(messages))
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 4096)
    decoded = decode_messages(messages)
    assert decoded.rdd.getNumPartitions() > usual
    assert support.spark_rows(decoded) == expected
    staged = spark.read.parquet(stage_topic_archive(messages, f"{scratch_dir}/archive").path)
    assert len(staged.inputFiles()) > usual
    assert staged.count() == len(expected)


def test_a_large_day_of_arrivals_is_staged_in_files_for_many_tasks(spark, scratch_dir):
    # Made-up records of one day.
    given = {"topic": F.lit("t"), "partition": F.lit(0), "offset": F.col("id"), "timestamp": F.timestamp_seconds("id")}
    messages = spark.range(80_000).select(
        *(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA))
    assert stage_by_arrival(messages.where("id < 10"), f"{scratch_dir}/small") == 1
    assert stage_by_arrival(messages.unionByName(messages.withColumn("offset", F.col("offset") + 80_000)),
                            f"{scratch_dir}/large") == 3


@pytest.mark.parametrize("days", [1, 3])
def test_staging_by_arrival_keeps_days_after_records_without_a_time(spark, scratch_dir, days):
    # Made-up records: one without a time, then 2,000 a day.
    time = F.when(F.col("id") > 0, F.timestamp_seconds(F.floor((F.col("id") - 1) / 2000) * 86_400))
    given = {"topic": F.lit("t"), "partition": F.lit(0), "offset": F.col("id"), "timestamp": time}
    messages = spark.range(2000 * days + 1).select(
        *(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA))
    assert stage_by_arrival(messages, f"{scratch_dir}/archive", records_per_file=1000) == 2
    staged = spark.read.parquet(f"{scratch_dir}/archive")
    assert staged.count() == staged.select("offset").distinct().count() == 2000 * days + 1


def test_dictionary_text_file_later_line_wins(spark, scratch_dir):
    path = os.path.join(scratch_dir, "provinces.txt")
    # Made-up dictionary lines, with a duplicate code, a CRLF ending and a blank line.
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("100 Alpha\n200 Old\r\n\n200 Beta\n300 Gamma extra\nx Bad\n")
    names = {r.province_code: r.province_name
             for r in province_dictionary(read_dictionary_text(spark, path)).collect()}
    assert names == {100: "Alpha", 200: "Beta", 300: "Gamma"}
