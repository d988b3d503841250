"""The province dictionary: a text file of ``code name`` lines.

A line loses one trailing carriage return and is split on single spaces; the
first token is the code, the second the name and further tokens are ignored.
Lines without an integer code or a name are dropped (and counted). When a
code is listed twice, the later line wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.functions.text import strict_int

DICTIONARY_COLUMNS = ["province_code", "province_name"]


def read_dictionary_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary text file as (line_no, line).

    The read is split like any text file; ``monotonically_increasing_id``
    follows file order across splits, so a larger ``line_no`` is a later line
    even though the numbers are not dense.
    """
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")))


def _tokens(lines: DataFrame) -> DataFrame:
    line = F.regexp_replace(F.col("line"), r"\r\z", "")
    parts = F.split(line, " ")
    code_text = F.get(parts, 0)
    name = F.get(parts, 1)
    return lines.select(
        "line_no",
        code_text.alias("code_text"),
        strict_int(code_text).alias("province_code"),
        name.alias("province_name"),
    )


MALFORMED_METRIC = "malformed_dictionary_lines"


def province_dictionary(lines: DataFrame) -> DataFrame:
    """One (province_code, province_name) per code, the later line winning.

    Malformed lines are dropped and counted while the query runs: the counts
    are attached as the observed metric ``malformed_dictionary_lines``
    (lines read, lines dropped), reported to query listeners and the event
    log without an extra job. ``malformed_line_counts`` breaks them down.
    """
    tokens = _tokens(lines)
    ok = (F.col("province_code").isNotNull() & F.col("province_name").isNotNull()
          & (F.col("province_name") != ""))
    observed = tokens.observe(MALFORMED_METRIC, F.count(F.lit(1)).alias("lines"),
                              F.count_if(~ok).alias("dropped"))
    return (observed.where(ok).groupBy("province_code")
            .agg(F.max_by("province_name", "line_no").alias("province_name")))


def malformed_line_counts(lines: DataFrame) -> DataFrame:
    """How many dictionary lines were dropped, by problem."""
    tokens = _tokens(lines)
    problem = (F.when(F.trim(F.regexp_replace(F.col("code_text"), r"\s", "")) == "", "blank")
               .when(F.col("province_code").isNull(), "bad_code")
               .when(F.col("province_name").isNull() | (F.col("province_name") == ""), "missing_name"))
    return (tokens.select(problem.alias("problem")).where(F.col("problem").isNotNull())
            .groupBy("problem").agg(F.count(F.lit(1)).alias("lines")))


def for_join(dictionary: DataFrame, max_rows: int) -> DataFrame:
    """The dictionary hinted for broadcast when its row count is within ``max_rows``.

    A dictionary over the bound is joined by shuffle instead; adaptive
    execution then splits a skewed province on the order side.
    """
    rows = dictionary.count()
    return F.broadcast(dictionary) if rows <= max_rows else dictionary
