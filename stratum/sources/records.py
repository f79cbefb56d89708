"""CSV files as numbered records, read in parallel also where quoted fields hold line breaks.

Spark's own reader either splits files, and then breaks such records apart, or
reads each file in one task. Here files are read in splits as lines. A line with
an odd number of double quotes opens a quoted line break or closes the last one,
so that the few records of several lines can be put together by their numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators.merge import assign_sequence
from stratum.sources.tables import materialize

FIELDS = "fields"


def numbered_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """All lines (file, modified, line, value) under ``path``; lines count from 1 in each file.

    Each split knows how many lines it has, and their running sum over a file
    gives the number at which a split begins. Lines are stored once, since a
    second scan could split the files differently.
    """
    source = spark.read.option("lineSep", "\n").option("recursiveFileLookup", recursive).text(path)
    lines = materialize(source.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("at"), "value"), "lines")
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "file", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(splits, ["file", "split"]).select(
        "file", "modified", (F.col("at") + F.col("shift")).alias("line"), "value")


def _count(text: str, mark: str):
    return F.length(text) - F.length(F.replace(F.col(text), F.lit(mark), F.lit("")))


def broken_records(lines: DataFrame) -> DataFrame:
    """The lines (file, line, start) of all records with line breaks; ``start`` is the first one's number."""
    odd = lines.where(_count("value", '"') % 2 == 1).select("file", "line")
    turns = materialize(assign_sequence(odd, ["file", "line"], "turn"), "quote-turns")
    first = turns.groupBy("file").agg(F.min("turn").alias("first"))
    pair = F.floor((F.col("turn") - F.col("first")) / 2).alias("pair")
    spans = turns.join(first, "file").groupBy("file", pair).agg(F.min("line").alias("start"), F.max("line").alias("stop"))
    return spans.where("stop > start").select(
        "file", "start", F.explode(F.sequence("start", "stop")).alias("line"))


def read_records(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Every record of the comma CSV files under ``path``, with where and how it stands in its file.

    Returns ``file``, ``modified`` (the file's time), ``line_number`` (of the
    record's first line; line breaks within quotes count), ``raw_text`` (without
    the final line break) and ``field_count``. Fields that hold double quotes must
    be quoted, with the quotes doubled. A quote that is never closed spoils its own
    line only. Blank lines are no records. Headers are records like all others.
    """
    lines = numbered_lines(spark, path, recursive)
    broken = materialize(broken_records(lines), "broken-records")
    single = lines.join(broken, ["file", "line"], "left_anti").select("file", "modified", "line", "value")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "value"))), lambda x: x["value"]), "\n")
    several = lines.join(broken, ["file", "line"]).groupBy("file", "modified", "start").agg(joined.alias("value"))
    records = single.unionAll(several.select("file", "modified", F.col("start").alias("line"), "value"))
    plain = F.regexp_replace("raw_text", '"[^"]*"', "")
    return records.select("file", "modified", F.col("line").alias("line_number"),
                          F.regexp_replace("value", "\r$", "").alias("raw_text")).where(
        "raw_text != ''").withColumn("plain", plain).withColumn("field_count", _count("plain", ",") + 1).drop("plain")


def parse_records(records: DataFrame, columns) -> DataFrame:
    """Add the struct ``fields``: the text of each column by position, empty fields null."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return records.withColumn(FIELDS, F.from_csv("raw_text", schema, {"quote": '"', "escape": '"'}))
