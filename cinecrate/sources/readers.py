"""Readers for the three catalogue inputs.

Stored tables are Parquet. Raw exports arrive as JSON (one scraped record
per line, or a JSON array per file) and headed CSV files.
"""

from __future__ import annotations

import csv
import io
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecrate.operators.records import with_column_once
from cinecrate.operators.types import with_inferred_types
from cinecrate.sources.sinks import stage
from cinecrate.sources.splits import TASK_ROW, csv_records, json_array_elements

RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

# Bits of a record position taken by the place within a file; the file's
# ordinal among the input files fills the bits above.
POSITION_BITS = 43


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored Parquet table by name from a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


# "scheme:///path" and "scheme:/path" name the same file; scans report the latter.
_EMPTY_AUTHORITY = re.compile(r"^([A-Za-z][A-Za-z0-9+.-]*):///")


def _normal_path(path: str) -> str:
    return _EMPTY_AUTHORITY.sub(r"\1:/", path)


def _normal_path_col(col):
    return F.regexp_replace(col, _EMPTY_AUTHORITY.pattern, "$1:/")


def _file_ordinals(spark: SparkSession, df: DataFrame) -> DataFrame:
    """(file_path, ordinal) for the input files, numbered in path order.

    The listing is the one the driver already holds for planning the scan,
    so its size is the number of files, not the data size.
    """
    files = sorted({_normal_path(p) for p in df.inputFiles()})
    return spark.createDataFrame([(p, i) for i, p in enumerate(files)], "file_path string, ordinal long")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scraped records, one JSON text per line, as (pos, record).

    ``pos`` orders records as they appear: file path order, then line order
    within a file. Large files are read in splits by many tasks: a split's
    first byte plus the line's number in its task keeps the order, since no
    task reads more lines than its splits have bytes. Lines are kept as text,
    including malformed ones, so they can be parsed and quarantined record by
    record; blank lines are skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    ordinals = _file_ordinals(spark, lines)
    lines = lines.select(
        F.regexp_replace("value", "\r$", "").alias("record"), _normal_path_col(F.col("_metadata.file_path")).alias("file_path"),
        (F.col("_metadata.file_block_start") + F.monotonically_increasing_id().bitwiseAND(TASK_ROW)).alias("place"))
    return lines.join(ordinals, "file_path").filter(F.trim(F.col("record")) != "").select(
        (F.shiftleft(F.col("ordinal"), POSITION_BITS) + F.col("place")).alias("pos"), "record")


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """Records from files that each hold one JSON array of objects, as (pos, record, v).

    Files of any size and with any line breaks are read in splits. ``record``
    is each element's own text and ``v`` the parsed object; in a single file
    ``pos`` counts the elements from 0. A file that is not one complete array
    of objects fails the read, rather than silently losing some of them.
    """
    elements = json_array_elements(spark, path).withColumn("file", _normal_path_col(F.col("file")))
    ordinals = _file_ordinals(spark, spark.read.text(path)).withColumnRenamed("file_path", "file")
    return elements.join(ordinals, "file").select(
        (F.shiftleft("ordinal", POSITION_BITS) + F.col("number")).alias("pos"), F.col("text").alias("record"), "v")


def read_csv_table(spark: SparkSession, path: str, missing: tuple[str, ...] = (), infer: bool = False) -> DataFrame:
    """Headed CSV files of any size, read in splits although quoted fields may hold line breaks.

    Columns are text, exactly as written (quotes inside fields are doubled);
    an empty field, or one that is exactly one of the marks in ``missing``, is
    null. With ``infer``, columns get the narrowest type that fits all
    their values (see ``operators.types``). A file that ends inside a quoted
    field, or a record with more or fewer fields than the header, fails the read.
    """
    records = stage(csv_records(spark, path), "csv_records")
    headers = {r.text for r in records.filter("number = 0").select("text").distinct().limit(2).collect()}
    if len(headers) != 1:
        raise ValueError(f"no header, or several different ones: {path}")
    names = next(csv.reader(io.StringIO(headers.pop().removeprefix("\ufeff"), newline="")))
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    fields = F.from_csv("text", F.lit(schema.toDDL()), {"escape": '"', "multiLine": "true", "mode": "FAILFAST"})
    rows = with_column_once(records.filter("number > 0 AND text <> ''"), "fields", fields)
    table = rows.select([F.when(~F.col(f"fields.`{name}`").isin(*missing, ""), F.col(f"fields.`{name}`")).alias(name)
                         for name in names])
    return with_inferred_types(stage(table, "csv_table")) if infer else table


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ratings CSV with its fixed schema; splittable, read in parallel."""
    return (spark.read.option("header", True).option("mode", "FAILFAST")
            .schema(RATINGS_SCHEMA).csv(path))


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrived in fewer splits than the cluster has task slots.

    Parsing records is CPU-bound, and a file with a single row group is a
    single task. Only when the scan has fewer partitions than the default
    parallelism is it repartitioned, which shuffles at most that many splits
    of input; large inputs, which arrive in many splits, pass unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df
