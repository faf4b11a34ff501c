"""Table writers: create, replace, append, and a resumable chunked load.

Targets are Parquet folders by default; any other file or JDBC format can be
named with ``fmt`` and ``options`` (for JDBC, ``url`` and ``dbtable``, plus
``batchsize`` and ``numPartitions`` to bound each insert batch and the number
of parallel connections).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import batched, islice

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinecrate.operators.relational import dealt_by

# Rows per output file: the bounded unit in which a load is written.
CHUNK_ROWS = 1_000_000


@dataclass
class LoadReport:
    """Rows written by one write and the seconds it took."""
    target: str
    rows: int
    seconds: float


def _writer(df: DataFrame, mode: str, fmt: str, options: Mapping[str, str] | None,
            chunk_rows: int | None):
    w = df.write.mode(mode).format(fmt)
    if chunk_rows and fmt != "jdbc":
        w = w.option("maxRecordsPerFile", chunk_rows)
    if chunk_rows and fmt == "jdbc":
        w = w.option("batchsize", min(chunk_rows, 10_000))
    for k, v in (options or {}).items():
        w = w.option(k, v)
    return w


def write_table(df: DataFrame, target: str, mode: str, fmt: str = "parquet",
                options: Mapping[str, str] | None = None, chunk_rows: int | None = CHUNK_ROWS,
                partition_by: tuple[str, ...] = ()) -> LoadReport:
    """Write a frame and report the rows written and the elapsed seconds.

    The row count is taken by an ``Observation`` during the write itself, so
    the data is scanned once.
    """
    if fmt == "jdbc" and not {"url", "dbtable"} <= set(options or {}):
        raise ValueError("a JDBC target needs the 'url' and 'dbtable' options")
    obs = Observation("load")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = _writer(observed, mode, fmt, options, chunk_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    start = time.time()
    if fmt == "jdbc":
        writer.save()
    else:
        writer.save(target)
    seconds = time.time() - start
    return LoadReport(target, int(obs.get["rows"]), seconds)


def create_table(df: DataFrame, target: str, **kw) -> LoadReport:
    """Write a new table; fail, leaving it untouched, if the target exists."""
    return write_table(df, target, "errorifexists", **kw)


def replace_table(df: DataFrame, target: str, **kw) -> LoadReport:
    """Replace a table's contents.

    The new rows are computed into the shared working folder first, so a
    failing computation leaves the old table as it was.
    """
    return write_table(stage(df, "replacement"), target, "overwrite", **kw)


def append_table(df: DataFrame, target: str, **kw) -> LoadReport:
    """Append rows in files of at most ``chunk_rows`` rows; running it twice doubles the rows."""
    return write_table(df, target, "append", **kw)


def reports_frame(spark: SparkSession, reports: list[LoadReport], names: list[str]) -> DataFrame:
    """(target, rows, seconds) rows for a list of load reports."""
    return spark.createDataFrame([(n, r.rows, float(r.seconds)) for n, r in zip(names, reports)],
                                 "target string, rows bigint, seconds double")


def store_report(spark: SparkSession, report: LoadReport) -> None:
    """Adds a load's report to the table of reports beside its target."""
    reports_frame(spark, [report], [report.target]).coalesce(1).write.mode("append").parquet(f"{report.target}_reports")


def load_differences(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows that two tables do not hold equally often, with source_rows and loaded_rows.

    All columns of ``source`` count, nulls are equal, and the order of rows
    makes no difference. An intact load gives no rows.
    """
    columns = [F.col(f"`{c}`") for c in source.columns]
    both = source.select(*columns, F.lit(1).alias("_s"), F.lit(0).alias("_l")).unionByName(
        loaded.select(*columns, F.lit(0).alias("_s"), F.lit(1).alias("_l")))
    return dealt_by(both, *columns).groupBy(*columns).agg(F.sum("_s").alias("source_rows"), F.sum("_l").alias("loaded_rows")).filter(
        "source_rows <> loaded_rows")


# ---------------------------------------------------------------------------
# Tables replaced all or nothing


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    """The complete versions of a published table, oldest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/version-*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(status.getPath().getParent().toString() for status in found)


def publish_table(df: DataFrame, target: str, **kw) -> LoadReport:
    """Replace a published table all or nothing, for readers that use ``read_published``.

    The rows go to a folder of their own, which counts from the moment its
    last file, the marker of a finished job, is there. Wherever a run stops,
    readers find the complete old table or the complete new one, and rows may
    be computed from the table that they replace. Old versions stay for their
    readers until the caller removes them.
    """
    number = len(committed_versions(df.sparkSession, target)) + 1
    report = create_table(df, f"{target}/version-{number:08d}-{uuid.uuid4().hex[:8]}", **kw)
    return LoadReport(target, report.rows, report.seconds)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """The latest complete version of a published table."""
    versions = committed_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no complete version of the table: {target}")
    return spark.read.parquet(versions[-1])


# ---------------------------------------------------------------------------
# Resumable load


PROGRESS_DIR = "_load_progress"
# Chunks written and logged by one commit.
COMMIT_CHUNKS = 100
CHUNK_COL = "_chunk"


def chunk_ids(df: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Tag each row of a Parquet scan with a deterministic chunk id.

    A chunk is a run of at most ``chunk_rows`` consecutive rows of one input
    file: (file, row index // chunk_rows). It does not depend on how the scan
    is split into tasks, so a restarted load sees the same chunks.
    """
    file_tag = F.substring(F.sha2(F.col("_metadata.file_path"), 256), 1, 16)
    index = F.floor(F.col("_metadata.row_index") / F.lit(chunk_rows)).cast("string")
    return df.withColumn(CHUNK_COL, F.concat_ws("-", file_tag, index))


def committed_chunks(spark: SparkSession, target: str) -> DataFrame:
    """The chunk ids a load has committed to the target so far."""
    try:
        return spark.read.parquet(f"{target}/{PROGRESS_DIR}").select(CHUNK_COL).distinct()
    except Exception as err:  # no progress recorded yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], f"{CHUNK_COL} string")
        raise


def resumable_load(df: DataFrame, target: str, chunk_rows: int = CHUNK_ROWS,
                   max_chunks: int | None = None, commit_chunks: int = COMMIT_CHUNKS) -> int:
    """Load a Parquet-backed frame into ``target`` chunk by chunk, resuming after a stop.

    Rows go to a partition per chunk, written with dynamic partition
    overwrite: a chunk's folder appears all at once when its job commits, and
    a chunk written again replaces itself instead of adding rows. Every
    ``commit_chunks`` chunks are one commit, after which their ids are
    appended to a progress log under the target. A restart skips logged
    chunks, so each input row lands exactly once however many times the load
    is stopped, and a stop costs at most one commit. ``max_chunks`` bounds the
    chunks taken by this call. Returns the chunks loaded.
    """
    spark = df.sparkSession
    tagged = chunk_ids(df, chunk_rows)
    pending = stage(tagged.select(F.col("_metadata.file_path").alias("file"), CHUNK_COL).distinct()
                    .join(committed_chunks(spark, target), CHUNK_COL, "left_anti"), "pending_chunks")
    loaded = 0
    ordered = pending.orderBy("file", CHUNK_COL).toLocalIterator()
    for group in batched(islice(ordered, max_chunks), commit_chunks):
        chunks = [r[CHUNK_COL] for r in group]
        # The condition on the path spares the scan all files but the group's own.
        rows = tagged.filter(F.col("_metadata.file_path").isin({r.file for r in group})
                             & F.col(CHUNK_COL).isin(chunks))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", chunk_rows).partitionBy(CHUNK_COL).parquet(target))
        spark.createDataFrame([(c,) for c in chunks], f"{CHUNK_COL} string").coalesce(1) \
            .write.mode("append").parquet(f"{target}/{PROGRESS_DIR}")
        loaded += len(chunks)
    return loaded


def read_loaded(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """The rows of a chunked load, without its chunk column."""
    return spark.read.parquet(target).select(*columns)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result as a Parquet table in the shared working folder; read it back.

    Used where several jobs read one computed result: the lineage is cut,
    later jobs start from the written files, and a lost executor costs a
    re-read rather than a recomputation.
    """
    from cinecrate.session import new_run_dir
    target = new_run_dir(df.sparkSession, name)
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)
