"""Structured Streaming jobs over arriving rating rows.

The source is a folder (or file pattern) of Parquet files that grows as new
rating files land; each run processes what is available and stops
(``availableNow``), and the checkpoint makes the next run start where the
last one ended.

Aggregating streams keep their running state in the checkpoint and emit only
changed groups per micro-batch (update mode). Each batch's changes are
written to a partition named by the batch id with dynamic partition
overwrite, so replaying a batch after a failure rewrites the same partition
instead of adding rows. The current table is the latest row per key across
batches, which is itself a map-side reduced aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecrate.functions.parsers import epoch_to_timestamp

BATCH_COL = "batch_id"


def ratings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving rating rows read as a stream with the source's fixed schema."""
    table = spark.read.parquet(source)
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = source.rstrip("/").rpartition("/")
    if [file.rpartition("/")[2] for file in table.inputFiles()] == [name]:
        # A single table file: watch its folder for that file name only.
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _start(writer, every: str | None, path: str | None = None):
    """Run to completion over what has arrived (``every`` None), or keep running every interval."""
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    query = writer.start(path) if path else writer.start()
    if every is not None:
        return query
    query.awaitTermination()
    return None


def ingest(stream: DataFrame, sink: str, checkpoint: str, every: str | None = None):
    """Append every arriving row to a Parquet sink exactly once.

    The file sink commits each batch in its own log, and the checkpoint
    records the input files taken by each batch, so stops and restarts
    neither lose nor repeat rows. Late rows are written like any other.
    With ``every`` (such as "1 minute") the query keeps running and is
    returned; otherwise it processes what has arrived and returns None.
    """
    writer = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return _start(writer, every, sink)


def _upsert_batches(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COL, F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COL).parquet(sink))
    return write


def run_upserting(aggregated: DataFrame, sink: str, checkpoint: str, every: str | None = None):
    """Run a streaming aggregation, writing each batch's changed groups idempotently.

    As for ``ingest``, ``every`` keeps the query running and returns it.
    """
    writer = (aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_upsert_batches(sink)))
    return _start(writer, every)


SNAPSHOTS = "_snapshots"


def _latest_snapshot(spark: SparkSession, sink: str):
    """(batch id, frame) of the newest snapshot under the sink, or (None, None)."""
    try:
        snaps = spark.read.parquet(f"{sink}/{SNAPSHOTS}")
    except Exception as err:  # no snapshot written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None, None
        raise
    last = snaps.agg(F.max(BATCH_COL)).first()[0]
    return last, snaps.filter(F.col(BATCH_COL) == last)


def current_groups(spark: SparkSession, sink: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest emitted values per key across all batches written so far.

    Starts from the newest snapshot (if any) and reads only the change
    partitions written after it, so the read does not grow with the history.
    """
    changes = spark.read.parquet(sink)
    last, snap = _latest_snapshot(spark, sink)
    if last is not None:
        changes = snap.select(*changes.columns).unionByName(changes.filter(F.col(BATCH_COL) > last))
    # A key is emitted at most once per batch, so the batch id orders its
    # rows without ties and each value can be taken on its own.
    return changes.groupBy(*keys).agg(*[F.max_by(v, BATCH_COL).alias(v) for v in values])


def snapshot_groups(spark: SparkSession, sink: str, keys: list[str], values: list[str]) -> None:
    """Write the current groups as a snapshot tagged with the newest batch id already written."""
    last = spark.read.parquet(sink).agg(F.max(BATCH_COL)).first()[0]
    if last is None:
        return
    current = current_groups(spark, sink, keys, values).withColumn(BATCH_COL, F.lit(last))
    current.write.mode("append").partitionBy(BATCH_COL).parquet(f"{sink}/{SNAPSHOTS}")


def rating_counts_updates(stream: DataFrame) -> DataFrame:
    """Running count of rows with a user per (movieId, rating)."""
    return (stream.filter(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
            .groupBy("movieId", "rating").agg(F.count("userId").alias("n")))


def daily_updates(stream: DataFrame) -> DataFrame:
    """Running rows and mean rating per UTC day of the rating time.

    No watermark is set: a row arriving months late still updates its own
    day. The state is one row per calendar day, so it stays small however
    long the stream runs.
    """
    day = F.to_date(F.expr(epoch_to_timestamp("`timestamp`")))
    return (stream.filter(F.col("timestamp").isNotNull() & (F.col("timestamp") > 0))
            .groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")))
