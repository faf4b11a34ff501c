"""Number of raters and mean rating of every film, kept up to date as ratings arrive.

A user counts once per film, with the latest rating. Two tables under one
folder hold the state, each with a partition per micro-batch:

- ``ratings``: the ratings that a batch added or replaced, with the rating
  that was held before;
- ``scores``: how many users more or fewer hold each rating value of a film.

Scores are sums of whole numbers, so neither the order of arrivals nor their
cut into batches changes them. A batch reads only what earlier batches wrote
and replaces its own partitions, so one that is repeated after a stop counts
once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecrate.plans.ratings import latest_ratings
from cinecrate.streaming.ratings_stream import BATCH_COL, _start

# The partition of the ratings that were there before the stream.
BEFORE_STREAM = -1
CHANGES = "userId bigint, movieId bigint, rating double, timestamp bigint, replaces boolean, held_rating double"


def _write(df: DataFrame, target: str, batch_id: int) -> None:
    (df.withColumn(BATCH_COL, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(target))


def _store(changes: DataFrame, target: str, batch_id: int) -> None:
    """Writes changed ratings, then what they change in the scores."""
    _write(changes, f"{target}/ratings", batch_id)
    written = changes.sparkSession.read.schema(f"{CHANGES}, {BATCH_COL} int").parquet(f"{target}/ratings").filter(
        F.col(BATCH_COL) == batch_id)
    steps = F.expr("explode(CASE WHEN replaces THEN array(struct(rating AS rating, 1 AS n), struct(held_rating AS rating, -1 AS n)) "
                   "ELSE array(struct(rating AS rating, 1 AS n)) END)").alias("s")
    _write(written.select("movieId", steps).groupBy("movieId", "s.rating").agg(F.sum("s.n").alias("n")),
           f"{target}/scores", batch_id)


def start_scores(ratings: DataFrame, target: str) -> None:
    """Stores the scores of the ratings that are there before the stream is read."""
    _store(latest_ratings(ratings).select("userId", "movieId", "rating", "timestamp", F.lit(False).alias("replaces"),
                                          F.lit(None).cast("double").alias("held_rating")), target, BEFORE_STREAM)


def update_scores(stream: DataFrame, target: str, checkpoint: str, every: str | None = None):
    """Updates the stored scores with every arriving rating.

    An arrival older than the rating held changes nothing. With ``every``
    (such as "1 minute") the query keeps running and is returned; otherwise it
    processes what has arrived and returns None.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        pair = ["userId", "movieId"]
        # Both joins take the arrivals, which are read and reduced once; their copy on disk is rebuilt where one is lost.
        new = latest_ratings(batch).persist(StorageLevel.DISK_ONLY)
        try:
            stored = batch.sparkSession.read.schema(f"{CHANGES}, {BATCH_COL} int").parquet(f"{target}/ratings").filter(
                F.col(BATCH_COL) < batch_id)
            held = latest_ratings(stored.join(new, pair, "left_semi")).select(
                *pair, F.struct("timestamp", "rating").alias("held"))
            changed = new.join(held, pair, "left").filter("held IS NULL OR struct(timestamp, rating) > held")
            _store(changed.select(*pair, "rating", "timestamp", F.expr("held IS NOT NULL").alias("replaces"),
                                  F.col("held.rating").alias("held_rating")), target, batch_id)
        finally:
            new.unpersist()

    return _start(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge), every)


def film_scores(spark: SparkSession, target: str) -> DataFrame:
    """The present scores: (movieId, users, mean_rating); the mean is null for films without any rating value."""
    steps = spark.read.schema(f"movieId bigint, rating double, n bigint, {BATCH_COL} int").parquet(f"{target}/scores")
    held = (steps.groupBy("movieId", "rating").agg(F.sum("n").alias("n")).filter("n <> 0"))
    return held.groupBy("movieId").agg(
        F.sum("n").alias("users"),
        F.try_divide(F.sum(F.col("n") * F.col("rating")), F.sum(F.when(F.col("rating").isNotNull(), F.col("n"))))
        .alias("mean_rating"))
