"""Streaming jobs over the ratings table, run to completion over what has arrived.

Each job reads a table of ratings as a stream, keeps its checkpoint and sink
under the shared working folder, and returns the sink's current contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinecrate.session import new_run_dir
from cinecrate.sources.readers import read_table, table_path
from cinecrate.streaming import film_scores as FS
from cinecrate.streaming import ratings_stream as RS


def ratings_stream_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest arriving rating rows into a table exactly once; return the table."""
    run = new_run_dir(spark, "ratings_stream")
    RS.ingest(RS.ratings_stream(spark, table_path(sf_dir, "ratings")), f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")


def rating_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-film, per-value rating counts kept up to date as rows arrive."""
    run = new_run_dir(spark, "rating_counts_stream")
    stream = RS.ratings_stream(spark, table_path(sf_dir, "ratings"))
    RS.run_upserting(RS.rating_counts_updates(stream), f"{run}/changes", f"{run}/checkpoint")
    return RS.current_groups(spark, f"{run}/changes", ["movieId", "rating"], ["n"])


def daily_ratings_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-day rating counts and means, late rows counted in their own day."""
    run = new_run_dir(spark, "daily_ratings_stream")
    stream = RS.ratings_stream(spark, table_path(sf_dir, "ratings"))
    RS.run_upserting(RS.daily_updates(stream), f"{run}/changes", f"{run}/checkpoint")
    return RS.current_groups(spark, f"{run}/changes", ["day"], ["ratings", "mean_rating"])


def live_film_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raters and mean rating per film, started from the ratings table and updated with the later arrivals."""
    run = new_run_dir(spark, "film_scores")
    FS.start_scores(read_table(spark, sf_dir, "ratings"), run)
    FS.update_scores(RS.ratings_stream(spark, table_path(sf_dir, "rating_arrivals")), run, f"{run}/checkpoint")
    return FS.film_scores(spark, run)
