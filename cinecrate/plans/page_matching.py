"""Metadata films for pages without an IMDb id, found by year and similar title.

The load joins pages and metadata on the IMDb id, so pages without one are
lost. Their titles are compared with those of the same year, allowing one
edit for every five characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinecrate.functions import json_values as J
from cinecrate.functions import parsers as P
from cinecrate.operators import records
from cinecrate.plans import metadata as M
from cinecrate.plans import wiki as W

# Longest piece that a title is cut into.
PIECE = 4


def comparable_title(title: Column) -> Column:
    """Lower case, without a closing note in parentheses and outer white space (no-break spaces included)."""
    bare = F.regexp_replace(F.lower(title), r"(?U)\([^()]*\)\s*\z", "")
    return F.regexp_replace(bare, r"(?U)^\s+|\s+\z", "")


def similar_titles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of similar titles of one year: (year, left_title, right_title, distance).

    Both tables hold (year, title). Titles are similar when at most a fifth of
    the longer one's length in edits turns one into the other. That is at most
    a quarter of the right one's length, so of one piece more than this
    number, one piece is intact in the left title and moved by no more than
    the edits: only titles that share such a piece are compared, not all of a year.
    """
    size = F.length("title")
    edits = F.floor(size / PIECE).cast("int")
    cut = F.expr("transform(sequence(0, edits), i -> named_struct("
                 "'at', CAST(i * size DIV (edits + 1) AS INT), 'end', CAST((i + 1) * size DIV (edits + 1) AS INT)))")
    pieces = (right.filter("title <> ''").distinct().select("year", F.col("title").alias("right_title"), size.alias("size"),
                                                            edits.alias("edits"))
              .select("*", F.explode(cut).alias("p"))
              .select("year", "right_title", "size", "edits", F.col("p.at").alias("right_at"),
                      F.expr("substring(right_title, p.at + 1, p.end - p.at)").alias("piece")))
    spans = (left.filter("title <> ''").distinct().select("year", F.col("title").alias("left_title"), size.alias("left_size"))
             .select("*", F.explode(F.expr("sequence(0, left_size - 1)")).alias("left_at"))
             .select("*", F.explode(F.expr(f"sequence(1, least({PIECE}, left_size - left_at))")).alias("n"))
             .select("year", "left_title", "left_size", "left_at",
                     F.expr("substring(left_title, left_at + 1, n)").alias("piece")))
    close = "abs(left_at - right_at) <= edits AND 5 * abs(left_size - size) <= greatest(left_size, size)"
    return (spans.join(pieces, ["year", "piece"]).filter(close).select("year", "left_title", "right_title").distinct()
            .withColumn("distance", F.levenshtein("left_title", "right_title"))
            .filter("5 * distance <= greatest(length(left_title), length(right_title))"))


def unlinked_pages(pages: DataFrame) -> DataFrame:
    """Film pages whose link names no IMDb id: (pos, year, title)."""
    link = J.string_value(J.get_value("v", "imdb_link"))
    films = records.filter_by_keys(pages, W.DIRECTOR_KEYS, none_of=W.EXCLUDED_KEYS)
    return films.filter(F.expr(f"{P.extract_imdb_id(link)} IS NULL")).select(
        "pos", F.expr(J.value_as_text(J.get_value("v", "year"))).alias("year"),
        comparable_title(F.expr(J.string_value(J.get_value("v", "title")))).alias("title"))


def match_pages(pages: DataFrame, metadata: DataFrame) -> DataFrame:
    """The nearest films of each unlinked page: (pos, id, distance); equally near films all stay."""
    films = metadata.filter(M.is_kept(F.col("adult")) & F.regexp_like("id", F.lit(M.WHOLE_NUMBER))).select(
        F.col("id").try_cast("bigint").alias("id"), F.regexp_substr("release_date", F.lit("^[^-]+(?=-)")).alias("year"),
        comparable_title(F.col("title")).alias("right_title")).filter("id IS NOT NULL")
    pages = unlinked_pages(pages).withColumnRenamed("title", "left_title")
    pairs = similar_titles(pages.select("year", F.col("left_title").alias("title")),
                           films.select("year", F.col("right_title").alias("title")))
    found = (pairs.join(pages, ["year", "left_title"]).join(films, ["year", "right_title"])
             .groupBy("pos", "id").agg(F.min("distance").alias("distance")))
    return found.withColumn("least", F.min("distance").over(Window.partitionBy("pos"))).filter(
        "distance = least").drop("least")


def match_unlinked_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Film pages without an IMDb id with the metadata films of nearest title in the same year."""
    return match_pages(W.load_pages(spark, sf_dir), M.load_metadata(spark, sf_dir))
