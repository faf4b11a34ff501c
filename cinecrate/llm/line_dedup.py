"""Removing boilerplate lines: lines that stand on many sites, in documents that differ otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecrate.sources.sinks import stage

# HyperLogLog registers per sketch: 2**12, a standard error of 1.6%.
SKETCH_BITS = 12
# Estimates within this share of the threshold (about six standard errors) are counted exactly.
UNSURE = 0.1
# A document with no larger share of text of its own is a copy, as near duplicates share four fifths.
OWN_SHARE = 0.2


def document_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, site, size, line, length): every distinct non-blank line as a hash; size is the length of all of them."""
    lines = F.array_distinct(F.transform(F.split("text", "\n"), lambda x: F.struct(
        F.xxhash64(F.trim(x)).alias("line"), F.length(F.trim(x)).alias("length"))))
    size = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["length"])
    return (docs.select("doc_id", F.xxhash64("source").alias("site"), F.filter(lines, lambda x: x["length"] > 0).alias("lines"))
            .select("doc_id", "site", size.alias("size"), F.inline("lines")))


def lines_on_sites(shared: DataFrame, min_sites: int) -> DataFrame:
    """The line hashes found on at least ``min_sites`` sites."""
    spread = stage(shared.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .filter(F.col("sites") >= min_sites * (1 - UNSURE)), "line_spread")
    sure = F.col("sites") > min_sites * (1 + UNSURE)
    exact = (shared.join(spread.filter(~sure).select("line"), "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").count().filter(F.col("count") >= min_sites))
    return spread.filter(sure).select("line").union(exact.select("line"))


def boilerplate_lines(often: DataFrame, min_sites: int) -> DataFrame:
    """Of lines found on many sites, those that as many sites hold in documents with enough text of their own."""
    documents = often.groupBy("doc_id", "site", "size").agg(F.sum("length").alias("shared"), F.collect_set("line").alias("lines"))
    evidence = documents.filter(F.col("size") - F.col("shared") > OWN_SHARE * F.col("size"))
    return lines_on_sites(evidence.select("site", F.explode("lines").alias("line")), min_sites)


def without_boilerplate(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """The documents with boilerplate lines taken out, and lines_removed, the number of them.

    A line is boilerplate when at least ``min_sites`` distinct sources hold
    it (surrounding spaces aside) in documents that are not copies. Copies are
    documents of which at least four fifths of the text, repeated lines aside, stand on that
    many sources: dropping those lines would lose the text from every copy. Copies do not
    keep a line from being boilerplate, and lose it like all other documents.

    ``docs`` needs doc_id, text and source; all its columns
    are returned, a lines_removed of its own aside. Blank lines stay; a null text stays null, with 0 lines
    removed; null counts as a source; a text of boilerplate only becomes
    empty. An empty table gives no rows.

    Lines of one source are set aside by a plain grouped minimum and maximum;
    only the others get sketches, which merge by aggregation, and only counts
    near the threshold are made exact.
    """
    lines = document_lines(docs)
    repeated = (lines.groupBy("line").agg(F.min("site").alias("low"), F.max("site").alias("high"))
                .filter("low < high").select("line"))
    shared = stage(lines.join(repeated, "line", "left_semi"), "shared_lines")
    often = shared.join(lines_on_sites(shared, min_sites), "line", "left_semi")
    removed = (shared.join(boilerplate_lines(often, min_sites), "line", "left_semi")
               .groupBy("doc_id").agg(F.collect_set("line").alias("boilerplate")))
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("boilerplate", F.xxhash64(F.trim(x))))
    cleaned = (docs.select("doc_id", "text", F.struct("*").alias("row")).join(removed, "doc_id", "left")
               .withColumn("kept_lines", F.when(F.col("boilerplate").isNotNull(), kept)))
    text = F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(F.array_join("kept_lines", "\n"))
    return cleaned.select(
        *[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "lines_removed"],
        F.coalesce(F.size(F.split("text", "\n")) - F.size("kept_lines"), F.lit(0)).alias("lines_removed"))
