"""From raw documents to packed training sequences.

Every stage takes all documents that the one before it kept. ``run`` writes
each stage's result as a Parquet table in the shared working folder and reads
it again, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecrate.llm.line_dedup import without_boilerplate
from cinecrate.llm.quality_ranking import rank_quality
from cinecrate.llm.sequence_packing import pack_sequences
from cinecrate.llm.shingle_join import near_duplicates
from cinecrate.llm.source_mixing import mixed_documents, word_count
from cinecrate.sources.readers import read_table
from cinecrate.sources.sinks import stage


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the documents that a ranking learned from all quality labels accepts."""
    labels = read_table(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return rank_quality(rows, labels, keep="row").filter("predicted = 1").select("row.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Takes out lines that many sites share; documents of nothing else go."""
    cleaned = without_boilerplate(docs).filter("lines_removed = 0 OR trim(text) <> ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates, once.

    A document without an id is named by its text, with a number above all usual ids.
    """
    named = F.coalesce("doc_id", F.xxhash64("text").bitwiseAND((1 << 62) - 1) + F.lit(1 << 62))
    keyed = docs.select(named.alias("copy_key"), F.xxhash64("text").alias("copy_text"), F.struct("*").alias("row"))
    copies = near_duplicates(keyed.select(F.col("copy_key").alias("doc_id"), "row.text")).filter(
        "doc_id <> component_id").select(F.col("doc_id").alias("copy_key")).distinct()
    return keyed.join(copies, "copy_key", "left_anti").dropDuplicates(["copy_key", "copy_text"]).select("row.*")


def at_target_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Samples and repeats documents so that the sources reach their target weights."""
    return mixed_documents(docs)


def as_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the documents into sequences; one row says where a piece of a document goes."""
    return pack_sequences(docs, word_count("text"))


STAGES = [
    ("quality", good_documents),
    ("shared lines", without_shared_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", at_target_weights),
    ("packing", as_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table of a folder of tables."""
    docs = read_table(spark, tables, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables), name.replace(" ", "_"))
    return docs
