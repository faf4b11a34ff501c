"""The corpus jobs over a folder of tables: documents, labels, pages and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecrate.llm.block_naming import exact_duplicates
from cinecrate.llm.language_id import identify_languages
from cinecrate.llm.line_dedup import without_boilerplate
from cinecrate.llm.merkle_manifest import folded_root, merkle_manifest, row_digest, witness_digest
from cinecrate.llm.quality_ranking import rank_quality
from cinecrate.llm.sequence_packing import pack_sequences
from cinecrate.llm.shingle_join import near_duplicates
from cinecrate.llm.source_mixing import mix_sources, word_count
from cinecrate.llm.top_k_search import top_k
from cinecrate.llm.toxicity import score_toxicity
from cinecrate.llm.training import crc_fold
from cinecrate.llm.url_filter import filter_urls
from cinecrate.llm.vector_duplicates import near_duplicate_vectors
from cinecrate.llm.whitening import whitened_vectors
from cinecrate.sources.readers import read_table
from cinecrate.sources.sinks import stage

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return top_k(read_table(spark, tables, "embeddings"), "id % 20 = 0", k=20)


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources at their target weights takes."""
    return mix_sources(read_table(spark, tables, "documents"))


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages to keep by their url: rules first, a character model for the rest."""
    return filter_urls(read_table(spark, tables, "pages"), URL_RULES)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, tables, "documents")
    return identify_languages(docs, crc_fold(4) != 2).withColumn("held_out", crc_fold(4) == 2).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous")


def duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, tables, "embeddings"), 0.9)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity and toxic passages of every document; a fifth of the labels is held out from learning."""
    labels = read_table(spark, tables, "labels").filter(crc_fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(read_table(spark, tables, "documents"), labels).withColumn("held_out", crc_fold(5) == 0).select(
        "doc_id", "held_out", "score", "predicted", "passages")


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return near_duplicates(read_table(spark, tables, "documents"), width=5, percent=80)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 4096 words."""
    return pack_sequences(read_table(spark, tables, "documents"), word_count("text"))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document; a third of the labels is held out from learning."""
    labels = read_table(spark, tables, "labels").filter(crc_fold(3) != 1).select("doc_id",
                                                                                 F.col("quality").alias("label"))
    return rank_quality(read_table(spark, tables, "documents"), labels).withColumn("held_out", crc_fold(3) == 1).select(
        "doc_id", "held_out", "score", "predicted")


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines that many sites share."""
    return without_boilerplate(read_table(spark, tables, "documents")).select("doc_id", "text", "lines_removed")


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """A Merkle manifest of all documents, a tree per language, and whether each document still agrees with it.

    To show that a change is noticed, about every seventh document is checked
    with its number of characters raised by one.
    """
    def digest(n_chars):
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = stage(read_table(spark, tables, "documents").select(
        "doc_id", F.col("lang").alias("tree"), digest(F.col("n_chars")).alias("digest"),
        F.when(changed, digest(F.col("n_chars") + 1)).alias("changed")), "document_digests")
    return merkle_manifest(leaves, "doc_id").withColumn("seen", F.coalesce("changed", "digest")).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", witness_digest().alias("proof_sha256"),
        folded_root("seen").alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of them stays."""
    return exact_duplicates(read_table(spark, tables, "documents"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 32 strongest principal components of all embeddings, scaled to variance 1."""
    return whitened_vectors(read_table(spark, tables, "embeddings"), "vec_id", "embedding", components=32)
