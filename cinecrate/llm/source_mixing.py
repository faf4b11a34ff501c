"""Mixing document sources to target weights, by weighted sampling without replacement.

A source that is to give more words than it has is first taken whole as many
times as fit (complete epochs); the rest is a weighted sample. Each document
draws an exponential key, divided by its quality weight, and the smallest
keys win until the word budget is filled (Efraimidis and Spirakis).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinecrate.sources.sinks import stage

# A source takes part at most this many times its own size.
MOST_EPOCHS = 3
# Ranges of keys whose sizes are summed before documents are looked at one by one.
KEY_RANGES = 1 << 16


def word_count(text: str) -> Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: str) -> Column:
    """A document's weight between 0.05 and 1, falling with its share of markup-like symbols."""
    symbols = F.regexp_count(text, F.lit(r"[#$%&*|<>{}\\^~=]"))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(0.05))


def with_keys(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Adds each document's sampling key and its key range; the same seed draws the same keys.

    Documents without an id are told apart by their size and weight.
    """
    name = F.coalesce("doc_id", F.xxhash64("size", "weight"))
    uniform = (F.shiftrightunsigned(F.xxhash64(name, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return (docs.withColumn("sample_key", -F.log(uniform) / F.col("weight"))
            .withColumn("key_range", F.floor(KEY_RANGES * (1 - F.exp(-F.col("sample_key")))).cast("int")))


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target): how many words each source is to give.

    Sources in code-point order, null last, weigh 1, 2, 3, repeating, and
    share as many words as all have together. None gives more than
    MOST_EPOCHS times its size; what exceeds that is shared among the others
    by weight. One row per source, so the windows over all of them stay small.
    """
    by_name, everywhere = Window.orderBy(F.asc_nulls_last("source")), Window.partitionBy()
    filling = Window.orderBy("full_at", "place")
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(by_name))
               .withColumn("share", (F.col("place") - 1) % 3 + 1)
               .withColumn("most", (MOST_EPOCHS * F.col("source_size")).cast("double"))
               .withColumn("full_at", F.col("most") / F.col("share"))
               .withColumn("words", F.sum("source_size").over(everywhere)))
    # Sources fill up in the order of full_at; the level is where the first one that doesn't, and those after it,
    # take exactly what is left.
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_share = F.sum("share").over(filling.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.col("words") - before) / open_share)
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))).over(everywhere)["level"]
    return sources.select("source", "source_size",
                          F.least("most", F.coalesce(level, F.lit(0.0)) * F.col("share")).alias("target"))


def mixing_plan(keyed: DataFrame) -> DataFrame:
    """One row per source: its target, complete epochs, and the last key that the sample includes.

    The budget is located by summing sizes per key range first, so only the
    documents of one range per source are ever sorted.
    """
    targets = source_targets(keyed).withColumn("epochs", F.coalesce(
        F.floor(F.try_divide("target", F.col("source_size").cast("double"))), F.lit(0)).cast("int"))
    targets = targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    running = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (keyed.groupBy("source", "key_range").agg(F.sum("size").alias("size"))
              .withColumn("before", F.coalesce(F.sum("size").over(running), F.lit(0))).alias("r"))
    plan = stage(ranges.join(targets.alias("t"), F.expr("r.source <=> t.source AND r.before <= t.rest"))
                 .groupBy("t.source", "source_size", "target", "epochs", "rest")
                 .agg(F.max(F.struct("key_range", "before")).alias("cut")), "mixing_plan")
    ordered = Window.partitionBy("k.source").orderBy("sample_key", "doc_id")
    before = F.sum("size").over(ordered) - F.col("size") + F.col("cut.before")
    last = (keyed.alias("k").join(plan.alias("p"), F.expr("k.source <=> p.source AND k.key_range = p.cut.key_range"))
            .select("k.source", "sample_key", "doc_id", "rest", "size", before.alias("before"))
            .filter("before + size / 2 <= rest").groupBy("source")
            .agg(F.max(F.struct("sample_key", "doc_id")).alias("last")).alias("l"))
    return plan.alias("p").join(last, F.expr("p.source <=> l.source"), "left").select(
        "p.source", "source_size", "target", "epochs", F.col("cut.key_range").alias("cut_range"), "last")


def with_repeats(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents with source_size, target and repeats: how often the mix takes each of them."""
    sampled = F.expr("key_range < cut_range OR "
                     "coalesce(key_range = cut_range AND struct(sample_key, doc_id) <= last, false)")
    columns = [F.col(f"k.{c}") for c in keyed.columns]
    return keyed.alias("k").join(plan.alias("p"), F.expr("k.source <=> p.source")).select(
        *columns, "source_size", "target", (F.col("epochs") + sampled.cast("int")).alias("repeats"))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, size, source_size, target, taken): the words that the mix takes of each document.

    ``docs`` needs doc_id, text and source; further columns
    are ignored. A null text has size 0, and documents without words are taken
    0 times their size; null is a source of its own. A source's taken words
    differ from its target by at most half of its largest document. An empty
    table gives no rows. The same documents and seed give the same mix.
    """
    keyed = stage(with_keys(docs.select("doc_id", "source", word_count("text").alias("size"),
                                        quality_weight("text").alias("weight")), seed), "document_sizes")
    return with_repeats(keyed, mixing_plan(keyed)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus itself: each document as many times as the mix takes it, with its columns."""
    keyed = with_keys(docs.select("doc_id", "source", F.struct("*").alias("row"), word_count("text").alias("size"),
                                  quality_weight("text").alias("weight")), seed)
    plan = mixing_plan(stage(keyed.select("doc_id", "source", "size", "sample_key", "key_range"), "document_sizes"))
    return (with_repeats(keyed, plan).filter("repeats > 0")
            .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*"))
