"""Exact duplicate texts by naming their blocks.

Every text is cut into blocks of a fixed length. All distinct blocks are
sorted and numbered, which names each block by an integer. Neighbouring names
are then paired and the distinct pairs sorted and numbered in the same way,
again and again, until one name is left of each text. Names are given to whole
blocks and pairs, never to hashes of them, so two texts get the same last name
only if they are equal.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecrate.operators.records import with_column_once
from cinecrate.sources.sinks import stage

# Characters of a block.
BLOCK = 4096


def without_spaces(text: str) -> Column:
    """A text column without spaces, tabs, line breaks and the like; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", "")


def text_blocks(text: str) -> Column:
    """The text's consecutive blocks; an empty text is one empty block."""
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.col(text) == "", F.array(F.lit(""))).otherwise(cut)


def block_key(block: Column, seed: int) -> Column:
    """A short key that stands for a block in joins, once ``name_blocks`` has found it to be unique."""
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """Adds ``name``, an integer for each row, given in sorted order within each partition.

    Sorting makes a task that runs again give the same names.
    """
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def name_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """The name of every distinct block by its key, and the seed of the keys.

    The keys are checked against the blocks themselves: should two blocks
    share a key, all are named anew with another seed.
    """
    blocks = with_column_once(docs.select("text"), "bare", without_spaces("text")).select(
        F.explode(text_blocks("bare")).alias("block"))
    for seed in count():
        distinct = blocks.select(block_key(F.col("block"), seed).alias("key"), "block").distinct()
        names = stage(numbered(distinct, "key", "block").select("key", "name"), "block_names")
        if names.groupBy("key").count().filter("count > 1").isEmpty():
            return names, seed


def text_names(blocks: DataFrame, most: int) -> DataFrame:
    """(row, level, name) for every text: equal level and name mean equal texts.

    ``blocks`` holds (row, pos, n, name): each of a text's n blocks (``most``
    at most) with its place, from 0. Level counts how often names were paired.
    """
    def finished(level):
        return blocks.filter("n = 1").select("row", F.lit(level).alias("level"), "name")

    found = finished(0)
    for level in range(1, (most - 1).bit_length() + 1):
        second = F.col("pos") % 2 == 1
        pairs = stage(blocks.filter("n > 1").groupBy(
            "row", F.floor(F.col("pos") / 2).alias("pos"), F.ceil(F.col("n") / 2).alias("n")).agg(
            F.max(F.when(~second, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(-1)).alias("right")), "name_pairs")
        names = stage(numbered(pairs.select("left", "right").distinct(), "left", "right"), "pair_names")
        blocks = pairs.join(names, ["left", "right"]).select("row", "pos", "n", "name")
        found = found.union(finished(level))
    return found


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of equal texts: (doc_id, keep_id, group_size, kept, text_sha256).

    ``docs`` needs doc_id and text; further columns are ignored. Texts are
    equal when they are the same without white space (space, tab and line
    breaks); null counts as empty, and all empty texts are equal. Of each
    group the row whose original text has the most characters stays, then the
    one with the smallest doc_id; keep_id is its doc_id. Rows that repeat a
    doc_id are rows of their own, of which one stays at most; rows without a
    doc_id stay only if no equal text has one. text_sha256 is taken of the
    text without white space. An empty table gives no rows.

    Only the distinct blocks are shuffled as text, once; everything else
    works on integers. Repeated blocks and texts are reduced before they are
    shuffled, and joins on a very frequent one are split by adaptive execution.
    """
    names, seed = name_blocks(docs)
    bare = with_column_once(docs.select("doc_id", "text"), "bare", without_spaces("text"))
    texts = stage(bare.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("points"),
        F.sha2("bare", 256).alias("text_sha256"),
        F.transform(text_blocks("bare"), lambda x: block_key(x, seed)).alias("keys")), "text_keys")
    blocks = texts.select("row", F.size("keys").cast("long").alias("n"), F.posexplode("keys").alias("pos", "key")).join(
        names, "key").select("row", F.col("pos").cast("long").alias("pos"), "n", "name")
    most = texts.agg(F.max(F.size("keys"))).first()[0] or 0
    named = stage(texts.drop("keys").join(text_names(blocks, most), "row"), "text_names")

    # The greatest of these comes first; bitwise_not turns the order of ids round.
    rank = F.struct("points", F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row").alias("row"))
    groups = stage(named.groupBy("level", "name").agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("group_size")),
                   "text_groups")
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.bitwise_not("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.bitwise_not("best.row")).alias("kept"), "text_sha256")
