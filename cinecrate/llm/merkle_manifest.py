"""A Merkle manifest of a dataset: one root digest, and a witness for every row.

The leaves of a tree are appended one by one. Complete subtrees stay open
until a sibling of equal height is complete; then the two are joined, and every
leaf below takes the other's digest into its witness. A block of leaves is
appended in one task, and the roots of all blocks are appended in the same way
as the leaves of the next layer, so a tree may have any number of leaves.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cinecrate.sources.sinks import stage

# Levels of a tree that one task builds: a block has two to this power leaves.
BLOCK_LEVELS = 12

WITNESS = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))
_STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lowercase hex) of several values, each written with its length so that none can pass for another."""
    parts = []
    for c in columns:
        text = c.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class OpenSubtrees:
    """Complete subtrees that wait for a sibling, and the witness of each leaf as far as it is known."""

    def __init__(self):
        self.open: list[tuple[int, str, int]] = []  # height, digest, first leaf
        self.witnesses: list[list[dict]] = []

    def _add(self, height: int, digest: str, first: int) -> None:
        """Adds a complete subtree that ends at the last leaf, and joins siblings of equal height."""
        while self.open and self.open[-1][0] == height:
            _, left, start = self.open.pop()
            for k in range(start, first):
                self.witnesses[k].append({"left": "", "right": digest})
            for k in range(first, len(self.witnesses)):
                self.witnesses[k].append({"left": left, "right": ""})
            height, digest, first = height + 1, sha256((left + digest).encode()).hexdigest(), start
        self.open.append((height, digest, first))

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._add(0, leaf, len(self.witnesses) - 1)

    def close(self, height: int = 0) -> str:
        """Ends the tree, at this height or above, and returns its root. A node without sibling is digested alone."""
        while len(self.open) > 1 or self.open[0][0] < height:
            at, digest, first = self.open.pop()
            for k in range(first, len(self.witnesses)):
                self.witnesses[k].append({"left": "", "right": ""})
            self._add(at + 1, sha256(digest.encode()).hexdigest(), first)
        return self.open[0][1]


def appended(nodes: pa.Table, levels: int) -> tuple[pa.Table, OpenSubtrees, str]:
    """One block of nodes in order, their witnesses in the block, and its root."""
    nodes = nodes.sort_by("index")
    subtrees = OpenSubtrees()
    for digest in nodes.column("digest").to_pylist():
        subtrees.append(digest)
    # A tree of several blocks needs all of them at equal height.
    return nodes, subtrees, subtrees.close(levels if nodes.column("total")[0].as_py() > 1 << levels else 0)


def placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds index, a node's place in its tree from 0, and total, the tree's number of nodes.

    Nodes are sorted over range partitions; only the counts of each partition
    are summed up to find where it begins, so a tree may span any number of them.
    """
    ranges = stage(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "manifest_order")
    tree = Window.partitionBy("tree")
    starts = ranges.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("total"))
    return ranges.alias("r").join(starts.alias("s"), F.expr("r.tree <=> s.tree AND r.part = s.part")).select(
        *[F.col(f"r.`{c}`") for c in nodes.columns], (F.col("at") + F.col("shift")).alias("index"), "total")


def layers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, then the roots of their blocks, and so on until each tree has one; two layers at least."""
    leaves = 1 << levels
    kind = f"tree {nodes.schema['tree'].dataType.simpleString()}, index long, total long, digest string"

    def root(block: pa.Table) -> pa.Table:
        block, _, digest = appended(block, levels)
        total = -(-block.column("total")[0].as_py() // leaves)
        return block.slice(0, 1).select(["tree"]).append_column(
            "index", pa.array([block.column("index")[0].as_py() // leaves])).append_column(
            "total", pa.array([total])).append_column("digest", pa.array([digest]))

    found = [nodes]
    most = nodes.agg(F.max("total")).first()[0] or 0
    while most > 1 or len(found) == 1:
        below = found[-1].select("tree", "index", "total", "digest", F.shiftright("index", levels).alias("block"))
        found.append(stage(below.groupBy("tree", "block").applyInArrow(root, kind), "manifest_layer"))
        most = -(-most // leaves)
    return found


def with_witnesses(layer: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Adds witness, subroot and root to a layer's nodes, from those of the layer above."""
    schema = T.StructType(layer.schema.fields + [
        T.StructField("witness", WITNESS), T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType())])

    def extend(block: pa.Table, root: pa.Table) -> pa.Table:
        block, subtrees, _ = appended(block, levels)
        rest = root.column("witness")[0].as_py()
        block = block.drop(["block"]).append_column("witness", pa.array([w + rest for w in subtrees.witnesses], _STEPS))
        for name in ("subroot", "root"):
            block = block.append_column(name, pa.array([root.column(name)[0].as_py()] * len(block), pa.string()))
        return block

    blocks = layer.withColumn("block", F.shiftright("index", levels)).groupBy("tree", "block")
    return blocks.cogroup(above.select("tree", "index", "witness", "subroot", "root").groupBy("tree", "index")).applyInArrow(
        extend, schema)


def merkle_manifest(leaves: DataFrame, order: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The leaves with subroot, root and witness.

    ``leaves`` holds digest, the leaf's digest in hex, tree, which names its
    tree, and the column ``order``, by which the leaves of a tree ascend
    (nulls first; equal ones by digest); further columns are kept, but for
    those named like the three that are added. In
    every tree two consecutive nodes become the digest of both, written one
    after the other as hex, and a last one alone the digest of itself, until one is
    left: the subroot. The subroots, by their tree's name with null first,
    give the root in the same way. witness lists, from the leaf up to the root,
    what stands to the left and right of the node at each level; both are
    empty for a node without sibling. Repeated rows are leaves of their own.
    One task appends two to the power ``levels`` leaves. An empty table gives no rows.
    """
    nodes = leaves.select("tree", F.col(order).alias("order"), "digest", F.struct("*").alias("leaf"))
    trees = layers(placed(nodes, "order", "digest"), levels)
    subroots = trees[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest")
    top = layers(placed(subroots, "name"), levels)
    above = top[-1].select("tree", "index", F.array().cast(WITNESS).alias("witness"),
                           F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    for layer in reversed(top[:-1]):
        above = with_witnesses(layer, above, levels)
    above = stage(above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("index"), "witness",
                               F.col("digest").alias("subroot"), "root"), "manifest_roots")
    for layer in reversed(trees[:-1]):
        above = with_witnesses(layer, above, levels)
    added = ["subroot", "root", "witness"]
    return above.select(*[F.col(f"leaf.`{c}`") for c in leaves.columns if c not in added], *added)


def folded_root(digest: str, witness: str = "witness") -> Column:
    """The root that a leaf's digest gives together with its witness."""
    return F.aggregate(witness, F.col(digest), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def witness_digest(witness: str = "witness") -> Column:
    """SHA-256 of all digests in a witness, from the leaf up to the root."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)
