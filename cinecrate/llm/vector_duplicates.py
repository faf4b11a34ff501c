"""Near-duplicate vectors: all pairs above a cosine threshold, by dual traversal of cover trees.

On unit vectors a cosine of at least t is a distance of at most
sqrt(2 - 2t). Every packed group of vectors gets a cover tree: nested levels
of centres whose covering radius halves from level to level. Two trees are
compared from their roots down; a pair of nodes is dropped, with everything
below it, once the distance of their centres exceeds both covering radii plus
the threshold. What is left at the leaves is compared exactly.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinecrate.llm.components import components
from cinecrate.llm.vectors import matrix, packed_groups, usable_vectors
from cinecrate.sources.sinks import stage

# Slack for distances computed with 32-bit floats; pairs this near the threshold are computed again with 64 bits.
SLACK = 1e-4
# Vectors compared at a time with all of another group: their products fit a processor's cache.
BLOCK_ROWS = 256


def cover_tree(unit: np.ndarray, finest: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nested levels, coarsest first: (centre rows, each centre's parent in the level above, covering radii).

    The radius doubles from ``finest`` upwards, each level choosing its
    centres among those of the level below. A level that keeps more than half
    of them would prune little and is left out. The last level holds every
    vector, with radius 0.
    """
    n = len(unit)
    levels = [(np.arange(n), np.arange(n))]  # centres, and the centre that covers each row
    radius = finest
    while radius < 2 and len(levels[-1][0]) > 1:
        finer, covering = levels[-1]
        left, centres, owner = np.ones(len(finer), bool), [], np.zeros(len(finer), np.int64)
        while left.any() and (len(centres) < 32 or 2 * len(centres) < len(finer) - left.sum()):
            centre = int(np.argmax(left))
            near = left & (unit[finer] @ unit[finer[centre]] >= 1 - radius * radius / 2)
            near[centre] = True
            owner[near] = len(centres)
            centres.append(centre)
            left &= ~near
        if not left.any() and 2 * len(centres) <= len(finer):
            levels.append((finer[centres], owner[covering]))
        radius *= 2
    tree, above = [], None
    for centres, covering in reversed(levels):
        radii = np.zeros(len(centres))
        if len(centres) < n:
            away = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", unit, unit[centres[covering]])))
            np.maximum.at(radii, covering, away + SLACK)
        tree.append((centres, np.zeros(len(centres), np.int64) if above is None else above[centres], radii))
        above = covering
    return tree


def close_pairs(a: np.ndarray, b: np.ndarray, tree_a: list, tree_b: list, cosine: float) -> np.ndarray:
    """Which vectors of a and b (rows, columns) have at least this cosine, found from the roots of both trees down."""
    reach = math.sqrt(max(0.0, 2 - 2 * cosine))
    small_a, small_b = a.astype(np.float32), b.astype(np.float32)
    levels = max(len(tree_a), len(tree_b))
    above = np.ones((1, 1), bool)
    for step in range(levels):
        # The shallower tree waits at its root.
        down_a, down_b = step - levels + len(tree_a), step - levels + len(tree_b)
        rows_a, up_a, radii_a = tree_a[max(down_a, 0)]
        rows_b, up_b, radii_b = tree_b[max(down_b, 0)]
        if step and down_a <= 0:
            up_a = np.arange(len(rows_a))
        if step and down_b <= 0:
            up_b = np.arange(len(rows_b))
        below = np.zeros((len(rows_a), len(rows_b)), bool)
        # Nodes with the same parent stand together, so a block meets only what its few parents left.
        order = np.argsort(up_a, kind="stable")
        for low in range(0, len(order), BLOCK_ROWS):
            block = order[low:low + BLOCK_ROWS]
            some_b = np.flatnonzero(above[np.unique(up_a[block])].any(0)[up_b])
            dots = small_a[rows_a[block]] @ small_b[rows_b[some_b]].T
            if step < levels - 1:
                most = np.minimum(reach + radii_a[block, None] + radii_b[None, some_b], 2).astype(np.float32)
                least = 1 - most * most / 2 - SLACK
            else:
                least = cosine - SLACK
            # Few pairs are near; of such a matrix the flat positions are found much faster than rows and columns.
            i, j = np.divmod(np.flatnonzero(dots >= least), len(some_b))
            near_a, near_b = block[i], some_b[j]
            near = above[up_a[near_a], up_b[near_b]]
            if step == levels - 1:
                unsure = np.flatnonzero(near & (dots[i, j] < cosine + SLACK))
                for first in range(0, len(unsure), 100_000):
                    k = unsure[first:first + 100_000]
                    near[k] = np.einsum("ij,ij->i", a[rows_a[near_a[k]]], b[rows_b[near_b[k]]]) >= cosine
            below[near_a, near_b] = near
        above = below
    return above


def joined_ids(close: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For both sides, the smallest id that each vector reaches through the links of this pair of groups."""
    low_a, low_b = ids_a.copy(), ids_b.copy()
    top = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(low_a, np.where(close, low_b[None, :], top).min(1))
        new_b = np.minimum(low_b, np.where(close, new_a[:, None], top).min(0))
        if np.array_equal(new_a, low_a) and np.array_equal(new_b, low_b):
            return low_a, low_b
        low_a, low_b = new_a, new_b


def vector_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """(id, joined, n_links) rows: each vector's links found in one pair of groups, and the smallest id they reach."""
    unit = vectors.filter(F.exists("v", lambda x: x != 0)).withColumn("mark", F.lit(True))
    finest = math.sqrt(max(0.0, 2 - 2 * cosine)) / 2

    def plant(batches):
        for batch in batches:
            for row in batch.to_pylist():
                rows = matrix(row["matrix"], len(row["ids"]) // 8, row["width"])
                rows = rows / np.abs(rows).max(1, keepdims=True)
                rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                centre = rows.mean(0)
                radius = float(np.linalg.norm(rows - centre, axis=1).max()) + SLACK
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["group_id"]]), pa.array([row["ids"]], pa.binary()),
                     pa.array([row["matrix"]], pa.binary()), pa.array([row["width"]], pa.int32()),
                     pa.array([pickle.dumps(cover_tree(rows.astype(np.float32), finest))], pa.binary()),
                     pa.array([centre.tolist()]), pa.array([radius])],
                    ["group_id", "ids", "matrix", "width", "tree", "centre", "radius"])

    groups = stage(packed_groups(unit).mapInArrow(
        plant, "group_id long, ids binary, matrix binary, width int, tree binary, centre array<double>, radius double"),
        "cover_trees")

    # The upper tree: its nodes are the groups, numbered; a pair survives if the two balls come near enough.
    number = F.row_number().over(Window.orderBy("group_id"))
    balls = groups.select("group_id", "centre", "radius").withColumn("number", number)
    partners = balls.select(F.col("group_id").alias("a"), F.col("centre").alias("centre_a"),
                            F.col("radius").alias("radius_a"), F.explode(F.sequence(F.lit(1), "number")).alias("number"))
    away = F.expr("sqrt(aggregate(zip_with(centre_a, centre, (x, y) -> (x - y) * (x - y)), 0D, (s, x) -> s + x))")
    near = partners.join(balls, "number").filter(
        away <= F.lit(2 * finest + SLACK) + F.col("radius_a") + F.col("radius")).select("a", F.col("group_id").alias("b"))
    packed = groups.select("group_id", F.struct("ids", "matrix", "width", "tree").alias("packed"))
    cells = near.join(packed.toDF("a", "left"), "a").join(packed.toDF("b", "right"), "b")

    def unpack(group):
        ids = np.frombuffer(group["ids"], np.int64)
        rows = matrix(group["matrix"], len(ids), group["width"])
        rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
        return ids, rows / np.linalg.norm(rows, axis=1, keepdims=True), pickle.loads(group["tree"])

    def traverse(batches):
        for batch in batches:
            for k in range(len(batch)):
                cell = batch.slice(k, 1).to_pylist()[0]
                same = cell["a"] == cell["b"]
                ids_a, a, tree_a = unpack(cell["left"])
                ids_b, b, tree_b = (ids_a, a, tree_a) if same else unpack(cell["right"])
                close = close_pairs(a, b, tree_a, tree_b, cosine)
                if same:
                    np.fill_diagonal(close, False)
                rows, columns = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
                close = close[np.ix_(rows, columns)]
                if not len(rows):
                    continue
                ids_a, ids_b = ids_a[rows], ids_b[columns]
                low_a, low_b = joined_ids(close, ids_a, ids_b)
                sides = [(ids_a, low_a, close.sum(1))] + ([] if same else [(ids_b, low_b, close.sum(0))])
                for ids, low, links in sides:
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(low), pa.array(links.astype(np.int64))],
                                                     ["id", "joined", "n_links"])

    return cells.select("a", "b", "left", "right").mapInArrow(traverse, "id long, joined long, n_links long")


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """One row per vector: (vec_id, n_links, component_id, kept).

    Two vectors link when their cosine, in 64-bit floats, is at least
    ``cosine``. n_links counts the other vectors linked directly;
    component_id is the smallest id reachable by links, and a vector is kept
    when that is its own. Vectors that are null, empty, all zero, or hold a
    null or non-finite component link with nothing; shorter vectors count as
    padded with zeros. Rows that repeat an id are returned alike and count as
    one vector; an empty table gives no rows; further columns are ignored.

    Links are never listed: a pair of groups reports each vector's number of
    links and the smallest id they reach, so thousands of near copies cost
    rows in proportion to their number.
    """
    links = stage(vector_links(usable_vectors(rows, id_col, vector_col), cosine), "vector_links")
    joined = components(links, "id", "joined")
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return (rows.select(F.col(id_col).cast("long").alias("vec_id"))
            .join(counts.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .join(joined.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
