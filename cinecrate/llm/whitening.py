"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows form a matrix X that stays distributed. Each step multiplies
it once by a short vector and its transpose by the result, which adds a row to
a small bidiagonal matrix; the singular value decomposition of that matrix
gives the principal directions of X and the deviation along each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecrate.sources.sinks import stage

# Entries become whole numbers: this many steps a unit, counted from OFFSET.
STEPS = 64
OFFSET = 1_000_000

# Vectors that are multiplied at a time.
BATCH = 2048
# Variances, and links between directions, below this share of the largest are rounding errors.
NEGLIGIBLE = 1e-12


def fixed_point_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, x) of the rows whose vector is not null or empty and holds only finite entries; x is in whole numbers."""
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).filter(
        "size(v) > 0").filter(finite).select("id", F.transform(
            "v", lambda c: F.floor(c * STEPS).cast("long") + OFFSET).alias("x"))


def centred(batches, width: int, n: int, sums: np.ndarray):
    """Pieces of the batches with n times each vector's distance from the mean, in whole numbers, as a matrix.

    What a shorter vector lacks counts as 0.
    """
    for batch in batches:
        for low in range(0, len(batch), BATCH):
            piece = batch.slice(low, BATCH)
            x = piece.column("x")
            rows = np.full((len(x), width), OFFSET, np.int64)
            rows[np.arange(width) < x.value_lengths().to_numpy()[:, None]] = x.flatten().to_numpy()
            yield piece, n * rows - sums


def summed(vectors: DataFrame, width: int, n: int, sums: np.ndarray, measure) -> np.ndarray:
    """The sum of the few numbers that ``measure`` makes of each piece of the centred rows."""
    def measured(batches):
        total = sum(measure(rows / n) for _, rows in centred(batches, width, n, sums))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["k", "part"])

    parts = vectors.select("x").mapInArrow(measured, "k int, part double")
    return np.array([r.total for r in parts.groupBy("k").agg(F.sum("part").alias("total")).orderBy("k").collect()])


def orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """What is left of a vector beside the rows of an orthonormal basis; taken twice, as once leaves rounding errors."""
    for _ in range(2):
        v = v - basis.T @ (basis @ v)
    return v


def singular_directions(product, width: int, ridge: float) -> tuple[np.ndarray, np.ndarray]:
    """The right singular vectors of X, one a row, and its squared singular values, largest first.

    ``product(c)`` gives the squared length of Xc, followed by X'Xc. The left
    vectors of the bidiagonalisation are as long as X has rows, so none is
    stored: each is X times a short vector, of which ``left`` has one a row,
    and ``back`` holds X' times each of them, which is all that their full
    orthogonalisation needs. To keep those short vectors short, X counts as
    having ``ridge`` times the identity as further rows: that adds ridge
    squared to each squared value and leaves the directions as they are. As
    many steps as X has columns also find directions that vary equally.
    """
    draw = np.random.default_rng(0)
    right, left, back = (np.zeros((0, width)) for _ in range(3))
    diagonal, above = np.zeros(width), np.zeros(width)
    for step in range(width):
        if step and above[step - 1] > NEGLIGIBLE * diagonal.max():
            c = ahead
        else:  # the directions so far are complete: go on from one outside them
            above[max(step - 1, 0)] = 0.0
            c = draw.standard_normal(width)
        for _ in range(2):  # a short vector is only orthogonal in proportion to others of its length
            c = orthogonal(c / np.linalg.norm(c), right)
        c /= np.linalg.norm(c)
        right = np.vstack([right, c])
        for _ in range(2):
            c = c - left.T @ (back @ c)
        squared, *onward = product(c)
        diagonal[step] = np.sqrt(squared + ridge ** 2 * (c @ c))
        left = np.vstack([left, c / diagonal[step]])
        back = np.vstack([back, (np.array(onward) + ridge ** 2 * c) / diagonal[step]])
        ahead = orthogonal(back[-1], right)
        above[step] = np.linalg.norm(ahead)
    _, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above[:-1], 1))
    return turned @ right, np.maximum(values ** 2 - ridge ** 2, 0)


def whitened_vectors(rows: DataFrame, id_col: str, vector_col: str, components: int = 32) -> DataFrame:
    """Principal components of all vectors, scaled to variance 1, one row per vector and component.

    Returns the id column, component (from 1, by falling variance), n (vectors
    used), deviation (the vector's squared distance from the mean, times n
    squared, exact), whitened, explained (the component's share of all
    variance) and identity_error (how far the covariances of the result are
    from those of independent components, at most).

    Entries are rounded down to steps of 1/64 first. Vectors that are null or
    empty or hold null or non-finite entries are left out; shorter vectors
    count as padded with zeros; repeated ids are rows of their own. Directions
    without variance give no component, so a table of equal vectors, or an
    empty one, gives no rows. A deviation beyond 64 bits fails the job.
    The rows are read once for each of their columns.
    """
    spark = rows.sparkSession
    vectors = stage(fixed_point_vectors(rows, id_col, vector_col), "whitening_vectors")
    n, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    kind = vectors.schema["id"].dataType.simpleString()
    output = (f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if not n:
        return spark.createDataFrame([], output)
    totals = {r.pos: r.total + OFFSET * (n - r.seen) for r in vectors.select(F.posexplode("x")).groupBy("pos").agg(
        F.sum("col").alias("total"), F.count(F.lit(1)).alias("seen")).collect()}
    sums = np.array([totals[k] for k in range(width)], np.int64)

    def product(c):
        def measure(x):
            y = x @ c
            return np.concatenate([[y @ y], x.T @ y])
        return summed(vectors, width, n, sums, measure)

    total = summed(vectors, width, n, sums, lambda x: np.array([np.square(x).sum()]))[0]
    if not total:
        return spark.createDataFrame([], output)
    directions, squared = singular_directions(product, width, 0.1 * np.sqrt(total / width))
    used = int((squared[:components] > NEGLIGIBLE * squared[0]).sum())
    explained = squared[:used] / total
    scaled = (directions[:used] / np.sqrt(squared[:used, None] / n)).T
    squares = summed(vectors, width, n, sums, lambda x: ((x @ scaled).T @ (x @ scaled)).ravel())
    error = float(np.abs(squares.reshape(used, used) / n - np.eye(used)).max())

    def project(batches):
        for piece, x in centred(batches, width, n, sums):
            if (np.square(x.astype(float)).sum(1) > 2.0 ** 62).any():
                raise OverflowError("a squared deviation exceeds 64 bits")
            size = len(x) * used
            yield pa.RecordBatch.from_arrays([
                piece.column("id").take(pa.array(np.repeat(np.arange(len(x)), used))),
                pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(x))), pa.array(np.full(size, n)),
                pa.array(np.repeat(np.square(x).sum(1), used)), pa.array((x / n @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(size, error)),
            ], [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, output)
