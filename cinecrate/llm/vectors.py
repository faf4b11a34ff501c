"""Vectors packed into groups of near neighbours: one row holds thousands of vectors as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecrate.sources.sinks import stage

# Vectors per group: a group's matrix, and the products of two groups, fit any task.
GROUP_ROWS = 4096

PACKED = "group_id long, ids binary, marked binary, matrix binary, width int"


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v) of the rows whose vector is not null or empty and holds only finite components.

    Rows without an id are left out; of rows that repeat an id the smallest vector counts.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .filter("id IS NOT NULL AND size(v) > 0").filter(finite).groupBy("id").agg(F.min("v").alias("v")))


def matrix(packed: bytes, n: int, width: int) -> np.ndarray:
    """A packed group's vectors, one a row, as 64-bit floats."""
    kind = np.float32 if width and len(packed) == 4 * width * n else np.float64
    return np.frombuffer(packed, kind).reshape(n, width).astype(np.float64)


def packed_matrix(rows: np.ndarray) -> bytes:
    """The bytes of a matrix, as 32-bit floats where these hold every value exactly."""
    small = rows.astype(np.float32)
    return (small if np.array_equal(small, rows) else rows).tobytes()


def packed_groups(vectors: DataFrame) -> DataFrame:
    """(id, v, mark) rows, mark being a boolean, as packed groups of at most GROUP_ROWS vectors that lie near each other.

    Rows are range-partitioned by the signs of their first components, then
    by id, so neighbours tend to share a group and any number of equal
    vectors spreads over groups. Shorter vectors count as padded with zeros.
    """
    spark = vectors.sparkSession
    code = F.expr("aggregate(transform(slice(v, 1, 12), x -> int(x > 0)), 0, (a, x) -> 2 * a + x)")
    vectors = stage(vectors.withColumn("code", code), "vectors")
    total, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()

    def pack(batches):
        ids, marks, parts = [], [], []
        for batch in batches:
            ids.append(batch.column(0).to_numpy())
            marks.append(batch.column(2).to_numpy(zero_copy_only=False))
            for low in range(0, len(batch), GROUP_ROWS):
                rows = batch.column(1).slice(low, GROUP_ROWS)
                lengths = rows.value_lengths().to_numpy()
                block = np.zeros((len(rows), width))
                block[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy()
                parts.append(block)
        if ids:
            ids, marks, rows = np.concatenate(ids), np.concatenate(marks), np.concatenate(parts)
            for low in range(0, len(ids), GROUP_ROWS):
                part = ids[low:low + GROUP_ROWS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(part.min())]), pa.array([part.tobytes()], pa.binary()),
                     pa.array([marks[low:low + GROUP_ROWS].tobytes()], pa.binary()),
                     pa.array([packed_matrix(rows[low:low + GROUP_ROWS])], pa.binary()), pa.array([width], pa.int32())],
                    ["group_id", "ids", "marked", "matrix", "width"])

    if not total:
        return spark.createDataFrame([], PACKED)
    ranges = vectors.repartitionByRange(-(-total // (GROUP_ROWS // 2)), "code", "id").sortWithinPartitions("code", "id")
    return stage(ranges.select("id", "v", "mark").mapInArrow(pack, PACKED), "vector_groups")
