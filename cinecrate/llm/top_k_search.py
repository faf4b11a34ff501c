"""Exact top-k search by inner product, pruned block by block.

Stored vectors lie in blocks of consecutive rows. A block keeps, for every
component, its largest and smallest value, so the sum of a query's weights
times these maxima bounds the score of every vector inside. A query visits
blocks by falling bound and stops as soon as no bound can still reach its
k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinecrate.llm.vectors import matrix, packed_groups, packed_matrix, usable_vectors
from cinecrate.sources.sinks import stage

BLOCK_ROWS = 128
FOUND = "query_id long, vec_id long, score long"


def best_in_blocks(query_ids, queries, least, ids, rows, k):
    """The k best (id, score) of ``rows`` for each query, ties to smaller ids, own rows left out.

    ``least`` holds scores that the k-th result is already known to reach;
    what scores below it is left out. Unfilled places have the id -1 and the
    score minus infinity.
    """
    cuts = np.arange(0, len(rows), BLOCK_ROWS)
    highest, lowest = np.maximum.reduceat(rows, cuts), np.minimum.reduceat(rows, cuts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), -1, np.int64)
    at = np.arange(len(queries))
    for step in range(len(cuts)):
        alive = at[bounds[at, order[at, step]] >= np.maximum(best[at, -1], least[at])]
        if not len(alive):
            break
        blocks = order[alive, step]
        for block in np.unique(blocks):
            own = alive[blocks == block]
            here = slice(cuts[block], cuts[block] + BLOCK_ROWS)
            scores = queries[own] @ rows[here].T
            scores[(query_ids[own, None] == ids[here]) | (scores < least[own, None])] = -np.inf
            scores = np.hstack([best[own], scores])
            names = np.hstack([best_ids[own], np.broadcast_to(ids[here], (len(own), len(ids[here])))])
            chosen = np.lexsort((names, -scores), axis=-1)[:, :k]
            best[own] = np.take_along_axis(scores, chosen, 1)
            best_ids[own] = np.where(np.isneginf(best[own]), -1, np.take_along_axis(names, chosen, 1))
        at = alive
    return best_ids, best


def top_k(rows: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: float = 64.0) -> DataFrame:
    """The k best other rows by inner product for every query row: (query_id, rank, vec_id, score).

    Components count as floor(scale * x). ``is_query`` is an SQL condition on the
    column ``id``. Scores are exact, ties go to the smaller id, and a query
    has fewer than k rows only where fewer other vectors exist. Vectors that
    are null, empty or hold a null or non-finite component take no part;
    shorter vectors count as padded with zeros. Rows that repeat an
    id count once; an empty table gives no rows; further columns are ignored.

    First every query searches its own group, which sets the score it must
    reach elsewhere; then packed queries meet packed groups.
    """
    whole = usable_vectors(rows, id_col, vector_col).withColumn(
        "v", F.transform("v", lambda x: F.floor(F.lit(scale) * x).cast("double")))
    groups = packed_groups(whole.withColumn("mark", F.expr(is_query)))

    def at_home(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                vectors = matrix(row["matrix"], len(ids), row["width"])
                places = np.flatnonzero(np.frombuffer(row["marked"], bool))
                _, best = best_in_blocks(ids[places], vectors[places], np.full(len(places), -np.inf), ids, vectors, k)
                packed = (ids[places].tobytes(), packed_matrix(vectors[places]), best[:, -1].tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in packed],
                                                 ["query_ids", "queries", "least"])

    queries = stage(groups.mapInArrow(at_home, "query_ids binary, queries binary, least binary"), "queries")

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                own, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                found, scores = best_in_blocks(own, matrix(row["queries"], len(own), row["width"]),
                                               np.frombuffer(row["least"], np.float64), ids,
                                               matrix(row["matrix"], len(ids), row["width"]), k)
                real = ~np.isneginf(scores)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, k)[real.ravel()]), pa.array(found[real]),
                     pa.array(scores[real].astype(np.int64))], ["query_id", "vec_id", "score"])

    # The stated queries against all rows, in blocks: one row per pair of packed groups.
    found = queries.crossJoin(groups).mapInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
