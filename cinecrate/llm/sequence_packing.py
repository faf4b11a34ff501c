"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecrate.sources.sinks import stage

# Pieces packed together: enough that the few half-empty sequences at the end do not matter.
GROUP_PIECES = 8192
# What a sequence costs besides its length, in words; it makes full long sequences cheaper than full short ones.
SEQUENCE_COST = 16

PACKED = ("sequence_id long, capacity int, position int, doc_id long, start int, n_words int")


def best_fit(lengths: np.ndarray, capacities: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin and offset of every piece, and the capacity of every bin.

    Pieces go in by falling length, each into the open bin that it fills
    best. If none has room, a bin of the size opens that costs least per word
    it can be expected to hold, given the pieces still to come. At the end
    every bin shrinks to the smallest capacity that holds its contents.
    """
    capacities = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    falling = lengths[order]
    to_come = np.concatenate([np.cumsum(falling[::-1])[::-1], [0]])
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    room: list[tuple[int, int]] = []  # (free words, bin), ascending
    for step, piece in enumerate(order):
        length = int(lengths[piece])
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, chosen = room.pop(at)
        else:
            def cost(capacity):
                later = to_come[max(step + 1, int(np.searchsorted(-falling, length - capacity)))]
                return (capacity + SEQUENCE_COST) / max(length + min(capacity - length, int(later)), 1)

            free = min((c for c in capacities if c >= length), key=cost)
            chosen = len(filled)
            filled.append(0)
        bins[piece], offsets[piece] = chosen, filled[chosen]
        filled[chosen] += length
        if free > length:
            insort(room, (free - length, chosen))
    return bins, offsets, np.array(capacities)[np.searchsorted(capacities, filled)]


def pack_sequences(docs: DataFrame, size: Column, capacities: Sequence[int] = (512, 1024, 2048, 4096)) -> DataFrame:
    """Packs documents into sequences: one row per piece of a document, saying where it goes.

    Returns (sequence_id, capacity, position, doc_id, start, n_words):
    ``n_words`` words of the document from word ``start`` stand at ``position``
    of a sequence of ``capacity`` words. ``size`` is a document's length in
    words, or in whatever unit the capacities count. Documents longer than the
    largest capacity are cut into pieces of that length. Empty documents (a
    null size counts as 0) get a piece of length 0; repeated rows are packed
    as often as they occur; an empty table gives no rows; other columns than
    doc_id are ignored.

    Pieces are dealt into groups of about GROUP_PIECES by a hash, and every
    group is packed by itself, so no task sees more than its share.
    """
    largest = max(capacities)
    sized = docs.select("doc_id", F.coalesce(size, F.lit(0)).cast("int").alias("size"))
    last = F.greatest(F.ceil(F.col("size") / largest) - 1, F.lit(0)).cast("int")
    start = F.col("piece") * largest
    # Documents without an id are told apart by their place in the table.
    named = sized.withColumn("name", F.coalesce("doc_id", F.monotonically_increasing_id()))
    pieces = named.withColumn("piece", F.explode(F.sequence(F.lit(0), last))).select(
        "doc_id", start.alias("start"), F.least(F.lit(largest), F.col("size") - start).alias("n_words"),
        F.xxhash64("name", start).alias("deal"))
    pieces = stage(pieces, "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches).sort_by([("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets, sizes = best_fit(group["n_words"].to_numpy(), capacities)
        yield pa.RecordBatch.from_arrays([
            pa.array((int(group["group"][0].as_py()) << 32) + bins), pa.array(sizes[bins].astype(np.int32)),
            pa.array(offsets.astype(np.int32)), *[group[c].combine_chunks() for c in ("doc_id", "start", "n_words")]],
            ["sequence_id", "capacity", "position", "doc_id", "start", "n_words"])

    return pieces.withColumn("group", F.pmod("deal", F.lit(groups))).drop("deal").groupBy("group").applyInArrow(pack, PACKED)
