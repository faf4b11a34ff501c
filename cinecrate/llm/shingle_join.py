"""Near-duplicate documents by an exact Jaccard join of their word shingles.

The join works on groups: documents with equally many shingles and an
identical prefix (the part of the ordered shingle set that two similar
documents must share something of) are collapsed into one group, groups that
share a prefix shingle become candidate pairs, and pairs are expanded to
their members and verified on whole sets.

Most prefix shingles occur in one group only, and most candidate pairs are
unlike each other. Both are sorted out on little data first, so that little
of the prefixes and of the whole sets has to be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinecrate.llm.components import components
from cinecrate.llm.text import mix, shingle_sets
from cinecrate.sources.sinks import stage

# How many of the most repeated shingles are known to every task (8 bytes each).
COMMON_SHINGLES = 1 << 18

# Text whose shingles are looked at together. The arrays made of it take up to ten times as much.
SLICE_BYTES = 6 << 20

# Most bits of the filters that pick documents and shingles, and the bits that each entry gets as far as these allow.
# More entries than bits only make a filter less selective.
FILTER_BITS, ENTRY_BITS = 1 << 27, 32

# Before a list is compared pair by pair, all of it meets this many of its members.
PIVOTS = 16

# Words of 64 bits that sketch a set: each shingle sets one bit.
SKETCH_WORDS = 8

PREFIXES = ("doc_id long, size int, set_a long, set_b long, prefix_id long, rare int, prefix array<long>, "
            "sketch array<long>, outline array<long>")


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that the arrays made from one stay small: SLICE_BYTES of text, or a single longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
        low = 0
        while low < len(batch):
            before = ends[low - 1] if low else 0
            high = max(int(np.searchsorted(ends, before + SLICE_BYTES, "right")), low + 1)
            yield batch.slice(low, high - low)
            low = high


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """The most repeated shingles of all texts, the rarest first; at most COMMON_SHINGLES.

    Shingles found in several texts of a slice are counted over all slices.
    They only order the shingles (rare ones first), so any choice gives the
    same duplicates; a good one keeps candidate lists short.
    """
    def repeated(batches):
        for batch in _batches(batches):
            sets = list(shingle_sets(batch.column(0), width))
            found, counts = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64),) * 2
            often = counts > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], ["shingle", "n"])

    counts = docs.select("text").mapInArrow(repeated, "shingle long, n long")
    top = (counts.groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).select("shingle").toArrow())
    return top.column(0).to_numpy().view(np.uint64)[::-1]


def folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch of the same set with fewer words; both numbers of words are SKETCH_WORDS times a power of two."""
    return np.bitwise_or.reduce(sketch.reshape(-1, words), axis=0)


def prefixes(docs: DataFrame, common: np.ndarray, width: int, percent: int) -> DataFrame:
    """Per document: its set's size and fingerprint, and its prefix.

    The prefix holds the first shingles in an order common to all documents:
    by hash, but the common ones last, by how common they are. ``rare`` is
    how many of it are not common. ``sketch`` has a bit for each shingle;
    sets with more shingles than it has bits also have an ``outline``, a
    sketch with at least as many bits as shingles.
    """
    order = np.argsort(common)
    known = docs.sparkSession.sparkContext.broadcast((common[order], order))

    def build(batches):
        common, ranks = known.value
        for batch in _batches(batches):
            sizes, prints, ids, rare, rows, sketches, outlines = [], [], [], [], [], [], []
            for found in shingle_sets(batch.column(1), width):
                n = len(found)
                sizes.append(n)
                keep = n - (percent * n + 99) // 100 + 1 if n else 0
                if len(common):
                    at = np.minimum(np.searchsorted(common, found), len(common) - 1)
                    frequent = common[at] == found
                    first = found[~frequent][:keep]
                    chosen = np.concatenate([first, found[frequent][np.argsort(ranks[at[frequent]])]])[:keep]
                else:
                    first = chosen = found[:keep]
                rare.append(len(first))
                spread = mix(found ^ np.uint64(0x5851F42D4C957F2D))
                bits = np.zeros(max(64 * SKETCH_WORDS, 1 << (n - 1).bit_length() if n else 0), bool)
                bits[spread % np.uint64(len(bits))] = True
                outline = np.packbits(bits).view(np.int64)
                sketches.append(folded(outline, SKETCH_WORDS))
                outlines.append(outline if len(outline) > SKETCH_WORDS else None)
                prints.append((found.sum(dtype=np.uint64), spread.sum(dtype=np.uint64)))
                ids.append(mix(np.sort(chosen) + np.uint64(1)).sum(dtype=np.uint64))
                rows.append(chosen.view(np.int64))
            marks = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.array(sizes, np.int32)), pa.array(marks[:, 0]), pa.array(marks[:, 1]),
                pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(np.array(rare, np.int32)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *rows]))),
                pa.array(sketches, pa.list_(pa.int64())), pa.array(outlines, pa.list_(pa.int64())),
            ], ["doc_id", "size", "set_a", "set_b", "prefix_id", "rare", "prefix", "sketch", "outline"])

    return docs.select("doc_id", "text").mapInArrow(build, PREFIXES)


def can_be_similar(a: str, b: str, percent: int) -> str:
    """Whether two documents whose first common shingle stands at these places can be similar enough.

    ``a`` and ``b`` name structs with a set's size and the shingle's place in
    its order: the sets can share no more than what follows in either.
    """
    return (f"{100 + percent} * least({a}.size - {a}.place, {b}.size - {b}.place) "
            f">= {percent} * ({a}.size + {b}.size)")


def sketches_allow(a: str, b: str, percent: int) -> str:
    """Whether two sets can be similar enough by their sketches.

    Every bit that only one sketch has stands for a shingle that the other
    set lacks, so this rules out no similar pair.
    """
    def shared(x, y):
        lacking = " + ".join(f"bit_count({x}.sketch[{i}] & ~{y}.sketch[{i}])" for i in range(SKETCH_WORDS))
        return f"{x}.at.size - ({lacking})"
    return f"{100 + percent} * least({shared(a, b)}, {shared(b, a)}) >= {percent} * ({a}.at.size + {b}.at.size)"


def filter_place(name: str) -> Column:
    """The bit that stands for an id in a filter."""
    return F.pmod(F.xxhash64(name), F.lit(FILTER_BITS)).cast("int")


def bit_filter(places: DataFrame, entries: int) -> np.ndarray:
    """Bits set at every ``place`` of the table, modulo their number, which suits the number of entries.

    The driver collects them, so a filter of few entries must be small.
    """
    size = min(FILTER_BITS, max(1 << 15, 1 << (ENTRY_BITS * entries).bit_length()))
    places = places.select(F.col("place").bitwiseAND(size - 1).alias("place"))
    parts = (places.groupBy(F.shiftright("place", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("place").bitwiseAND((1 << 15) - 1)).alias("bits")).toArrow())
    bits = np.zeros((size >> 15, 1 << 12), np.uint8)
    for part, packed in zip(parts.column(0).to_pylist(), parts.column(1).to_pylist()):
        bits[part] = np.frombuffer(packed, np.uint8)
    return bits.reshape(-1)


def is_set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the filter has these places."""
    places = places & (8 * len(bits) - 1)
    return (bits[places >> 3] >> (places & 7)) & 1 == 1


def shared_prefixes(table: DataFrame, groups: DataFrame) -> DataFrame:
    """The prefixes of the documents that name a group, without most shingles that no other group has.

    ``places`` tells where the shingles left stand in the whole prefix. The
    filters may let further documents and shingles pass, but lose none.
    """
    context = table.sparkSession.sparkContext
    naming = context.broadcast(bit_filter(groups.select(filter_place("group_id").alias("place")), groups.count()))
    placed = table.select("doc_id", "size", "rare", "prefix", filter_place("doc_id").alias("place"))

    def entries(batches):
        """The batches' documents that name a group, with their shingles, and each shingle's row and place in it."""
        for batch in batches:
            batch = batch.filter(pa.array(is_set(naming.value, batch.column("place").to_numpy())))
            lengths = batch.column("prefix").value_lengths().to_numpy()
            row = np.repeat(np.arange(len(batch)), lengths)
            places = np.arange(len(row)) - (np.cumsum(lengths) - lengths)[row]
            yield batch, batch.column("prefix").flatten().to_numpy(), row, places

    def rare_shingles(batches):
        for batch, shingles, row, places in entries(batches):
            rare = places < batch.column("rare").to_numpy()[row]
            yield pa.RecordBatch.from_arrays([pa.array(shingles[rare])], ["shingle"])

    # Dealt out first, as counting before the shuffle would hardly reduce shingles that mostly occur once.
    repeated = (placed.mapInArrow(rare_shingles, "shingle long")
                .repartition("shingle").groupBy("shingle").count().filter("count > 1"))
    repeated = stage(repeated.select(F.col("shingle").bitwiseAND(FILTER_BITS - 1).cast("int").alias("place")),
                     "shingle_places")
    known = context.broadcast(bit_filter(repeated, repeated.count()))

    def build(batches):
        for batch, shingles, row, places in entries(batches):
            keep = (places >= batch.column("rare").to_numpy()[row]) | is_set(known.value, shingles)
            ends = np.cumsum(np.bincount(row[keep], minlength=len(batch)))
            offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:3], pa.ListArray.from_arrays(offsets, pa.array(shingles[keep])),
                pa.ListArray.from_arrays(offsets, pa.array(places[keep].astype(np.int32))),
            ], ["doc_id", "size", "rare", "prefix", "places"])

    return placed.mapInArrow(build, "doc_id long, size int, rare int, prefix array<long>, places array<int>")


def outlines_allow(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes without those that cannot be similar enough by their outlines.

    As with sketches, a bit that only one set has stands for a shingle that
    the other lacks. Of two sets, the longer outline is folded to the shorter.
    """
    def check(batches):
        for batch in batches:
            keep = []
            for n, x, m, y in zip(*(batch.column(i) for i in range(2, 6))):
                n, m = n.as_py(), m.as_py()
                x, y = (sketch.values.to_numpy().view(np.uint64) for sketch in (x, y))
                words = min(len(x), len(y))
                x, y = folded(x, words), folded(y, words)
                shared = min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))
                keep.append((100 + percent) * shared >= percent * (n + m))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    outlines = members.select("class_id", "size", F.coalesce("outline", "sketch"))
    return (pairs.join(outlines.toDF("a", "size_a", "outline_a"), "a")
            .join(outlines.toDF("b", "size_b", "outline_b"), "b")
            .select("a", "b", "size_a", "outline_a", "size_b", "outline_b").mapInArrow(check, "a long, b long"))


def verified(pairs: DataFrame, members: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Of the pairs (a, b) of classes, those whose whole shingle sets are similar enough."""
    pairs = stage(outlines_allow(pairs, members, percent).distinct(), "shingle_candidates")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    bits = docs.sparkSession.sparkContext.broadcast(
        bit_filter(ids.select(filter_place("id").alias("place")), 2 * pairs.count()))

    def build(batches):
        for batch in batches:
            wanted = is_set(bits.value, batch.column(2).to_numpy())
            for piece in _batches([batch.select([0, 1]).filter(pa.array(wanted))]):
                packed = [s.tobytes() for s in shingle_sets(piece.column(1), width)]
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(packed, pa.binary())], ["id", "packed"])

    def check(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                if len(a) > len(b):
                    a, b = b, a
                both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    sets = stage(docs.select("doc_id", "text", filter_place("doc_id").alias("place"))
                 .mapInArrow(build, "id long, packed binary").dropDuplicates(["id"]), "shingle_sets")
    bits.destroy()
    return stage(pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
                 .select("a", "b", "set_a", "set_b").mapInArrow(check, "a long, b long"), "shingle_links")


def open_lists(entries: DataFrame, found: DataFrame) -> DataFrame:
    """The entries with their present components, of those lists whose members are not all connected."""
    labelled = entries.join(found.withColumnRenamed("node", "class_id"), "class_id", "left") \
        .withColumn("component", F.coalesce("component", "class_id"))
    apart = labelled.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .filter("low < high").select("shingle")
    return stage(labelled.join(apart, "shingle", "left_semi"), "shingle_open")


def pivot_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """The members of each open list with PIVOTS members of it, drawn by hash."""
    drawn = [F.min(F.struct(F.xxhash64("class_id", F.lit(k)), "class_id", "component", "at", "sketch"))
             for k in range(PIVOTS)]
    pivots = entries.groupBy("shingle").agg(F.array(*drawn).alias("drawn")).select("shingle", F.explode("drawn").alias("r"))
    return entries.alias("l").join(pivots, "shingle").filter("l.component <> r.component").filter(
        can_be_similar("l.at", "r.at", percent)).filter(sketches_allow("l", "r", percent))


def all_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Every pair that is still apart in a list. Two groups with the same previous shingle have met in its list."""
    return entries.alias("l").join(entries.alias("r"), F.expr(
        "l.shingle = r.shingle AND l.component < r.component AND coalesce(l.previous <> r.previous, true) AND "
        + can_be_similar("l.at", "r.at", percent) + " AND " + sketches_allow("l", "r", percent)))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by similar shingle sets: (doc_id, n_shingles, component_id).

    ``docs`` needs the columns doc_id and text. Two
    documents link when 100 * |intersection| >= percent * |union| of their
    sets of distinct ``width``-word shingles. component_id is the smallest
    doc_id reachable by links. Null and empty texts have 0 shingles and link
    with nothing; repeated rows are returned alike; an empty table gives no
    rows; further columns are ignored.

    No link is lost: list heads are compared first, then a few members drawn
    from each list, and what they leave unconnected is compared pair by pair.
    Pairs already connected through others need no check, so a large group of
    near copies costs a number of comparisons in proportion to its size
    rather than to its square.
    """
    docs = docs.select("doc_id", "text")
    common = common_shingles(docs, width)
    table = stage(prefixes(docs, common, width, percent), "shingle_prefixes")

    # Equal sets become one class, named by its smallest document; classes of one size and prefix become one group.
    same_set, same_prefix = ["size", "set_a", "set_b"], ["size", "prefix_id"]
    copies = table.filter("size > 0").groupBy(*same_set, "prefix_id").agg(
        F.min("doc_id").alias("class_id"), F.any_value("sketch").alias("sketch"),
        F.any_value("outline").alias("outline"))
    groups = copies.groupBy(*same_prefix).agg(F.min("class_id").alias("group_id"))
    members = stage(copies.join(groups, same_prefix).select(
        "class_id", "group_id", "sketch", "outline", *same_set), "shingle_groups")
    in_class = table.filter("size > 0").select("doc_id", *same_set).join(
        members.select("class_id", *same_set), same_set).select("doc_id", "class_id").distinct()

    # Only shingles of several groups matter. The common ones are reduced to their first group before the
    # shuffle, and are at most COMMON_SHINGLES, so those may be broadcast.
    group_ids = members.select("group_id").distinct()
    lists = (shared_prefixes(table, group_ids).join(group_ids.toDF("doc_id"), "doc_id", "left_semi")
             .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("group_id"), "size", "rare", F.inline(F.arrays_zip("prefix", "places")))
             .select("group_id", F.col("prefix").alias("shingle"), (F.col("places") >= F.col("rare")).alias("common"),
                     F.struct("size", F.col("places").alias("place")).alias("at")))
    head, n = F.min(F.struct("group_id", "at")), F.count(F.lit(1))
    common_lists = lists.filter("common").drop("common")
    heads = common_lists.groupBy("shingle").agg(head.alias("head"), n.alias("n"))
    by_shingle = Window.partitionBy("shingle")
    shared = stage(
        common_lists.join(F.broadcast(heads), "shingle").select("shingle", "group_id", "at", "head", "n")
        .union(lists.filter("NOT common").select("shingle", "group_id", "at", head.over(by_shingle).alias("head"),
                                                 n.over(by_shingle).alias("n")))
        .filter("n > 1"), "shingle_lists")

    # First comparisons: each list's head with its other groups, and each group's first class with the rest.
    with_head = (shared.filter("group_id <> head.group_id").filter(can_be_similar("at", "head.at", percent))
                 .select("group_id", F.col("head.group_id").alias("a")).distinct()
                 .join(members, "group_id").select("a", F.col("class_id").alias("b")))
    within = members.filter("class_id <> group_id").select(F.col("group_id").alias("a"), F.col("class_id").alias("b"))
    first = stage(with_head.union(within).distinct(), "shingle_pairs")
    found = components(verified(first, members, docs, width, percent), "a", "b")

    # Then the lists that are still apart: against drawn members first, which connect large groups, and at last in full.
    whole_groups = members.filter("class_id <> group_id").select(
        F.xxhash64("group_id").alias("shingle"), "group_id", F.struct("size", F.lit(0).alias("place")).alias("at"),
        F.lit(None).cast("long").alias("previous")).distinct()
    # In a list of two groups, the head's first class has met the whole other group; only its further classes have not.
    several = whole_groups.select(F.col("group_id").alias("several"))
    unmet = shared.filter("n > 2").union(
        shared.filter("n = 2").join(several, F.col("head.group_id") == F.col("several"), "left_semi"))
    previous = F.lag("shingle").over(Window.partitionBy("group_id").orderBy("at.place"))
    entries = (unmet.select("shingle", "group_id", "at", previous.alias("previous"))
               .union(whole_groups).join(members.select("group_id", "class_id", "sketch"), "group_id"))
    compared = first
    for candidates in (pivot_pairs, all_pairs):
        entries = open_lists(entries.drop("component"), found)
        pairs = stage(candidates(entries, percent).select(F.least("l.class_id", "r.class_id").alias("a"),
                                   F.greatest("l.class_id", "r.class_id").alias("b"))
                      .distinct().join(compared, ["a", "b"], "left_anti"), "shingle_pairs")
        if pairs.isEmpty():
            continue
        compared = compared.union(pairs)
        # The components so far stand for the links that made them.
        found = components(found.union(verified(pairs, members, docs, width, percent)), "node", "component")

    named = in_class.join(found, F.col("class_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "class_id").alias("component_id"))
    return table.select("doc_id", F.col("size").cast("long").alias("n_shingles")).join(named, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
