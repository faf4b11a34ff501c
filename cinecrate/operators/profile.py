"""Data-quality profiles: nulls, constants, frequencies, summaries, histograms.

Every profile is one or two aggregations with map-side partial results; no
profile pulls rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column_name, nulls, non_null) for every column, from one aggregate."""
    cols = list(cols or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(_q(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    stacked = agg.select(F.col("__rows"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("non_null"))
        for i, c in enumerate(cols)])).alias("s"))
    return stacked.select(F.col("s.column_name").alias("column_name"),
                          (F.col("__rows") - F.col("s.non_null")).alias("nulls"),
                          F.col("s.non_null").alias("non_null"))


def constant_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value) for columns holding one value in every row, null counting as a value."""
    cols = list(cols or df.columns)
    parts = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        parts += [F.count(_q(c)).alias(f"n{i}"), F.min(_q(c)).alias(f"lo{i}"), F.max(_q(c)).alias(f"hi{i}")]
    agg = df.agg(*parts)
    entries = []
    for i, c in enumerate(cols):
        rows, nn, lo, hi = F.col("__rows"), F.col(f"n{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")
        constant = (rows > 0) & ((nn == 0) | ((nn == rows) & (lo == hi)))
        entries.append(F.when(constant, F.struct(F.lit(c).alias("column_name"),
                                                 lo.cast("string").alias("value"))))
    return agg.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("s")) \
        .select("s.column_name", "s.value")


def value_counts(df: DataFrame, col: str, count_name: str = "rows",
                 rank_name: str | None = None, dropna: bool = True) -> DataFrame:
    """Frequency table of a column, most frequent first (ties by value ascending).

    The ranking window runs over the distinct values only, after the
    aggregation has reduced the data.
    """
    src = df.filter(_q(col).isNotNull()) if dropna else df
    counts = src.groupBy(_q(col).alias(col)).agg(F.count(F.lit(1)).alias(count_name))
    if rank_name:
        w = Window.orderBy(F.desc(count_name), F.asc_nulls_first(col))
        counts = counts.withColumn(rank_name, F.row_number().over(w))
    return counts


# Distinct values of a bracket small enough to resolve on the driver.
BRACKET_LIMIT = 100_000
SKETCH_ACCURACY = 10_000


def _value_at_ranks(values: DataFrame, ranks: list[int], n: int, offset: int = 0) -> dict:
    """Exact values at 0-based ranks of column ``x``; ``values`` holds ranks offset .. offset+n-1.

    Each rank is bracketed by a quantile sketch whose rank error is at most
    1/SKETCH_ACCURACY of the rows. One aggregate counts the rows below every
    bracket, and one aggregate lists the distinct values inside the brackets
    with their counts; when that list has at most BRACKET_LIMIT entries the
    ranks are resolved from it, otherwise each bracket is narrowed again the
    same way. Memory on the driver and in every task stays bounded however
    many rows or distinct values there are; all work is three jobs a level.
    """
    eps = 1.0 / SKETCH_ACCURACY
    probes = []
    for r in ranks:
        p = (r - offset) / max(n - 1, 1)
        probes += [max(0.0, p - 3 * eps), min(1.0, p + 3 * eps)]
    bounds = values.agg(F.percentile_approx("x", probes, SKETCH_ACCURACY)).first()[0]
    brackets = [(bounds[2 * i], bounds[2 * i + 1]) for i in range(len(ranks))]
    x = F.col("x")
    below = values.agg(*[F.count_if(x < lo) for lo, _ in brackets]).first()
    inside = F.lit(False)
    for lo, hi in brackets:
        inside = inside | ((x >= lo) & (x <= hi))
    freq = values.filter(inside).groupBy("x").agg(F.count(F.lit(1)).alias("n"))
    listed = freq.limit(BRACKET_LIMIT + 1).collect()
    out = {}
    if len(listed) <= BRACKET_LIMIT:
        listed.sort(key=lambda row: row["x"])
        for i, (r, (lo, hi)) in enumerate(zip(ranks, brackets)):
            seen = offset + below[i]
            for row in listed:
                if lo <= row["x"] <= hi:
                    seen += row["n"]
                    if seen > r:
                        out[r] = row["x"]
                        break
        return out
    for i, (r, (lo, hi)) in enumerate(zip(ranks, brackets)):
        band = values.filter((x >= lo) & (x <= hi))
        out[r] = _value_at_ranks(band, [r], band.count(), offset + below[i])[r]
    return out


def exact_quantiles(values: DataFrame, qs: list[float], n: int) -> list:
    """Quantiles of column ``x`` by linear interpolation at q * (n - 1), exactly."""
    if n == 0:
        return [None] * len(qs)
    ranks = sorted({int(q * (n - 1)) for q in qs} | {min(int(q * (n - 1)) + 1, n - 1) for q in qs})
    # Few distinct values (ratings have about ten): resolve from their counts.
    listed = values.groupBy("x").agg(F.count(F.lit(1)).alias("n")).limit(BRACKET_LIMIT + 1).collect()
    if len(listed) <= BRACKET_LIMIT:
        at, seen, pending = {}, 0, list(ranks)
        for row in sorted(listed, key=lambda row: row["x"]):
            seen += row["n"]
            while pending and seen > pending[0]:
                at[pending.pop(0)] = row["x"]
    else:
        at = _value_at_ranks(values, ranks, n)
    out = []
    for q in qs:
        pos = q * (n - 1)
        k = int(pos)
        frac = pos - k
        v = at[k] if frac == 0 else at[k] + (at[min(k + 1, n - 1)] - at[k]) * frac
        out.append(float(v))
    return out


def describe_numeric(df: DataFrame, col: str) -> DataFrame:
    """count, mean, sample stddev, min, interpolated quartiles and max of a column.

    Quartiles are exact (linear interpolation at q * (count - 1)), found by
    bracketed selection (``exact_quantiles``) rather than by holding every
    value in one aggregation buffer.
    """
    values = df.select(_q(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    moments = values.agg(F.count(F.lit(1)).alias("count"), F.avg("x").alias("mean"),
                         F.stddev_samp("x").alias("stddev"), F.min("x").alias("min"),
                         F.max("x").alias("max"))
    first = moments.first()
    q = exact_quantiles(values, [0.25, 0.5, 0.75], first["count"])
    return moments.select(
        "count", "mean",
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        *[F.lit(v).cast("double").alias(name) for v, name in zip(q, ("p25", "p50", "p75"))],
        "max")


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins between min and max, the last bin closed; empty bins kept.

    min and max come from one scalar subquery, evaluated once and attached
    to each value as a plain column; each value then gets its bin from
    arithmetic, corrected so it agrees with the reported bounds.
    """
    from cinecrate.operators.records import with_column_once
    values = df.select(_q(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    stats = values.select(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()

    def bounds(frame):
        frame = with_column_once(frame, "_s", stats)
        return frame, F.col("_s.lo"), (F.col("_s.hi") - F.col("_s.lo")) / F.lit(float(bins))

    tagged, lo, width = bounds(values)
    raw = F.floor((F.col("x") - lo) / width).cast("int") + 1
    k = F.when(width == 0, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
    k = F.when((width > 0) & (k > 1) & (F.col("x") < lo + (k - 1) * width), k - 1).otherwise(k)
    k = F.when((width > 0) & (k < bins) & (F.col("x") >= lo + k * width), k + 1).otherwise(k)
    counts = tagged.select(k.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    grid, glo, gwidth = bounds(df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")))
    # No bins at all when there are no values.
    grid = grid.filter(glo.isNotNull()).select(
        "bin", (glo + (F.col("bin") - 1) * gwidth).alias("lower"), (glo + F.col("bin") * gwidth).alias("upper"))
    return (grid.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def compare_columns(df: DataFrame, x: str, y: str, fill=None) -> DataFrame:
    """Table of (x, y) value pairs with counts, optionally zero-filling nulls."""
    pairs = df.select(_q(x).alias(x), _q(y).alias(y))
    if fill is not None:
        pairs = pairs.fillna(fill, subset=[x, y])
    return pairs.groupBy(x, y).agg(F.count(F.lit(1)).alias("rows"))


def pattern_coverage(df: DataFrame, col: str, patterns: Sequence[tuple[str, Column]]) -> DataFrame:
    """Count non-null values matching each named predicate, plus totals."""
    c = _q(col)
    return df.filter(c.isNotNull()).agg(
        F.count(F.lit(1)).alias("values"),
        *[F.count_if(pred).alias(name) for name, pred in patterns])


def sample_rows(df: DataFrame, n: int, seed: int, identity: Column) -> DataFrame:
    """Exactly n rows (all if fewer), drawn without replacement, reproducible by seed.

    Each row occurrence is ranked by a seeded hash of its identity, so every
    occurrence has the same chance; the top-n selection keeps only n rows per
    partition before merging.
    """
    keyed = df.withColumn("__draw", F.xxhash64(F.lit(seed), identity))
    return keyed.orderBy("__draw").limit(n).drop("__draw")


def head_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first n rows by an ordering column."""
    return df.orderBy(_q(order_by)).limit(n)
