"""Relational operators: projections, joins, reconciliation and null pruning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Rows per task of a table that is dealt out before its groups are formed.
TASK_ROWS = 1_000_000


def dealt_by(df: DataFrame, *keys: str | Column, rows: int | None = None) -> DataFrame:
    """The same rows, dealt by their keys over as many tasks as hold about TASK_ROWS rows each.

    For grouping large tables by keys that hardly repeat, such as a user and a
    film. Reducing these before the shuffle saves nothing, but holds every
    group of a file split in memory. Rows dealt out this way are grouped by
    these or further keys without another shuffle. A table for one task
    stays as it is. ``rows`` is the number of rows where it is known already;
    otherwise they are counted.
    """
    tasks = -(-(df.count() if rows is None else rows) // TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > 1 else df


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns, failing on a name that does not exist (Spark would ignore it)."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns: {missing}")
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names absent from the frame are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def prefix_columns(df: DataFrame, prefix: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Prefix every column name except the excluded ones."""
    return df.toDF(*[c if c in exclude else prefix + c for c in df.columns])


def join_sources(left: DataFrame, right: DataFrame, on: str,
                 suffixes: tuple[str, str] = ("_wiki", "_kaggle"), how: str = "inner") -> DataFrame:
    """Equi-join two sources; only clashing column names get the suffixes.

    Null keys never match. Repeated keys on either side multiply rows.
    """
    clash = (set(left.columns) & set(right.columns)) - {on}
    left = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    right = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    return left.join(right, on=on, how=how)


def fallback_value(primary: Column, fallback: Column, sentinel=0) -> Column:
    """The primary value, or the fallback where the primary equals the sentinel.

    A null primary stays null; a sentinel with a null fallback becomes null.
    """
    return F.when(primary == sentinel, fallback).otherwise(primary)


def fill_from_fallback(df: DataFrame, pairs: Sequence[tuple[str, str]], sentinel=0) -> DataFrame:
    """Fill each primary column from its fallback where it holds the sentinel, then drop the fallback."""
    filled = df.withColumns({primary: fallback_value(F.col(primary), F.col(fallback), sentinel)
                             for primary, fallback in pairs})
    return filled.drop(*[fallback for _, fallback in pairs])


def drop_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where the condition is true; rows where it is null stay."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def fill_nulls(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    """Replace nulls in the chosen columns only."""
    return df.withColumns({c: F.coalesce(F.col(f"`{c}`"), F.lit(value)) for c in cols})


def drop_sparse_columns(df: DataFrame, threshold: float = 0.9,
                        protect: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Keep columns whose null count is below ``rows * threshold``.

    One aggregate computes every column's non-null count; only those counts
    (one number per column) reach the driver. Protected columns always stay.
    Returns the pruned frame and the list of kept columns.
    """
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    rows = counts["__rows"]
    kept = [c for i, c in enumerate(df.columns)
            if c in protect or (rows - counts[f"c{i}"]) < rows * threshold]
    return df.select(*[F.col(f"`{c}`") for c in kept]), kept
