"""Row filters and small column casts used by the cleaning and checking jobs.

Each is a plain DataFrame-to-DataFrame function (or a Column expression), so
it composes with ``DataFrame.transform`` and its predicate reaches the scan
when the input is a file source.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows that have a value in ``col``."""
    return df.filter(_c(col).isNotNull())


def filter_missing(df: DataFrame, col: str, blank: bool = False) -> DataFrame:
    """Rows whose ``col`` is null, or (with ``blank``) null or the empty string."""
    cond = _c(col).isNull()
    if blank:
        cond = cond | (_c(col) == "")
    return df.filter(cond)


def filter_equals(df: DataFrame, col: str, value, drop: bool = True) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (null never does); optionally drop the column."""
    kept = df.filter(F.coalesce(_c(col) == F.lit(value), F.lit(False)))
    return kept.drop(col) if drop else kept


def outside_domain(col: str, allowed: Iterable) -> Column:
    """True when the value is not one of ``allowed``; null counts as outside."""
    return ~F.coalesce(_c(col).isin(list(allowed)), F.lit(False))


def filter_outside_domain(df: DataFrame, col: str, allowed: Iterable) -> DataFrame:
    """Rows whose value lies outside a set of allowed values, nulls included."""
    return df.filter(outside_domain(col, allowed))


def filter_non_string(df: DataFrame, variant_col: str) -> DataFrame:
    """Rows whose VARIANT value is present and not a JSON string."""
    schema = F.schema_of_variant(_c(variant_col))
    return df.filter(_c(variant_col).isNotNull() & ~schema.isin("STRING", "VOID"))


def filter_unmatched(df: DataFrame, col: str, patterns: Iterable[str], ignore_case: bool = True) -> DataFrame:
    """Non-null text that none of the regular expressions matches anywhere."""
    flags = "(?Uid)" if ignore_case else "(?Ud)"
    cond = _c(col).isNotNull()
    for p in patterns:
        cond = cond & ~F.regexp_like(_c(col), F.lit(flags + p))
    return df.filter(cond)


def mismatch(a: str, b: str) -> Column:
    """True when two columns differ; a null on either side counts as a difference."""
    return ~_c(a).eqNullSafe(_c(b)) | _c(a).isNull() | _c(b).isNull()


def filter_mismatch(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where two sources disagree (null on either side included)."""
    return df.filter(mismatch(a, b))


def filter_range(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Rows strictly inside every (low, high) bound; None leaves a side open; null fails."""
    cond = F.lit(True)
    for col, (lo, hi) in bounds.items():
        if lo is not None:
            cond = cond & (_c(col) > F.lit(lo))
        if hi is not None:
            cond = cond & (_c(col) < F.lit(hi))
    return df.filter(F.coalesce(cond, F.lit(False)))


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows (a lazy frame, not a driver-side count)."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def type_profile(df: DataFrame) -> DataFrame:
    """(column_name, data_type) for every column, from the schema alone."""
    rows = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string")


def flag_to_boolean(col: str, true_text: str = "True") -> Column:
    """True only for the exact text; anything else, null included, is false."""
    return _c(col).eqNullSafe(true_text)


def cast_dates(col: str, fmt: str = "yyyy-MM-dd") -> Column:
    """Strict text-to-date: a non-null value that is not a real date fails the job."""
    parsed = F.try_to_date(_c(col), fmt)
    return F.when(_c(col).isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"not a date in {col}: "), _c(col)))).otherwise(parsed)
