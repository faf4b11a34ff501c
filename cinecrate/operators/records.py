"""Operators over ragged JSON records.

Input frames carry a ``pos`` column (the record's place in the scrape) and a
``v`` VARIANT column holding the parsed object (null for records that are not
a JSON object). The operators only test keys and move values, so they know
nothing about films: key lists and rules come from the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecrate.functions import json_values as J


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is computed once per row, however many filters read it.

    The optimizer substitutes a projected expression into every filter that
    reads the column, so an expensive expression (a JSON parse) read by
    several predicates would run several times per row. Produced by a
    one-element generator, the value is a plain input column for everything
    above it. Rows are neither added nor dropped.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def parse_records(df: DataFrame, record_col: str = "record", into: str = "v") -> DataFrame:
    """Add the parsed object of each record as a VARIANT (null when not an object).

    The text is parsed exactly once per record; see ``with_column_once``.
    """
    wrapped = with_column_once(df, "_wrapped", F.expr(J.parse_wrapped(J.col(record_col))))
    parsed = with_column_once(wrapped, into, F.expr(J.object_of_wrapped("_wrapped")))
    return parsed.drop("_wrapped")


def split_parsed(df: DataFrame, v_col: str = "v") -> tuple[DataFrame, DataFrame]:
    """Split parsed records into (objects, quarantine of everything else)."""
    parsed = F.col(v_col).isNotNull()
    return df.filter(parsed), df.filter(~parsed).drop(v_col)


def key_filter(any_of: Sequence[str] = (), all_of: Sequence[str] = (),
               none_of: Sequence[str] = (), v_col: str = "v") -> Column:
    """A predicate on key presence (not value): one of, all of, and none of the keys."""
    v = J.col(v_col)
    parts = [f"{v} IS NOT NULL"]
    if any_of:
        parts.append("(" + " OR ".join(J.has_key(v, k) for k in any_of) + ")")
    parts += [J.has_key(v, k) for k in all_of]
    parts += [f"NOT {J.has_key(v, k)}" for k in none_of]
    return F.expr(" AND ".join(parts))


def filter_by_keys(df: DataFrame, any_of: Sequence[str] = (), all_of: Sequence[str] = (),
                   none_of: Sequence[str] = (), v_col: str = "v") -> DataFrame:
    """Keep records whose keys satisfy the presence test."""
    return df.filter(key_filter(any_of, all_of, none_of, v_col))


def to_key_map(df: DataFrame, v_col: str = "v", into: str = "m") -> DataFrame:
    """Add the object's top-level keys and values as MAP<STRING, VARIANT>."""
    return with_column_once(df, into, F.expr(J.as_map(J.col(v_col))))


def _key_array(keys: Sequence[str]) -> str:
    return "array(" + ", ".join(J.lit(k) for k in keys) + ")"


def nest_keys(df: DataFrame, keys: Sequence[str], into: str, map_col: str = "m") -> DataFrame:
    """Move the given keys into one nested map column; null when none is present."""
    m, wanted = J.col(map_col), _key_array(keys)
    nested = f"map_filter({m}, (k, v) -> array_contains({wanted}, k))"
    rest = f"map_filter({m}, (k, v) -> NOT array_contains({wanted}, k))"
    return df.withColumns({into: F.expr(f"CASE WHEN size({nested}) > 0 THEN {nested} END"),
                           map_col: F.expr(rest)})


def resolve_alias(m: str, names: Sequence[str]) -> tuple[str, str]:
    """(present, value) SQL of the first present key among names, in that order."""
    present = " OR ".join(f"map_contains_key({m}, {J.lit(n)})" for n in names)
    value = "CASE " + " ".join(f"WHEN map_contains_key({m}, {J.lit(n)}) THEN element_at({m}, {J.lit(n)})"
                               for n in names) + " END"
    return f"({present})", value


def merge_aliases(df: DataFrame, rules: Sequence[tuple[str, Sequence[str]]],
                  map_col: str = "m") -> DataFrame:
    """Merge aliased keys onto canonical names inside the key map.

    ``rules`` holds ``(target, aliases)`` with aliases in precedence order,
    highest first. The first alias present wins even if its value is JSON
    null; a value already under the target name loses to every alias. The
    aliases are removed from the map.
    """
    m = J.col(map_col)
    removed = sorted({name for target, aliases in rules for name in [target, *aliases]})
    kept = f"map_filter({m}, (k, v) -> NOT array_contains({_key_array(removed)}, k))"
    entries = []
    for target, aliases in rules:
        present, value = resolve_alias(m, [*aliases, target])
        entries.append(f"CASE WHEN {present} THEN named_struct('key', {J.lit(target)}, 'value', {value}) END")
    merged = "filter(array(" + ", ".join(entries) + "), e -> e IS NOT NULL)"
    return df.withColumn(map_col, F.expr(f"map_concat({kept}, map_from_entries({merged}))"))


def first_per_key(df: DataFrame, key: str, order_col: str = "pos") -> DataFrame:
    """Keep the row with the lowest ``order_col`` per key; null keys form one group.

    Runs as one aggregation with map-side partial results (a hash
    aggregation when only the key is kept, sort-based when other columns are
    carried), so a hot key, including the null group, is reduced to one row
    per task before the shuffle instead of being gathered into one task.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    if not others:
        return df.groupBy(key).agg(F.min(order_col).alias(order_col)).select(order_col, key)
    kept = (df.groupBy(key)
            .agg(F.min_by(F.struct(F.col(order_col), *[F.col(c) for c in others]),
                          F.col(order_col)).alias("_first")))
    return kept.select(F.col("_first." + order_col).alias(order_col), key,
                       *[F.col("_first." + c).alias(c) for c in others])


def key_profile(df: DataFrame, map_col: str = "m") -> DataFrame:
    """Per key: records holding it (``pages``) and those with a non-null value."""
    exploded = df.select(F.explode(F.col(map_col)).alias("key", "value"))
    return (exploded.groupBy("key")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.count_if(~F.is_variant_null("value")).alias("non_null")))


def value_type_profile(df: DataFrame, map_col: str = "m") -> DataFrame:
    """Per (key, JSON type): number of records holding that key with that type."""
    exploded = df.select(F.explode(F.col(map_col)).alias("key", "value"))
    return (exploded.select("key", F.expr(J.json_type("value")).alias("json_type"))
            .groupBy("key", "json_type").agg(F.count(F.lit(1)).alias("pages")))


def add_money(df: DataFrame, text_col: str, into: str, strip_citation_marks: bool = False) -> DataFrame:
    """Add dollars parsed from a free-text column; the matched amount is found once per row."""
    from cinecrate.functions import parsers as P
    text = P.collapse_ranges(J.col(text_col))
    if strip_citation_marks:
        text = P.strip_citations(text)
    staged = with_column_once(df, "_amount", F.expr(P.money_match(text)))
    return staged.withColumn(into, F.expr(P.money_value("_amount"))).drop("_amount")


def add_release_date(df: DataFrame, text_col: str, into: str) -> DataFrame:
    """Add a date parsed from a free-text column; the matched form is found once per row."""
    from cinecrate.functions import parsers as P
    staged = with_column_once(df, "_date_text", F.expr(P.date_match(J.col(text_col))))
    return staged.withColumn(into, F.expr(P.date_value("_date_text"))).drop("_date_text")


def add_minutes(df: DataFrame, text_col: str, into: str) -> DataFrame:
    """Add minutes parsed from a free-text running time."""
    from cinecrate.functions import parsers as P
    return df.withColumn(into, F.expr(P.parse_minutes(J.col(text_col))))
