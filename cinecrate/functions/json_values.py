"""Expressions over scraped JSON records held as VARIANT.

A record is parsed once into a VARIANT. Key presence, JSON null and the
string-or-list shape of a value all survive, and every later lookup is a
binary access inside the JSON-native value rather than another text parse.

The helpers compose Spark SQL expression text (inputs are SQL expressions,
usually column names from ``col``); a finished expression becomes a Column
with one ``F.expr`` call, which keeps building large expression trees cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit(text: str) -> str:
    """A SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def col(name: str) -> str:
    """A column reference by exact name."""
    return "`" + name.replace("`", "``") + "`"


def expr(sql: str) -> Column:
    return F.expr(sql)


def key_path(key: str) -> str:
    """A VARIANT path literal that addresses one top-level key by its exact text."""
    escaped = key.replace("\\", "\\\\").replace('"', '\\"')
    return lit(f'$["{escaped}"]')


# Ends the array that a record is parsed in. Malformed text can close that array itself, but not after this number.
SENTINEL = 7_264_919_035_482


def parse_wrapped(record: str) -> str:
    """The record parsed inside a two-element array whose second element is a sentinel.

    A bare parse stops after the first complete value and ignores trailing
    text; inside the array, trailing text makes the array longer or invalid,
    or ends it before the sentinel.
    """
    return f"try_parse_json(concat('[', {record}, '\\n,{SENTINEL}]'))"


def object_of_wrapped(wrapped: str, kind: str = "OBJECT") -> str:
    """The object from ``parse_wrapped`` when the record was exactly one JSON object (or ARRAY), else null."""
    first = f"try_variant_get({wrapped}, '$[0]', 'variant')"
    return (f"CASE WHEN try_variant_get({wrapped}, '$[1]', 'bigint') = {SENTINEL} "
            f"AND try_variant_get({wrapped}, '$[2]', 'variant') IS NULL "
            f"AND startswith(schema_of_variant({first}), '{kind}') THEN {first} END")


def parse_object(record: str) -> str:
    """The record as a VARIANT when it is one complete JSON object, else null.

    Truncated text, trailing text, arrays, strings, numbers and JSON null
    give null.
    """
    return object_of_wrapped(parse_wrapped(record))


def get_value(v: str, key: str) -> str:
    """The VARIANT value of a key; SQL null when the key is absent."""
    return f"variant_get({v}, {key_path(key)}, 'variant')"


def has_key(v: str, key: str) -> str:
    """True when the key is present, even if its value is JSON null."""
    return f"coalesce({get_value(v, key)} IS NOT NULL, false)"


def present_value(value: str) -> str:
    """The value when present and not JSON null, else SQL null."""
    return f"CASE WHEN NOT is_variant_null({value}) THEN {value} END"


def value_as_text(value: str) -> str:
    """A JSON value as text: a string as it is, anything else as compact JSON.

    JSON null and an absent key give SQL null.
    """
    return (f"CASE WHEN is_variant_null({value}) THEN NULL "
            f"WHEN schema_of_variant({value}) = 'STRING' THEN variant_get({value}, '$', 'string') "
            f"ELSE to_json({value}) END")


def string_value(value: str) -> str:
    """The value's text only when it is a JSON string, else null."""
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN variant_get({value}, '$', 'string') END"


def flatten_text(value: str, sep: str = " ") -> str:
    """Free text from a string or a list of strings.

    A list becomes its elements' text joined by ``sep``; a string passes as it
    is; other JSON values become their compact JSON text; JSON null is null.
    """
    return (f"coalesce(array_join(try_variant_get({value}, '$', 'array<string>'), {lit(sep)}), "
            f"{value_as_text(value)})")


def text_list(value: str) -> str:
    """A string or list value as ARRAY<STRING>; a string gives one element; JSON null is null."""
    return (f"CASE WHEN {value} IS NULL OR is_variant_null({value}) THEN CAST(NULL AS ARRAY<STRING>) "
            f"ELSE coalesce(try_variant_get({value}, '$', 'array<string>'), array({value_as_text(value)})) END")


def string_list(value: str) -> str:
    """The strings a value holds as ARRAY<STRING>: itself, or those in its list; anything else gives none."""
    items = f"filter(try_variant_get({value}, '$', 'array<variant>'), x -> schema_of_variant(x) = 'STRING')"
    return (f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN array(variant_get({value}, '$', 'string')) "
            f"ELSE transform({items}, x -> variant_get(x, '$', 'string')) END")


def json_type(value: str) -> str:
    """The JSON type name of a VARIANT value: string, number, boolean, array, object or null."""
    schema = f"schema_of_variant({value})"
    return (f"CASE WHEN {schema} = 'STRING' THEN 'string' WHEN {schema} = 'VOID' THEN 'null' "
            f"WHEN {schema} = 'BOOLEAN' THEN 'boolean' WHEN startswith({schema}, 'ARRAY') THEN 'array' "
            f"WHEN startswith({schema}, 'OBJECT') THEN 'object' ELSE 'number' END")


def as_map(v: str) -> str:
    """A parsed object as MAP<STRING, VARIANT>, keeping every top-level key."""
    return f"try_variant_get({v}, '$', 'map<string,variant>')"
