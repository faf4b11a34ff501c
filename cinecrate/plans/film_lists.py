"""Film facts that the metadata export keeps as lists of dicts in Python notation."""

from __future__ import annotations

import ast
import warnings

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecrate.plans import metadata as M

LIST_FIELDS = ("genres", "production_companies", "production_countries", "spoken_languages")
DICT_FIELD = "belongs_to_collection"
# An entry's code stands under one of these keys.
CODE_KEYS = ("id", "iso_3166_1", "iso_639_1")


def _text(value) -> str | None:
    """A value as text; halves of a surrogate pair that were escaped one by one are put together."""
    return None if value is None else str(value).encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def entries(text: str, single: bool) -> list[tuple[str | None, str | None]]:
    """(code, name) of each dict in a list, or of a ``single`` dict; none if the text is anything else."""
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return []
    found = [value] if single else value
    if not isinstance(found, list) or not all(isinstance(entry, dict) for entry in found):
        return []
    return [(_text(next((entry[k] for k in CODE_KEYS if entry.get(k) is not None), None)), _text(entry.get("name")))
            for entry in found]


def _read_entries(batches):
    for batch in batches:
        rows = []
        with warnings.catch_warnings(action="ignore"):  # unknown escapes such as \d are kept as they are
            for film, field, text in zip(*(column.to_pylist() for column in batch.columns)):
                rows += [(film, field, *entry) for entry in entries(text, field == DICT_FIELD)]
        columns = zip(*rows) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), *[pa.string()] * 3))],
            ["id", "field", "code", "name"])


def film_entries(metadata: DataFrame) -> DataFrame:
    """Every genre, company, country, language and collection of the kept films: (id, field, code, name).

    Equal entries of a film count once. Null, empty and malformed texts give
    no rows. Python reads its own notation here, as quotes, escapes and None
    have no counterpart among the JSON functions.
    """
    texts = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text"))
                                for c in (*LIST_FIELDS, DICT_FIELD)])).alias("t")
    films = metadata.filter(M.is_kept(F.col("adult")) & F.regexp_like("id", F.lit(M.WHOLE_NUMBER)))
    return (films.select(F.col("id").try_cast("bigint").alias("id"), texts).select("id", "t.field", "t.text")
            .filter("id IS NOT NULL AND text IS NOT NULL AND text <> '[]'")
            .mapInArrow(_read_entries, "id bigint, field string, code string, name string").distinct())


def film_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One table of films and their genres, companies, countries, languages and collections, ready to join."""
    return film_entries(M.load_metadata(spark, sf_dir))
