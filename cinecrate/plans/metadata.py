"""Jobs over the film metadata export (every column read as text).

The export is checked, profiled and then typed strictly: a row whose
``adult`` flag is not exactly 'False' (adult films and rows shifted by a
broken export) is removed before any column is cast, and a kept value that
does not cast fails the job instead of silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecrate.functions.json_values import lit
from cinecrate.operators import filters, profile
from cinecrate.operators.types import infer_types
from cinecrate.session import new_run_dir
from cinecrate.sources.readers import read_table

METADATA_COLUMNS = (
    "id", "imdb_id", "adult", "belongs_to_collection", "budget", "genres", "homepage",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
)

# Text forms accepted for typed columns (ASCII digits, no surrounding spaces).
WHOLE_NUMBER = r"^[0-9]+\z"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
COUNT_NUMBER = r"^[0-9]+(\.0)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_COLUMNS = ("revenue", "runtime", "popularity", "vote_average")


def load_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "movies_metadata")


def is_kept(adult: Column) -> Column:
    """True only for the exact text 'False'; null and any other text are removed."""
    return F.coalesce(adult == "False", F.lit(False))


def _matches(c: str, pattern: str) -> str:
    """SQL: the text matches the pattern (null never does)."""
    return f"coalesce(regexp_like({c}, {lit(pattern)}), false)"


def valid_date(c: str) -> str:
    """SQL: a real calendar date written yyyy-MM-dd."""
    return f"({_matches(c, ISO_DATE)} AND try_to_date({c}, 'yyyy-MM-dd') IS NOT NULL)"


def failure_reason() -> Column:
    """The first column whose text would not type, in check order; null if none."""
    checks = [
        ("adult", "adult IS NULL OR adult NOT IN ('True', 'False')"),
        ("id", f"NOT coalesce({_whole('id')}, false)"),
        ("budget", f"NOT coalesce({_whole('budget')}, false)"),
        *[(name, f"{name} IS NOT NULL AND NOT {_matches(name, PLAIN_DECIMAL)}") for name in DECIMAL_COLUMNS],
        ("vote_count", f"vote_count IS NOT NULL AND NOT coalesce({_whole('vote_count', COUNT_NUMBER)}, false)"),
        ("release_date", f"release_date IS NOT NULL AND NOT {valid_date('release_date')}"),
    ]
    return F.expr("CASE " + " ".join(f"WHEN {cond} THEN {lit(name)}" for name, cond in checks) + " END")


def _whole(c: str, pattern: str = WHOLE_NUMBER) -> str:
    """SQL: the text is a whole number that 64 bits can hold."""
    return f"({_matches(c, pattern)} AND try_cast({c} AS DECIMAL(38, 1)) <= {2 ** 63 - 1})"


def _strict(name: str, valid: str, value: str, required: bool = False) -> str:
    """SQL: the typed value, raising an error for a kept value that does not type."""
    bad = f"({name} IS NOT NULL AND NOT coalesce({valid}, false))"
    if required:
        bad = f"({name} IS NULL OR {bad})"
    message = f"concat({lit(f'metadata column {name} does not type: ')}, coalesce({name}, 'null'))"
    return f"CASE WHEN {bad} THEN raise_error({message}) ELSE {value} END"


def type_metadata(df: DataFrame) -> DataFrame:
    """Keep rows whose adult flag is exactly 'False', drop the flag, type the columns strictly.

    The filter runs before the typing projection, and every cast is also
    guarded by the flag, so a corrupt row can never reach a cast.
    """
    kept = df.filter(is_kept(F.col("adult")))
    typed = {
        "id": _strict("id", _whole("id"), "CAST(id AS BIGINT)"),
        "budget": _strict("budget", _whole("budget"), "CAST(budget AS BIGINT)", required=True),
        **{name: _strict(name, _matches(name, PLAIN_DECIMAL), f"CAST({name} AS DOUBLE)")
           for name in DECIMAL_COLUMNS},
        "vote_count": _strict("vote_count", _whole("vote_count", COUNT_NUMBER),
                              "CAST(regexp_replace(vote_count, '\\\\.0$', '') AS BIGINT)"),
        "release_date": _strict("release_date", valid_date("release_date"),
                                "try_to_date(release_date, 'yyyy-MM-dd')"),
        "video": "video <=> 'True'",
    }
    out = [F.expr(f"CASE WHEN adult = 'False' THEN {typed[name]} END").alias(name) if name in typed
           else F.col(name) for name in METADATA_COLUMNS if name != "adult"]
    return kept.select(*out)


def require_typed(df: DataFrame) -> DataFrame:
    """Type the metadata, failing now if any kept row does not type, whether or not a later join reads that row."""
    typed = type_metadata(df)
    typed.agg(F.max(F.hash("id", "budget", *DECIMAL_COLUMNS, "vote_count", "release_date"))).collect()
    return typed


def clean_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The metadata export without adult or corrupt rows, strictly typed."""
    return type_metadata(load_metadata(spark, sf_dir))


def metadata_bad_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows that would fail typing with the first failing column, written to a quarantine.

    Returns the quarantine table as read back: (id, imdb_id, reason).
    """
    df = load_metadata(spark, sf_dir)
    bad = df.select("id", "imdb_id", failure_reason().alias("reason")).filter(F.col("reason").isNotNull())
    target = new_run_dir(spark, "metadata_quarantine")
    bad.write.parquet(target)
    return spark.read.parquet(target)


def metadata_adult_domain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows whose adult flag is neither 'True' nor 'False' (null included)."""
    df = load_metadata(spark, sf_dir)
    return filters.filter_outside_domain(df, "adult", ["True", "False"]).select(
        "id", "imdb_id", "adult", "budget", "title")


def metadata_flag_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frequency of each adult and video value, null included, from one pass."""
    df = load_metadata(spark, sf_dir)
    pairs = F.array(*[F.struct(F.lit(n).alias("flag"), F.col(n).alias("value")) for n in ("adult", "video")])
    return (df.select(F.explode(pairs).alias("s")).select("s.flag", "s.value")
            .groupBy("flag", "value").agg(F.count(F.lit(1)).alias("rows")))


def metadata_null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null and non-null counts for each of the export's columns."""
    return profile.null_profile(load_metadata(spark, sf_dir), METADATA_COLUMNS)


def metadata_constant_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Columns holding one value in every row, null counting as a value."""
    return profile.constant_columns(load_metadata(spark, sf_dir), METADATA_COLUMNS)


def metadata_duplicate_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids exported more than once, with the number of rows and of distinct rows.

    Rows are compared by the SHA-256 digest of their JSON form (nulls
    compare equal, every column counts), so the distinct count shuffles
    32-byte digests instead of whole rows with long overviews.
    """
    df = load_metadata(spark, sf_dir).filter(F.col("id").isNotNull())
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in METADATA_COLUMNS])), 256)
    return (df.groupBy("id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(digest).alias("distinct_rows"))
            .filter(F.col("rows") >= 2))


def metadata_missing_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows whose title is null or the empty string (spaces are a title)."""
    df = load_metadata(spark, sf_dir)
    return filters.filter_missing(df, "title", blank=True).select("id", "imdb_id", "title")


def infer_metadata_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The narrowest type of each metadata column, and how many values stand in the way of a narrower one."""
    return infer_types(load_metadata(spark, sf_dir).select(*METADATA_COLUMNS))


def metadata_sample(spark: SparkSession, sf_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly n rows drawn at random without replacement, reproducible by seed.

    Each row occurrence is identified by its file's name and row index, so repeated
    rows can each be drawn and a copied table gives the same rows.
    """
    df = load_metadata(spark, sf_dir)
    identity = F.concat_ws("#", F.col("_metadata.file_name"), F.col("_metadata.row_index").cast("string"))
    return profile.sample_rows(df.select("id", "imdb_id", "title", identity.alias("_row")),
                               n, seed, F.col("_row")).drop("_row")


# Numbers as pandas reads them: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, spaces around allowed.
READABLE_NUMBER = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def describe_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summary statistics of popularity over rows whose adult flag is 'False'."""
    df = load_metadata(spark, sf_dir).filter(is_kept(F.col("adult")))
    pop = F.col("popularity")
    value = F.when(F.expr(_matches("popularity", READABLE_NUMBER)), F.trim(pop).cast("double"))
    return profile.describe_numeric(df.select(value.alias("popularity")), "popularity")


# Metadata columns where 0 stands for "unknown" and the page value may fill in.
ZERO_MEANS_UNKNOWN = ("budget", "revenue", "runtime")


def metadata_unknown_zeros(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For kept rows, how many hold 0 (unknown), null, or a known value per fallback column.

    These are the values the reconciliation tries to fill from the pages.
    Text is read as a number where it is a plain decimal; other text counts
    as unreadable.
    """
    kept = load_metadata(spark, sf_dir).filter(is_kept(F.col("adult")))
    items = []
    for name in ZERO_MEANS_UNKNOWN:
        c = F.col(name)
        number = F.when(F.expr(_matches(name, PLAIN_DECIMAL)), c.cast("double"))
        items.append(F.struct(F.lit(name).alias("column_name"), c.isNull().alias("is_null"),
                              (number == 0).alias("is_zero"),
                              (c.isNotNull() & number.isNull()).alias("unreadable")))
    cells = kept.select(F.explode(F.array(*items)).alias("s")).select("s.*")
    return cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_zero").alias("zeros"),
        F.count_if("is_null").alias("nulls"),
        F.count_if("unreadable").alias("unreadable"),
        F.count_if(~F.col("is_null") & ~F.col("unreadable") & ~F.col("is_zero")).alias("known"))


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB, tables registered as views under their names).

CLEAN_METADATA_SQL = """
SELECT CAST(id AS BIGINT) AS id, imdb_id, belongs_to_collection, CAST(budget AS BIGINT) AS budget,
       genres, homepage, original_language, original_title, overview,
       CAST(popularity AS DOUBLE) AS popularity, poster_path, production_companies,
       production_countries, CAST(release_date AS DATE) AS release_date,
       CAST(revenue AS DOUBLE) AS revenue, CAST(runtime AS DOUBLE) AS runtime, spoken_languages,
       status, tagline, title, coalesce(video = 'True', false) AS video,
       CAST(vote_average AS DOUBLE) AS vote_average,
       CAST(regexp_replace(vote_count, '\\.0$', '') AS BIGINT) AS vote_count
FROM movies_metadata WHERE adult = 'False'
"""

METADATA_ADULT_DOMAIN_SQL = """
SELECT id, imdb_id, adult, budget, title FROM movies_metadata
WHERE adult IS NULL OR adult NOT IN ('True', 'False')
"""

METADATA_FLAG_COUNTS_SQL = """
SELECT 'adult' AS flag, adult AS value, count(*)::BIGINT AS rows FROM movies_metadata GROUP BY adult
UNION ALL
SELECT 'video', video, count(*)::BIGINT FROM movies_metadata GROUP BY video
"""

METADATA_BAD_ROWS_SQL = """
SELECT * FROM (
  SELECT id, imdb_id, CASE
    WHEN adult IS NULL OR adult NOT IN ('True', 'False') THEN 'adult'
    WHEN NOT coalesce(regexp_full_match(id, '[0-9]+'), false) THEN 'id'
    WHEN NOT coalesce(regexp_full_match(budget, '[0-9]+'), false) THEN 'budget'
    WHEN revenue IS NOT NULL AND NOT regexp_full_match(revenue, '-?[0-9]+(\\.[0-9]+)?') THEN 'revenue'
    WHEN runtime IS NOT NULL AND NOT regexp_full_match(runtime, '-?[0-9]+(\\.[0-9]+)?') THEN 'runtime'
    WHEN popularity IS NOT NULL AND NOT regexp_full_match(popularity, '-?[0-9]+(\\.[0-9]+)?') THEN 'popularity'
    WHEN vote_average IS NOT NULL AND NOT regexp_full_match(vote_average, '-?[0-9]+(\\.[0-9]+)?') THEN 'vote_average'
    WHEN vote_count IS NOT NULL AND NOT regexp_full_match(vote_count, '[0-9]+(\\.0)?') THEN 'vote_count'
    WHEN release_date IS NOT NULL AND (NOT regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         OR try_strptime(release_date, '%Y-%m-%d') IS NULL) THEN 'release_date'
  END AS reason FROM movies_metadata) WHERE reason IS NOT NULL
"""

METADATA_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (count(*) - count({c}))::BIGINT AS nulls, count({c})::BIGINT AS non_null "
    f"FROM movies_metadata" for c in METADATA_COLUMNS)

METADATA_CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({c}) AS value FROM movies_metadata "
    f"HAVING count(*) > 0 AND (count({c}) = 0 OR (count({c}) = count(*) AND min({c}) = max({c})))"
    for c in METADATA_COLUMNS)

METADATA_DUPLICATE_IDS_SQL = """
SELECT id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows FROM (
  SELECT *, count(*) AS n FROM movies_metadata WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id HAVING sum(n) >= 2
"""

METADATA_MISSING_TITLES_SQL = """
SELECT id, imdb_id, title FROM movies_metadata WHERE title IS NULL OR title = ''
"""

DESCRIBE_POPULARITY_SQL = """
WITH v AS (SELECT TRY_CAST(popularity AS DOUBLE) AS x FROM movies_metadata
           WHERE adult = 'False' AND TRY_CAST(popularity AS DOUBLE) IS NOT NULL)
SELECT count(x)::BIGINT AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max FROM v
"""

METADATA_UNKNOWN_ZEROS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS rows,
           count(*) FILTER (WHERE TRY_CAST({c} AS DOUBLE) = 0
                            AND regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?'))::BIGINT AS zeros,
           count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls,
           count(*) FILTER (WHERE {c} IS NOT NULL
                            AND NOT regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?'))::BIGINT AS unreadable,
           count(*) FILTER (WHERE regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?')
                            AND TRY_CAST({c} AS DOUBLE) <> 0)::BIGINT AS known
    FROM movies_metadata WHERE adult = 'False'""" for c in ZERO_MEANS_UNKNOWN)
