"""Reconciling pages with metadata into the movies table, and cross-source checks.

Pages and metadata are joined on IMDb id (null ids never match). Where both
sources carry a value, metadata wins; runtime, budget and revenue fall back
to the page's parsed value where metadata holds 0 (unknown).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecrate.functions import json_values as J
from cinecrate.operators import filters, profile
from cinecrate.operators.records import add_minutes, add_money
from cinecrate.operators.relational import dealt_by, drop_where, fallback_value, join_sources
from cinecrate.plans import metadata as M
from cinecrate.plans import wiki as W
from cinecrate.plans.ratings import load_ratings, rating_counts
from cinecrate.sources.sinks import stage

# (metadata column, page column): metadata value, or the page's where metadata is 0.
FALLBACK_PAIRS = (("runtime", "running_time"), ("budget_kaggle", "budget_wiki"), ("revenue", "box_office"))

# The movies table: source column names in output order...
MOVIES_SOURCE_COLUMNS = (
    "imdb_id", "id", "title_kaggle", "original_title", "tagline", "belongs_to_collection", "url",
    "imdb_link", "runtime", "budget_kaggle", "revenue", "release_date_kaggle", "popularity",
    "vote_average", "vote_count", "genres", "original_language", "overview", "spoken_languages",
    "country", "production_companies", "production_countries", "distributor", "producers",
    "director", "starring", "cinematography", "editors", "writers", "composers", "based_on",
)
# ...and the output names that differ from them.
MOVIES_RENAMES = {
    "id": "kaggle_id", "title_kaggle": "title", "url": "wikipedia_url",
    "budget_kaggle": "budget", "release_date_kaggle": "release_date",
}
LIST_COLUMNS = ("country", "distributor", "producers", "director", "starring", "cinematography",
                "editors", "writers", "composers", "based_on")


def matched_pairs(pages: DataFrame, metadata: DataFrame) -> DataFrame:
    """Deduplicated film pages joined with typed metadata; clashing names suffixed."""
    return join_sources(W.typed_pages(pages), M.type_metadata(metadata), "imdb_id")


# Implausible pairs: page release after 1996-01-01, metadata release before 1965-01-01.
OUTLIER_BOUNDS = {"release_date_wiki": (dt.date(1996, 1, 1), None),
                  "release_date_kaggle": (None, dt.date(1965, 1, 1))}


def outlier_condition():
    """Page release after 1996-01-01 while metadata release before 1965-01-01."""
    return (F.col("release_date_wiki") > F.lit("1996-01-01").cast("date")) & \
        (F.col("release_date_kaggle") < F.lit("1965-01-01").cast("date"))


def reconcile(pairs: DataFrame, drop_outliers: bool = False) -> DataFrame:
    """The 31-column movies table from matched pairs, in one projection.

    Page columns that lose to metadata (title, release date, language,
    production company) are simply not selected; runtime, budget and revenue
    take the page value where metadata holds 0.
    """
    if drop_outliers:
        pairs = drop_where(pairs, outlier_condition())
    filled = {primary: fallback_value(F.col(primary), F.col(fallback)) for primary, fallback in FALLBACK_PAIRS}
    return pairs.select(*[filled.get(c, F.col(f"`{c}`")).alias(MOVIES_RENAMES.get(c, c))
                          for c in MOVIES_SOURCE_COLUMNS])


def build_movies_table(pages: DataFrame, metadata: DataFrame, drop_outliers: bool = False,
                       credit: Callable[[str], str] = J.text_list) -> DataFrame:
    """Pages and metadata to the reconciled movies table.

    Fails if any metadata row that is kept does not type, matched or not.
    ``credit`` gives the form of the page's lists (see ``typed_pages``).
    """
    pairs = join_sources(W.typed_pages(pages, credit), M.require_typed(metadata), "imdb_id")
    return reconcile(pairs, drop_outliers)


def as_text_lists(df: DataFrame) -> DataFrame:
    """List columns as compact JSON text, for sinks and readers that want scalars."""
    return df.withColumns({c: F.to_json(F.col(c)) for c, kind in df.dtypes
                           if c in LIST_COLUMNS and kind.startswith("array")})


def build_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The reconciled movies table. Page values are text: a string as it is, a list as compact JSON."""
    movies = build_movies_table(W.load_pages(spark, sf_dir), M.load_metadata(spark, sf_dir), credit=J.value_as_text)
    return movies.withColumn("budget", F.col("budget").cast("double"))


def build_movies_without_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The movies table without pairs whose release dates disagree implausibly; null dates stay."""
    return as_text_lists(build_movies_table(W.load_pages(spark, sf_dir), M.load_metadata(spark, sf_dir),
                                            drop_outliers=True))


def rating_value_label(value: float) -> str:
    """Column label for a rating value: 'rating_' plus the number as Python prints it."""
    return f"rating_{value!r}"


def with_rating_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add one count column per observed rating value; unrated films count 0.

    The ratings are aggregated once to (film, rating value, count) with
    map-side partial counts, and that small result is staged as a table in
    the shared working folder. The observed values (which fix the output
    schema) and the per-film pivot are both read from it, so the raw ratings
    are scanned once and never meet the movies table.
    """
    counts = stage(rating_counts(ratings.withColumn("rating", F.col("rating") + F.lit(0.0))), "rating_counts")
    values = sorted(r["rating"] for r in counts.select("rating").distinct().collect())
    if not values:
        return movies
    labels = [rating_value_label(v) for v in values]
    per_film = counts.groupBy("movieId").agg(*[
        F.sum(F.when(F.col("rating") == F.lit(v), F.col("n"))).alias(lbl) for v, lbl in zip(values, labels)])
    joined = movies.join(per_film, movies["kaggle_id"] == per_film["movieId"], "left").drop("movieId")
    return joined.withColumns({lbl: F.coalesce(F.col(f"`{lbl}`"), F.lit(0)).cast("bigint") for lbl in labels})


def movies_with_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The movies table plus each film's count of ratings per rating value."""
    movies = build_movies_table(W.load_pages(spark, sf_dir), M.load_metadata(spark, sf_dir))
    return as_text_lists(with_rating_counts(movies, load_ratings(spark, sf_dir)))


def _pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return matched_pairs(W.load_pages(spark, sf_dir), M.load_metadata(spark, sf_dir))


def release_date_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matched pairs whose page date is after 1996-01-01 while the metadata date is before 1965-01-01."""
    pairs = filters.filter_range(_pairs(spark, sf_dir), OUTLIER_BOUNDS)
    return pairs.select(
        "imdb_id", "pos", "id", "title_wiki", "title_kaggle", "release_date_wiki", "release_date_kaggle")


def reconcile_zero_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per matched pair: metadata and page runtime, budget and revenue, and the reconciled values."""
    pairs = _pairs(spark, sf_dir)
    return pairs.select(
        "imdb_id", "pos", F.col("id").alias("kaggle_id"),
        F.col("runtime").alias("runtime_kaggle"), F.col("running_time").alias("runtime_wiki"),
        fallback_value(F.col("runtime"), F.col("running_time")).alias("runtime"),
        "budget_kaggle", "budget_wiki",
        fallback_value(F.col("budget_kaggle"), F.col("budget_wiki")).alias("budget"),
        F.col("revenue").alias("revenue_kaggle"), F.col("box_office").alias("revenue_wiki"),
        fallback_value(F.col("revenue"), F.col("box_office")).alias("revenue"))


def compare_runtime_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(metadata runtime, page running time) pairs with counts, nulls as 0."""
    pairs = _pairs(spark, sf_dir).select(F.col("runtime").alias("runtime_kaggle"),
                                         F.col("running_time").alias("runtime_wiki"))
    return profile.compare_columns(pairs, "runtime_kaggle", "runtime_wiki", fill=0)


def source_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(measure, kaggle, wiki): budget, revenue and runtime of each metadata row and its film's page.

    Metadata rows need not type: whatever is missing or not a plain number
    counts as 0 on either side. Values are rounded to three decimals, so
    that equal ones written differently meet.
    """
    pages = W.deduplicated_films(W.load_pages(spark, sf_dir), {
        name: F.expr(J.flatten_text(J.present_value(J.get_value("v", key)))) for name, key in (
            ("budget_text", "Budget"), ("box_office_text", "Box office"), ("time_text", "Running time"))}).filter(
        "imdb_id IS NOT NULL")
    pages = add_money(pages, "budget_text", "budget_wiki", strip_citation_marks=True)
    pages = add_minutes(add_money(pages, "box_office_text", "revenue_wiki"), "time_text", "runtime_wiki").select(
        "imdb_id", "budget_wiki", "revenue_wiki", "runtime_wiki")

    def number(name):
        return F.when(F.regexp_like(name, F.lit(M.PLAIN_DECIMAL)), F.col(name).try_cast("double")).alias(name)

    measures = ("budget", "revenue", "runtime")
    metadata = kept_metadata(M.load_metadata(spark, sf_dir)).select("imdb_id", *map(number, measures))
    return pages.join(metadata, "imdb_id").select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.round(F.coalesce(name, F.lit(0.0)), 3).alias("kaggle"),
                 F.round(F.coalesce(f"{name}_wiki", F.lit(0.0)), 3).alias("wiki")) for name in measures])))


def compare_money_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(metadata, page) value pairs with counts for budget and for revenue, missing values as 0."""
    return source_pairs(spark, sf_dir).filter("measure <> 'runtime'").groupBy("measure", "kaggle", "wiki").agg(
        F.count(F.lit(1)).alias("rows"))


def source_comparison_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Budget, revenue and runtime of metadata against pages, as a grid of 11 by 11 bins for any number of films.

    Bin 0 holds values up to 0; the others hold about a tenth of the values
    above 0 each. Their bounds come from mergeable quantile summaries; the
    pairs within them are counted exactly, so the cells add up to all pairs.
    """
    pairs = stage(source_pairs(spark, sf_dir), "source_pairs")
    return grid(pairs, ("budget", "revenue", "runtime")).toDF(
        "measure", "metadata_bin", "page_bin", "metadata_upto", "page_upto", "rows")


def grid(pairs: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Counts of (measure, kaggle, wiki) pairs by bin: (measure, two bins, their upper bounds, rows), empty bins included."""
    def bounds(side):
        above = F.when(F.col(side) > 0, F.col(side))
        tenths = F.percentile_approx(above, [k / 10 for k in range(1, 10)], 10_000)
        return F.concat(F.array(F.lit(0.0)), F.coalesce(tenths, F.array_repeat(F.lit(None).cast("double"), 9)),
                        F.array(F.max(above))).alias(f"{side}_bounds")

    none = F.concat(F.array(F.lit(0.0)), F.array_repeat(F.lit(None).cast("double"), 10))
    names = pairs.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    edges = stage(names.join(pairs.groupBy("measure").agg(bounds("kaggle"), bounds("wiki")), "measure", "left").select(
        "measure", *[F.coalesce(f"{side}_bounds", none).alias(f"{side}_bounds") for side in ("kaggle", "wiki")]), "grid_bounds")
    # A value lies in the first bin whose bound it does not exceed. There is one row of bounds per measure.
    bins = [F.expr(f"size(filter({side}_bounds, x -> x < {side}))").alias(f"{side}_bin") for side in ("kaggle", "wiki")]
    counts = pairs.join(F.broadcast(edges), "measure").select("measure", *bins).groupBy("measure", "kaggle_bin", "wiki_bin").agg(
        F.count(F.lit(1)).alias("rows"))
    cells = edges.select("measure", "wiki_bounds", F.posexplode("kaggle_bounds").alias("kaggle_bin", "kaggle_upto")).select(
        "measure", "kaggle_bin", "kaggle_upto", F.posexplode("wiki_bounds").alias("wiki_bin", "wiki_upto"))
    return cells.join(counts, ["measure", "kaggle_bin", "wiki_bin"], "left").select(
        "measure", "kaggle_bin", "wiki_bin", "kaggle_upto", "wiki_upto", F.coalesce("rows", F.lit(0)).alias("rows"))


def distributor_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per distributor: films, their revenue, and the number and mean of their ratings.

    A film with several distributors counts in full for each. Ratings are
    reduced to one row per film before they meet the distributors.
    """
    movies = build_movies_table(W.load_pages(spark, sf_dir), M.load_metadata(spark, sf_dir), credit=J.string_list)
    named = stage(movies.select("imdb_id", "kaggle_id", "revenue",
                                F.explode(F.array_distinct("distributor")).alias("distributor")), "distributor_films")
    films = (named.groupBy("distributor", "imdb_id").agg(F.max("revenue").alias("revenue"))
             .groupBy("distributor").agg(F.count(F.lit(1)).alias("films"), F.sum("revenue").alias("revenue")))
    per_film = load_ratings(spark, sf_dir).groupBy(F.col("movieId").alias("kaggle_id")).agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("stars"))
    ratings = (named.select("distributor", "kaggle_id").distinct().join(per_film, "kaggle_id").groupBy("distributor")
               .agg(F.sum("n").alias("n"), F.try_divide(F.sum("stars"), F.sum("rated")).alias("mean_rating")))
    return films.join(ratings, "distributor", "left").select(
        "distributor", "films", "revenue", F.coalesce("n", F.lit(0)).cast("long").alias("ratings"), "mean_rating")


def genre_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per genre: films, their ratings, the users who gave them, and the mean rating.

    Ratings are first reduced to one row per film and user, so that a film
    with very many ratings is spread over its users when genres are joined.
    """
    metadata = kept_metadata(M.load_metadata(spark, sf_dir)).filter(F.regexp_like("id", F.lit(M.WHOLE_NUMBER)))
    genres = metadata.select(
        F.col("id").try_cast("bigint").alias("movieId"),
        F.explode(F.regexp_extract_all("genres", F.lit("'name': '([^']*)'"), F.lit(1))).alias("genre")) \
        .filter("movieId IS NOT NULL").distinct()
    given = dealt_by(load_ratings(spark, sf_dir).select("movieId", "userId", "rating"), "movieId", "userId")
    per_user = given.groupBy("movieId", "userId").agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("stars"))
    ratings = (per_user.join(genres, "movieId").groupBy("genre", "userId")
               .agg(F.sum("n").alias("n"), F.sum("rated").alias("rated"), F.sum("stars").alias("stars"))
               .groupBy("genre").agg(F.sum("n").alias("n"), F.count("userId").alias("users"),
                                     F.try_divide(F.sum("stars"), F.sum("rated")).alias("mean_rating")))
    films = genres.groupBy("genre").agg(F.count(F.lit(1)).alias("films"))
    return films.join(ratings, "genre", "left").select(
        "genre", "films", F.coalesce("n", F.lit(0)).cast("long").alias("ratings"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"), "mean_rating")


def kept_metadata(metadata: DataFrame) -> DataFrame:
    """Metadata rows whose adult flag is exactly 'False' (the flag stays)."""
    return filters.filter_equals(metadata, "adult", "False", drop=False)


def title_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matched pairs whose titles differ byte for byte (a null on either side differs)."""
    title = F.expr(J.value_as_text(J.get_value("v", "title")))
    pages = W.deduplicated_films(W.load_pages(spark, sf_dir), carry={"title_wiki": title})
    pages = pages.filter(F.col("imdb_id").isNotNull()).select("imdb_id", "pos", "title_wiki")
    meta = kept_metadata(M.load_metadata(spark, sf_dir)).select("imdb_id", F.col("title").alias("title_kaggle"))
    return filters.filter_mismatch(pages.join(meta, "imdb_id"), "title_wiki", "title_kaggle")


def page_metadata_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row: kept pages, matched pages, matching pairs, metadata rows, unmatched metadata rows.

    Both sides are counted per IMDb id first, then one full join of the ids
    gives every count.
    """
    pages = W.valid_pages(spark, sf_dir).groupBy("imdb_id").agg(F.count(F.lit(1)).alias("p"))
    meta = kept_metadata(M.load_metadata(spark, sf_dir)).groupBy("imdb_id").agg(F.count(F.lit(1)).alias("m"))

    def total(column):
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    return pages.join(meta, "imdb_id", "full").agg(
        total("p").alias("pages"), total(F.when(F.col("m").isNotNull(), F.col("p"))).alias("matched_pages"),
        total(F.col("p") * F.col("m")).alias("pairs"), total("m").alias("metadata_rows"),
        total(F.when(F.col("p").isNull(), F.col("m"))).alias("unmatched_metadata"))


def known_film_ids(metadata: DataFrame) -> DataFrame:
    """Distinct numeric film ids of the metadata export (any adult value)."""
    ids = metadata.filter(F.regexp_like(F.col("id"), F.lit(M.WHOLE_NUMBER)))
    return ids.select(F.col("id").try_cast("bigint").alias("movieId")).filter(
        F.col("movieId").isNotNull()).distinct()


def orphan_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ratings whose film has no metadata row, counted per film id.

    Ratings are first reduced to one row per film (rows and distinct users;
    the distinct count is planned on (film, user) pairs, which spreads a hot
    film over many tasks), so the anti-join only sees one row per film.
    """
    ratings = load_ratings(spark, sf_dir).filter(F.col("movieId").isNotNull()).select("movieId", "userId")
    per_film = dealt_by(ratings, "movieId", "userId").groupBy("movieId").agg(F.count(F.lit(1)).alias("rows"),
                                              F.count_distinct("userId").alias("users"))
    return per_film.join(known_film_ids(M.load_metadata(spark, sf_dir)), "movieId", "left_anti")


def unrated_films(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kept metadata films (numeric id) that no rating refers to."""
    meta = kept_metadata(M.load_metadata(spark, sf_dir)).filter(
        F.regexp_like(F.col("id"), F.lit(M.WHOLE_NUMBER)))
    films = meta.select(F.col("id").try_cast("bigint").alias("id"), "imdb_id", "title")
    rated = load_ratings(spark, sf_dir).filter(F.col("movieId").isNotNull()).select("movieId").distinct()
    return films.join(rated, films["id"] == rated["movieId"], "left_anti")


def votes_vs_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per kept metadata film: exported vote count and average beside the ratings loaded for it.

    Ratings are reduced to one row per film first (map-side partial
    aggregation), so the join sees one row per film on each side. Films with
    no ratings show 0 ratings and a null mean. Vote columns are read where
    they are well-formed numbers, else null.
    """
    meta = kept_metadata(M.load_metadata(spark, sf_dir)).filter(
        F.regexp_like(F.col("id"), F.lit(M.WHOLE_NUMBER)))
    films = meta.select(
        F.col("id").try_cast("bigint").alias("movieId"), "imdb_id",
        F.when(F.regexp_like("vote_count", F.lit(M.COUNT_NUMBER)),
               F.regexp_replace("vote_count", r"\.0$", "").try_cast("bigint")).alias("vote_count"),
        F.when(F.regexp_like("vote_average", F.lit(M.PLAIN_DECIMAL)),
               F.col("vote_average").try_cast("double")).alias("vote_average"))
    per_film = (load_ratings(spark, sf_dir).filter(F.col("movieId").isNotNull())
                .groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")))
    return films.join(per_film, "movieId", "left").select(
        "movieId", "imdb_id", "vote_count", "vote_average",
        F.coalesce(F.col("ratings"), F.lit(0)).alias("ratings"), "mean_rating")


def ratings_before_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per kept metadata film with a valid release date: ratings whose UTC day is before it.

    Ratings are first reduced to counts per (film, day), map-side, so the
    join with the metadata sees films times days rather than raw ratings.
    Only films with at least one such rating are listed; repeated metadata
    rows for one film count once.
    """
    from cinecrate.functions.parsers import epoch_to_timestamp
    meta = kept_metadata(M.load_metadata(spark, sf_dir)).filter(
        F.regexp_like(F.col("id"), F.lit(M.WHOLE_NUMBER)))
    released = (meta.select(F.col("id").try_cast("bigint").alias("movieId"),
                            F.try_to_date("release_date", "yyyy-MM-dd").alias("release_date"))
                .filter(F.col("release_date").isNotNull()).distinct())
    day = F.to_date(F.expr(epoch_to_timestamp("`timestamp`")))
    per_day = (load_ratings(spark, sf_dir).filter(F.col("movieId").isNotNull() & F.col("timestamp").isNotNull())
               .groupBy("movieId", day.alias("day")).agg(F.count(F.lit(1)).alias("n")))
    early = per_day.join(released, "movieId").filter(F.col("day") < F.col("release_date"))
    return early.groupBy("movieId", "release_date").agg(
        F.sum("n").cast("bigint").alias("ratings_before"), F.min("day").alias("first_day"))


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB, tables registered as views under their names).

PAGE_METADATA_MATCH_SQL = f"""WITH {W._FILMS},
meta AS (SELECT imdb_id FROM movies_metadata WHERE adult = 'False')
SELECT (SELECT count(*) FROM kept)::BIGINT AS pages,
       (SELECT count(*) FROM kept WHERE imdb_id IN (SELECT imdb_id FROM meta))::BIGINT AS matched_pages,
       (SELECT count(*) FROM kept k JOIN meta m ON k.imdb_id = m.imdb_id)::BIGINT AS pairs,
       (SELECT count(*) FROM meta)::BIGINT AS metadata_rows,
       (SELECT count(*) FROM meta WHERE imdb_id IS NULL
           OR imdb_id NOT IN (SELECT imdb_id FROM kept WHERE imdb_id IS NOT NULL))::BIGINT AS unmatched_metadata
"""

TITLE_MISMATCHES_SQL = f"""WITH {W._FILMS}
SELECT k.imdb_id, k.pos, {W._text('title', 'k.record')} AS title_wiki, m.title AS title_kaggle
FROM kept k JOIN movies_metadata m ON k.imdb_id = m.imdb_id AND m.adult = 'False'
WHERE {W._text('title', 'k.record')} IS DISTINCT FROM m.title
   OR {W._text('title', 'k.record')} IS NULL OR m.title IS NULL
"""

UNRATED_FILMS_SQL = """
SELECT TRY_CAST(id AS BIGINT) AS id, imdb_id, title FROM movies_metadata
WHERE adult = 'False' AND regexp_full_match(id, '[0-9]+')
  AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movieId = TRY_CAST(id AS BIGINT))
"""

ORPHAN_RATINGS_SQL = """
SELECT movieId, count(*)::BIGINT AS rows, count(DISTINCT userId)::BIGINT AS users FROM ratings
WHERE movieId IS NOT NULL AND movieId NOT IN (
  SELECT TRY_CAST(id AS BIGINT) FROM movies_metadata
  WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL)
GROUP BY movieId
"""

GENRE_RATINGS_SQL = """
WITH genres AS (
  SELECT DISTINCT TRY_CAST(id AS BIGINT) AS movieId, unnest(regexp_extract_all(genres, '''name'': ''([^'']*)''', 1)) AS genre
  FROM movies_metadata WHERE adult = 'False' AND regexp_full_match(id, '[0-9]+')),
films AS (SELECT genre, count(*) AS films FROM genres WHERE movieId IS NOT NULL GROUP BY genre)
SELECT f.genre, f.films::BIGINT AS films, count(r.movieId)::BIGINT AS ratings,
       count(DISTINCT r.userId)::BIGINT AS users, avg(r.rating) AS mean_rating
FROM films f JOIN genres g ON f.genre = g.genre LEFT JOIN ratings r ON r.movieId = g.movieId
GROUP BY f.genre, f.films
"""

VOTES_VS_RATINGS_SQL = """
WITH films AS (
  SELECT TRY_CAST(id AS BIGINT) AS movieId, imdb_id,
         CASE WHEN regexp_full_match(vote_count, '[0-9]+(\\.0)?')
              THEN CAST(regexp_replace(vote_count, '\\.0$', '') AS BIGINT) END AS vote_count,
         CASE WHEN regexp_full_match(vote_average, '-?[0-9]+(\\.[0-9]+)?')
              THEN CAST(vote_average AS DOUBLE) END AS vote_average
  FROM movies_metadata WHERE adult = 'False' AND regexp_full_match(id, '[0-9]+')),
per_film AS (
  SELECT movieId, count(*) AS ratings, avg(rating) AS mean_rating FROM ratings
  WHERE movieId IS NOT NULL GROUP BY movieId)
SELECT f.movieId, f.imdb_id, f.vote_count, f.vote_average, coalesce(p.ratings, 0)::BIGINT AS ratings,
       p.mean_rating
FROM films f LEFT JOIN per_film p ON f.movieId = p.movieId
"""

RATINGS_BEFORE_RELEASE_SQL = """
WITH released AS (
  SELECT DISTINCT TRY_CAST(id AS BIGINT) AS movieId, CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) AS release_date
  FROM movies_metadata WHERE adult = 'False' AND regexp_full_match(id, '[0-9]+')
    AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL),
days AS (
  SELECT movieId, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day FROM ratings
  WHERE movieId IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT d.movieId, r.release_date, count(*)::BIGINT AS ratings_before, min(d.day) AS first_day
FROM days d JOIN released r ON d.movieId = r.movieId
WHERE d.day < r.release_date GROUP BY d.movieId, r.release_date
"""
