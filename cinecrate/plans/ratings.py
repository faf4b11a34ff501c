"""Jobs over user ratings: typing, validation, distributions and per-film summaries.

Ratings are by far the largest input and heavily skewed (one film holds about
a tenth of all rows; user activity is skewed too). Jobs by film, user or value
aggregate with map-side partial results before any shuffle, so a hot key is
reduced on each executor first. Distinct counts and latest ratings are planned
on (user, film) pairs, which spreads a hot key over many tasks; as pairs hardly
repeat, large tables are dealt out by them before they are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinecrate.functions.parsers import epoch_to_timestamp
from cinecrate.operators import profile
from cinecrate.operators.relational import dealt_by
from cinecrate.session import new_run_dir
from cinecrate.sources.readers import read_table
from cinecrate.sources.sinks import publish_table, read_published

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]
# The rating scale: half stars from 0.5 to 5.0.
RATING_SCALE = [x / 2 for x in range(1, 11)]


def load_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "ratings")


def typed_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ratings with Unix seconds as a zone-less UTC timestamp (rated_at)."""
    df = load_ratings(spark, sf_dir)
    return df.select("userId", "movieId", "rating", F.expr(epoch_to_timestamp("`timestamp`")).alias("rated_at"))


def rating_counts(df: DataFrame) -> DataFrame:
    """Per (movieId, rating): rows with a user; groups with no user count 0."""
    return (df.filter(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
            .groupBy("movieId", "rating").agg(F.count("userId").alias("n")))


def film_rating_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ratings with a user per film and rating value."""
    return rating_counts(load_ratings(spark, sf_dir))


def ratings_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """count, mean, sample stddev, min, interpolated quartiles and max of all ratings."""
    return profile.describe_numeric(load_ratings(spark, sf_dir), "rating")


def rating_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten equal-width bins of the rating column, empty bins kept."""
    return profile.histogram(load_ratings(spark, sf_dir), "rating", 10)


def rating_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per rating value, ranked most frequent first (ties by value)."""
    counts = profile.value_counts(load_ratings(spark, sf_dir), "rating", "rows", "rank")
    return counts.select("rating", "rows", F.col("rank").cast("int"))


def ratings_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ratings with exact repeated rows removed (nulls equal); idempotent."""
    return load_ratings(spark, sf_dir).select(*RATING_COLUMNS).distinct()


def quarantine_reason() -> Column:
    """The first failed check: missing user, missing film, off-scale rating, impossible time."""
    c = F.col
    return (F.when(c("userId").isNull(), F.lit("userId"))
            .when(c("movieId").isNull(), F.lit("movieId"))
            .when(c("rating").isNull() | ~c("rating").isin(RATING_SCALE), F.lit("rating"))
            .when(c("timestamp").isNull() | (c("timestamp") <= 0), F.lit("timestamp")))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, failing rows with a reason)."""
    tagged = df.withColumn("reason", quarantine_reason())
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def ratings_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write valid rating rows to one table and failing ones to another; return the latter as read back."""
    valid, bad = split_valid(load_ratings(spark, sf_dir).select(*RATING_COLUMNS))
    run = new_run_dir(spark, "ratings_checked")
    valid.write.parquet(f"{run}/valid")
    bad.write.parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def latest_ratings(df: DataFrame) -> DataFrame:
    """Each user's latest rating of each film.

    The latest row has the greatest timestamp, then the greatest rating
    (nulls lowest). The result does not depend on row order, so merging new
    rows is just running this over the union of the table and the new rows.

    Both steps are hash aggregations, without a shuffle of their own where the
    rows are dealt by user and film already, else with map-side partial
    results: first the greatest rating per (user, film,
    timestamp), then the rating at the greatest timestamp, unique by then.
    """
    keyed = df.filter(F.col("userId").isNotNull() & F.col("movieId").isNotNull()
                      & F.col("timestamp").isNotNull())
    per_time = keyed.groupBy("userId", "movieId", "timestamp").agg(F.max("rating").alias("rating"))
    return per_time.groupBy("userId", "movieId").agg(
        F.max_by("rating", "timestamp").alias("rating"), F.max("timestamp").alias("timestamp"))


def merge_latest(current: DataFrame, updates: DataFrame, current_rows: int | None = None) -> DataFrame:
    """Upsert new rating rows into a latest-rating table by user and film.

    With ``current_rows``, the table's number of rows as its write reported it, only the new rows are counted.
    """
    both = current.select(*RATING_COLUMNS).unionByName(updates.select(*RATING_COLUMNS))
    rows = None if current_rows is None else current_rows + updates.count()
    return latest_ratings(dealt_by(both, "userId", "movieId", rows=rows))


def merge_current_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the latest rating per user and film, then merge the later arrivals into that table."""
    table = new_run_dir(spark, "current_ratings")
    stored = publish_table(current_ratings(spark, sf_dir), table)
    arrivals = read_table(spark, sf_dir, "rating_arrivals")
    publish_table(merge_latest(read_published(spark, table), arrivals, stored.rows), table)
    return read_published(spark, table)


def current_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest rating per user and film."""
    return latest_ratings(dealt_by(load_ratings(spark, sf_dir).select(*RATING_COLUMNS), "userId", "movieId"))


def _positive_ts() -> Column:
    return F.when(F.col("timestamp") > 0, F.col("timestamp"))


def user_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per user: ratings, distinct films, mean rating, first and last rating time."""
    df = load_ratings(spark, sf_dir).filter(F.col("userId").isNotNull())
    return dealt_by(df, "userId", "movieId").groupBy("userId").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("movieId").alias("films"),
        F.avg("rating").alias("mean_rating"),
        F.min(_positive_ts()).alias("first_ts"), F.max(_positive_ts()).alias("last_ts"))


def film_rating_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per film: ratings, distinct users, mean rating, first and last rating time."""
    df = load_ratings(spark, sf_dir).filter(F.col("movieId").isNotNull())
    return dealt_by(df, "movieId", "userId").groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("userId").alias("users"),
        F.avg("rating").alias("mean_rating"),
        F.min(_positive_ts()).alias("first_ts"), F.max(_positive_ts()).alias("last_ts"))


def top_films_by_ratings(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """The k films with the most ratings, ties by smaller id, ranked from 1.

    The limit is a top-k selection: each partition keeps its best k before
    the merge, so no full sort happens.
    """
    df = load_ratings(spark, sf_dir).filter(F.col("movieId").isNotNull())
    counts = df.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"))
    top = counts.orderBy(F.desc("ratings"), F.asc("movieId")).limit(k)
    w = Window.orderBy(F.desc("ratings"), F.asc("movieId"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "movieId", "ratings")


def ratings_per_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per UTC calendar year of the rating time: rows, mean rating, distinct users."""
    df = load_ratings(spark, sf_dir).filter(F.col("timestamp").isNotNull())
    year = F.year(F.expr(epoch_to_timestamp("`timestamp`"))).cast("int")
    return df.groupBy(year.alias("year")).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"),
        F.count_distinct("userId").alias("users"))


def approx_median_rating(spark: SparkSession, sf_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median rating per film from mergeable quantile sketches.

    The sketch's rank error is at most n / accuracy, and its memory does not
    grow with the film's number of ratings, so the hottest film costs no more
    than any other after the map-side merge.
    """
    df = load_ratings(spark, sf_dir).filter(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    return df.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"))


def approx_distinct_raters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate number of distinct users per film, from mergeable HyperLogLog sketches.

    Sketches of few users are small and exact; 2**12 registers bring the
    standard error of the largest to 1.6%. They merge on every executor
    before the shuffle, so the hottest film sends one sketch per task.
    """
    df = load_ratings(spark, sf_dir).filter(F.col("movieId").isNotNull())
    users = F.hll_sketch_estimate(F.hll_sketch_agg("userId", F.lit(12)))
    return df.groupBy("movieId").agg(F.coalesce(users, F.lit(0)).alias("users"))


def late_arrivals(df: DataFrame, lateness: int = 86_400, span: int = 3600) -> DataFrame:
    """Rows whose timestamp lies ``lateness`` seconds or more behind the newest that arrived before them.

    Rows that arrive in the same second arrive together. Impossible rows
    (timestamp missing, not positive, or later than the arrival) are neither
    listed nor compared with. The newest timestamp so far is a running
    maximum in two steps: over spans of ``span`` seconds, one row each, and
    over the seconds within a span, so no task sees more than one span.
    """
    possible = df.filter("timestamp > 0 AND timestamp <= arrived_at")
    seconds = possible.groupBy("arrived_at").agg(F.max("timestamp").alias("newest")).withColumn(
        "span", F.floor(F.col("arrived_at") / span))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    spans = seconds.groupBy("span").agg(F.max("newest").alias("newest")).select(
        "span", F.max("newest").over(earlier.orderBy("span")).alias("before_span"))
    before = seconds.withColumn("within", F.max("newest").over(earlier.partitionBy("span").orderBy("arrived_at"))) \
        .join(spans, "span").select("arrived_at", F.greatest("before_span", "within").alias("newest_before"))
    return (possible.join(before, "arrived_at").withColumn("lateness", F.col("newest_before") - F.col("timestamp"))
            .filter(F.col("lateness") >= lateness)
            .select("arrival_id", "userId", "movieId", "timestamp", "arrived_at", "newest_before", "lateness"))


def late_rating_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Arrived ratings that lie a day or more behind the newest rating time seen before them."""
    return late_arrivals(read_table(spark, sf_dir, "rating_arrivals"))


def rating_scale_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per UTC year of the rating time: whole-star, half-star and off-scale ratings.

    The rating scale gained half stars in 2003; half stars in earlier years,
    and values off the 0.5-5.0 scale, point at bad rows. Rows with a null or
    non-positive timestamp or a null rating are not counted.
    """
    df = load_ratings(spark, sf_dir).filter((F.col("timestamp") > 0) & F.col("rating").isNotNull())
    year = F.year(F.expr(epoch_to_timestamp("`timestamp`"))).cast("int")
    on_scale = F.col("rating").isin(RATING_SCALE)
    whole = on_scale & (F.col("rating") == F.floor("rating"))
    return df.groupBy(year.alias("year")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_if(whole).alias("whole_stars"),
        F.count_if(on_scale & ~whole).alias("half_stars"),
        F.count_if(~on_scale).alias("off_scale"))


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB, tables registered as views under their names): what
# each job returns, stated independently of the Spark plans above.

RATING_COUNTS_SQL = """
SELECT movieId, rating, count(userId)::BIGINT AS n
FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId, rating
"""

TYPED_RATINGS_SQL = """
SELECT userId, movieId, rating, make_timestamp("timestamp" * 1000000) AS rated_at FROM ratings
"""

RATINGS_DESCRIBE_SQL = """
SELECT count(rating)::BIGINT AS count, avg(rating) AS mean, stddev_samp(rating) AS stddev,
       min(rating) AS min, quantile_cont(rating, 0.25) AS p25, quantile_cont(rating, 0.5) AS p50,
       quantile_cont(rating, 0.75) AS p75, max(rating) AS max
FROM ratings
"""

RATING_HISTOGRAM_SQL = """
WITH v AS (SELECT rating AS x FROM ratings WHERE rating IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10.0 AS w FROM v),
b AS (SELECT k::INT AS bin, lo + (k - 1) * w AS lower, lo + k * w AS upper, w, hi
      FROM s, range(1, 11) t(k) WHERE lo IS NOT NULL)
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE CASE WHEN b.w = 0 THEN b.bin = 1
            ELSE x >= b.lower AND (x < b.upper OR (b.bin = 10 AND x <= b.hi))
                 AND (b.bin = 1 OR x >= b.lower) END)::BIGINT AS rows
FROM b
"""

RATING_VALUE_COUNTS_SQL = """
SELECT rating, count(*)::BIGINT AS rows,
       row_number() OVER (ORDER BY count(*) DESC, rating)::INT AS rank
FROM ratings WHERE rating IS NOT NULL GROUP BY rating
"""

RATINGS_DEDUPE_SQL = """
SELECT DISTINCT userId, movieId, rating, "timestamp" FROM ratings
"""

ALL_RATINGS_SQL = """
SELECT userId, movieId, rating, "timestamp" FROM ratings
"""

RATINGS_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT userId, movieId, rating, "timestamp",
    CASE WHEN userId IS NULL THEN 'userId'
         WHEN movieId IS NULL THEN 'movieId'
         WHEN rating IS NULL OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'rating'
         WHEN "timestamp" IS NULL OR "timestamp" <= 0 THEN 'timestamp' END AS reason
  FROM ratings) WHERE reason IS NOT NULL
"""

MERGED_RATINGS_SQL = """
WITH every AS (
  SELECT userId, movieId, rating, timestamp FROM ratings
  UNION ALL SELECT userId, movieId, rating, timestamp FROM rating_arrivals)
SELECT userId, movieId, rating, timestamp FROM every
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC NULLS LAST) = 1
"""

FILM_SCORES_SQL = f"""
SELECT movieId, count(*) AS users, avg(rating) AS mean_rating FROM ({MERGED_RATINGS_SQL}) GROUP BY movieId
"""

CURRENT_RATINGS_SQL = """
SELECT userId, movieId, rating, "timestamp" FROM ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userId, movieId
                           ORDER BY "timestamp" DESC, rating DESC NULLS LAST) = 1
"""

USER_ACTIVITY_SQL = """
SELECT userId, count(*)::BIGINT AS ratings, count(DISTINCT movieId)::BIGINT AS films,
       avg(rating) AS mean_rating,
       min("timestamp") FILTER (WHERE "timestamp" > 0) AS first_ts,
       max("timestamp") FILTER (WHERE "timestamp" > 0) AS last_ts
FROM ratings WHERE userId IS NOT NULL GROUP BY userId
"""

FILM_RATING_SUMMARY_SQL = """
SELECT movieId, count(*)::BIGINT AS ratings, count(DISTINCT userId)::BIGINT AS users,
       avg(rating) AS mean_rating,
       min("timestamp") FILTER (WHERE "timestamp" > 0) AS first_ts,
       max("timestamp") FILTER (WHERE "timestamp" > 0) AS last_ts
FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId
"""

TOP_FILMS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, movieId)::INT AS rank, movieId,
       count(*)::BIGINT AS ratings
FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId
ORDER BY rank LIMIT 20
"""

RATINGS_PER_YEAR_SQL = """
SELECT year(make_timestamp("timestamp" * 1000000))::INT AS year, count(*)::BIGINT AS ratings,
       avg(rating) AS mean_rating, count(DISTINCT userId)::BIGINT AS users
FROM ratings WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

RATINGS_BY_YEAR_SQL = """
SELECT userId, movieId, rating, make_timestamp("timestamp" * 1000000) AS rated_at,
       year(make_timestamp("timestamp" * 1000000))::INT AS year
FROM ratings
"""

DAILY_RATINGS_SQL = """
SELECT CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day, count(*)::BIGINT AS ratings,
       avg(rating) AS mean_rating
FROM ratings WHERE "timestamp" > 0 GROUP BY 1
"""

LATE_RATING_ARRIVALS_SQL = """
WITH possible AS (SELECT * FROM rating_arrivals WHERE "timestamp" > 0 AND "timestamp" <= arrived_at),
compared AS (
  SELECT *, max("timestamp") OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM possible)
SELECT arrival_id, userId, movieId, "timestamp", arrived_at, newest_before, newest_before - "timestamp" AS lateness
FROM compared WHERE newest_before - "timestamp" >= 86400
"""

RATING_SCALE_BY_YEAR_SQL = """
SELECT year(make_timestamp("timestamp" * 1000000))::INT AS year, count(*)::BIGINT AS ratings,
       count(*) FILTER (WHERE rating IN (1.0, 2.0, 3.0, 4.0, 5.0))::BIGINT AS whole_stars,
       count(*) FILTER (WHERE rating IN (0.5, 1.5, 2.5, 3.5, 4.5))::BIGINT AS half_stars,
       count(*) FILTER (WHERE rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))::BIGINT AS off_scale
FROM ratings WHERE "timestamp" > 0 AND rating IS NOT NULL GROUP BY 1
"""
