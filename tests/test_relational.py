"""Relational operators: suffixing joins, fallback filling, renames and drops."""

import pytest
from pyspark.sql import functions as F

from cinecrate.operators import relational as REL


def test_join_suffixes_only_clashing_names_and_null_keys_never_match(spark):
    left = spark.createDataFrame([("a", "t1", 1), (None, "t2", 2), ("b", "t3", 3)], "k string, title string, x int")
    right = spark.createDataFrame([("a", "T1", 10), ("a", "T1b", 11), (None, "T2", 20)], "k string, title string, y int")
    joined = REL.join_sources(left, right, "k")
    assert sorted(joined.columns) == ["k", "title_kaggle", "title_wiki", "x", "y"]
    assert sorted((r.k, r.title_kaggle) for r in joined.collect()) == [("a", "T1"), ("a", "T1b")]


def test_fill_from_fallback_and_drop(spark):
    df = spark.createDataFrame([(5.0, 9.0), (0.0, 9.0), (0.0, None), (None, 9.0)], "k double, w double")
    out = REL.fill_from_fallback(df, [("k", "w")])
    assert out.columns == ["k"] and [r.k for r in out.collect()] == [5.0, 9.0, None, None]


def test_drop_rename_prefix_fill(spark):
    df = spark.createDataFrame([(1, None, 2.0)], "movieId bigint, a double, `0.5` double")
    with pytest.raises(ValueError):
        REL.drop_columns(df, ["missing"])
    assert REL.drop_columns(df, ["a"]).columns == ["movieId", "0.5"]
    assert REL.rename_columns(df, {"a": "b", "zzz": "q"}).columns == ["movieId", "b", "0.5"]
    assert REL.prefix_columns(df, "rating_", exclude=["movieId"]).columns == ["movieId", "rating_a", "rating_0.5"]
    assert REL.fill_nulls(df, ["a", "0.5"]).first().a == 0


def test_drop_where_keeps_null_conditions(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 1)], "i int, v int")
    assert sorted(r.i for r in REL.drop_where(df, F.col("v") > 3).collect()) == [2, 3]


def test_empty_inputs(spark):
    from cinecrate.operators import profile
    from cinecrate.plans import movies as MV
    from cinecrate.plans import ratings as R
    ratings = spark.createDataFrame([], "userId bigint, movieId bigint, rating double, timestamp bigint")
    movies = spark.createDataFrame([("tt0000001", 1)], "imdb_id string, kaggle_id bigint")
    assert MV.with_rating_counts(movies, ratings).collect() == [("tt0000001", 1)]
    described = profile.describe_numeric(ratings, "rating").first()
    assert described["count"] == 0 and described["p50"] is None and described["stddev"] is None
    assert profile.histogram(ratings, "rating").count() == 0
    assert R.latest_ratings(ratings).count() == 0
    assert profile.constant_columns(ratings).count() == 0
    assert {r.nulls for r in profile.null_profile(ratings).collect()} == {0}


def test_jdbc_target_needs_url_and_table(spark):
    from cinecrate.sources import sinks
    with pytest.raises(ValueError):
        sinks.append_table(spark.range(1), "ignored", fmt="jdbc", options={"url": "jdbc:none"})
