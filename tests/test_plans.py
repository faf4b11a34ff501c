"""Plan checks: every job stays in native Spark operators, and only small inputs are windowed globally."""

import re

import pytest
from hypothesis import given, settings, strategies as st

from cinecrate.operators import relational
from cinecrate.plans import metadata as M
from cinecrate.plans import movies as MV
from cinecrate.plans import ratings as R
from cinecrate.plans import wiki as W
from cinecrate.sources import sinks
from cinecrate.sources.readers import read_table

from .conftest import data_dir

JOBS = {
    "clean_wiki": W.clean_wiki, "wiki_valid_pages": W.valid_pages, "wiki_cast_members": W.wiki_cast_members,
    "wiki_key_inventory": W.wiki_key_inventory, "wiki_value_types": W.wiki_value_types,
    "wiki_merge_aliases": W.wiki_merge_aliases, "wiki_alt_titles": W.wiki_alt_titles,
    "parse_box_office": W.parse_box_office, "parse_release_date": W.parse_release_date,
    "wiki_stage_counts": W.wiki_stage_counts, "wiki_near_duplicates": W.wiki_near_duplicates,
    "clean_metadata": M.clean_metadata, "metadata_null_profile": M.metadata_null_profile,
    "metadata_duplicate_ids": M.metadata_duplicate_ids, "build_movies": MV.build_movies,
    "movies_with_ratings": MV.movies_with_ratings, "orphan_ratings": MV.orphan_ratings,
    "page_metadata_match": MV.page_metadata_match, "film_rating_summary": R.film_rating_summary,
    "user_activity": R.user_activity, "current_ratings": R.current_ratings,
    "rating_value_counts": R.rating_value_counts, "top_films_by_ratings": R.top_films_by_ratings,
    "late_rating_arrivals": R.late_rating_arrivals, "approx_median_rating": R.approx_median_rating,
}

# Jobs whose unpartitioned window runs over an already-reduced input: distinct
# rating values, the top k films, or one row per block of a million rows.
GLOBAL_WINDOW_OK = {"rating_value_counts", "top_films_by_ratings", "late_rating_arrivals"}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonMapInArrow", "MapInArrow")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_unbounded_global_window(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]
    global_windows = re.findall(r"Window \[[^\n]*\], \[\], \[", plan)
    assert not global_windows or name in GLOBAL_WINDOW_OK, global_windows


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(R.film_rating_counts(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("timestamp" not in s for s in schemas)
    assert "IsNotNull(movieId)" in plan and "IsNotNull(rating)" in plan


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, 7, 8]),
                          st.sampled_from([None, 0.5, 4.0, 10.0]), st.sampled_from([None, 0, 5])),
                max_size=25),
       st.integers(1, 4))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    schema = "userId bigint, movieId bigint, rating double, timestamp bigint"
    df = spark.createDataFrame(rows, schema)
    for job in (R.rating_counts, R.latest_ratings):
        a = sorted(map(tuple, job(df).collect()), key=repr)
        b = sorted(map(tuple, job(df.repartition(parts)).collect()), key=repr)
        assert a == b
    once = df.distinct()
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, once.distinct().collect()), key=repr)


def test_hot_key_aggregations_reduce_before_every_shuffle(spark):
    sf = data_dir("sf0.001")
    for job in (R.current_ratings, R.film_rating_summary, R.film_rating_counts, MV.orphan_ratings):
        plan = _plan(job(spark, sf))
        assert "SortAggregate" not in plan
        ops = re.findall(r"(HashAggregate|Exchange hashpartitioning)", plan)
        # Read bottom-up: every hash exchange is fed by a (partial) aggregation.
        for above, below in zip(ops, ops[1:]):
            if above == "Exchange hashpartitioning":
                assert below == "HashAggregate", ops


def merged_ratings(spark, sf):
    ratings = R.load_ratings(spark, sf)
    return R.merge_latest(ratings.filter("userId % 2 = 0"), ratings)


def load_differences(spark, sf):
    ratings = R.load_ratings(spark, sf)
    return sinks.load_differences(ratings, ratings.filter("userId % 3 > 0"))


@pytest.mark.parametrize("job", [MV.genre_ratings, MV.orphan_ratings, R.current_ratings, merged_ratings, R.user_activity,
                                 R.film_rating_summary, load_differences], ids=lambda job: job.__name__)
def test_large_ratings_are_grouped_in_shares_of_bounded_size(spark, monkeypatch, job):
    sf = data_dir("sf0.001")
    whole = sorted((tuple(r) for r in job(spark, sf).collect()), key=repr)
    monkeypatch.setattr(relational, "TASK_ROWS", 1000)
    dealt = job(spark, sf)
    assert "REPARTITION_BY_NUM" in _plan(dealt)
    assert sorted((tuple(r) for r in dealt.collect()), key=repr) == [pytest.approx(r) for r in whole]


def test_merging_ratings_does_not_count_the_stored_table_again(spark, monkeypatch):
    sf = data_dir("sf0.001")
    ratings, arrivals = R.load_ratings(spark, sf), read_table(spark, sf, "rating_arrivals").select(*R.RATING_COLUMNS)
    want = sorted(map(tuple, R.latest_ratings(ratings.union(arrivals)).select(*R.RATING_COLUMNS).collect()), key=repr)
    counted, count = [], type(ratings).count
    monkeypatch.setattr(type(ratings), "count", lambda df: counted.extend(df.inputFiles()) or count(df))
    monkeypatch.setattr(relational, "TASK_ROWS", 1000)
    merged = R.merge_current_ratings(spark, sf)
    assert {file.rpartition("/")[2] for file in counted} == {"ratings.parquet", "rating_arrivals.parquet"}
    assert merged.rdd.getNumPartitions() > 1
    assert sorted(map(tuple, merged.select(*R.RATING_COLUMNS).collect()), key=repr) == want
