"""Jobs whose results are checked against brute force, exact values or invariants."""

import json
import math
import re
from collections import Counter

import duckdb
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cinecrate.operators import profile
from cinecrate.operators.records import parse_records
from cinecrate.plans import metadata as M
from cinecrate.plans import movies as MV
from cinecrate.plans import ratings as R
from cinecrate.plans import wiki as W

from .conftest import data_dir

SCALED = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
GROUPED = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"


def _py_money(text, cite):
    text = re.sub(r"\$.*[-—–](?![a-z])", "$", text)
    if cite:
        text = re.sub(r"\[\d+\]\s*", "", text)
    m = re.search(f"({SCALED}|{GROUPED})", text, flags=re.I)
    if not m:
        return None
    amount = m.group(1)
    scaled = re.match(r"\$\s*(\d+\.?\d*)\s*([mb])illi?on", amount, flags=re.I)
    if scaled:
        return float(scaled.group(1)) * (1e6 if scaled.group(2).lower() == "m" else 1e9)
    digits = re.sub(r"[\$\s,]", "", amount)
    return None if digits.count(".") > 1 else float(digits)


def _records(sf):
    out = {}
    for pos, rec in duckdb.connect().execute(f"SELECT pos, record FROM '{sf}/wiki_movies.parquet'").fetchall():
        try:
            value = json.loads(rec)
        except ValueError:
            continue
        if isinstance(value, dict):
            out[pos] = value
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("field,job,col,cite", [("Box office", W.parse_box_office, "box_office", False),
                                                ("Budget", W.parse_budget, "budget", True)])
def test_money_matches_python_regex(spark, tables, field, job, col, cite):
    sf = data_dir(tables)
    want = {}
    for pos, rec in _records(sf).items():
        if rec.get(field) is not None:
            text = " ".join(rec[field]) if isinstance(rec[field], list) else rec[field]
            want[pos] = (text, _py_money(text, cite))
    got = {r.pos: (r.raw, r[col]) for r in job(spark, sf).collect()}
    assert got.keys() == want.keys()
    for pos, (text, value) in want.items():
        assert got[pos][0] == text
        assert (value is None and got[pos][1] is None) or math.isclose(got[pos][1], value), (text, got[pos])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_approximate_per_film_stats_within_bounds(spark, tables):
    sf = data_dir(tables)
    con = duckdb.connect()
    exact_users = dict(con.execute(
        f"SELECT movieId, count(DISTINCT userId) FROM '{sf}/ratings.parquet' WHERE movieId IS NOT NULL GROUP BY 1").fetchall())
    got = {r.movieId: r.users for r in R.approx_distinct_raters(spark, sf).collect()}
    assert got.keys() == exact_users.keys()
    errors = [abs(got[k] - v) / v if v else float(got[k] != 0) for k, v in exact_users.items()]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)

    values = {}
    for m, r in con.execute(f"SELECT movieId, rating FROM '{sf}/ratings.parquet' "
                            "WHERE movieId IS NOT NULL AND rating IS NOT NULL").fetchall():
        values.setdefault(m, []).append(r)
    medians = {r.movieId: r for r in R.approx_median_rating(spark, sf).collect()}
    assert medians.keys() == values.keys()
    for m, vs in values.items():
        vs.sort()
        n = len(vs)
        assert medians[m].n == n
        ranks = [i + 1 for i, x in enumerate(vs) if x == medians[m].median_rating]
        # Within 1% of n of the middle rank; at least one rank of slack, so
        # that tiny films (where no rank lies that close) accept the median.
        assert ranks and any(abs(r - 0.5 * n) <= max(0.01 * n, 1) for r in ranks), (m, medians[m])


def test_late_arrivals_match_brute_force(spark):
    # Made-up deliveries for this test: (timestamp, arrived_at); some share a second, some are impossible.
    times = [(100, 100), (90, 500), (7000, 7000), (60, 7000), (6999, 7001), (0, 7002), (None, 7003),
             (99_999, 7004), (100, 7005), (20_000, 20_000), (7000, 20_001)]
    rows = [(i, 1, 1, ts, at) for i, (ts, at) in enumerate(times)]
    df = spark.createDataFrame(rows, "arrival_id bigint, userId bigint, movieId bigint, timestamp bigint, arrived_at bigint")
    got = {(r.arrival_id, r.newest_before, r.lateness) for r in R.late_arrivals(df, lateness=10, span=1000).collect()}
    possible = [(i, ts, at) for i, (ts, at) in enumerate(times) if ts and ts <= at]
    want = set()
    for i, ts, at in possible:
        newest = max((t for _, t, a in possible if a < at), default=None)
        if newest is not None and newest - ts >= 10:
            want.add((i, newest, newest - ts))
    assert got == want and len(want) == 4


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3), st.sampled_from([None, 1.0, 2.5, 5.0]),
                          st.sampled_from([None, 10, 20, 30])), min_size=1, max_size=30),
       st.integers(1, 29))
def test_latest_ratings_merge_is_order_independent(spark, rows, cut):
    schema = "userId bigint, movieId bigint, rating double, timestamp bigint"
    whole = spark.createDataFrame(rows, schema)
    first = R.latest_ratings(spark.createDataFrame(rows[:cut] or [], schema))
    merged = R.merge_latest(first, spark.createDataFrame(rows[cut:] or [], schema))
    assert Counter(map(tuple, merged.collect())) == Counter(map(tuple, R.latest_ratings(whole.repartition(3)).collect()))


def test_sample_is_exact_reproducible_and_distinct(spark):
    sf = data_dir("odd")
    a = [tuple(r) for r in M.metadata_sample(spark, sf).collect()]
    b = [tuple(r) for r in M.metadata_sample(spark, sf).collect()]
    c = [tuple(r) for r in M.metadata_sample(spark, sf, seed=7).collect()]
    assert len(a) == 5 and sorted(a) == sorted(b) and sorted(a) != sorted(c)
    df = spark.range(3).select(F.col("id"))
    assert profile.sample_rows(df, 5, 1, F.col("id")).count() == 3


def test_movies_table_shape_and_pairs(spark):
    sf = data_dir("sf0.001")
    movies = MV.build_movies(spark, sf)
    assert len(movies.columns) == 31 and movies.columns[:3] == ["imdb_id", "kaggle_id", "title"]
    match = MV.page_metadata_match(spark, sf).first()
    assert movies.count() == match.pairs
    without = MV.build_movies_without_outliers(spark, sf).count()
    assert without == match.pairs - MV.release_date_outliers(spark, sf).count()


def test_fallback_rule(spark):
    from cinecrate.operators.relational import fallback_value
    df = spark.createDataFrame([(5.0, 9.0), (0.0, 9.0), (0.0, None), (None, 9.0)], "k double, w double")
    got = [r.v for r in df.select(fallback_value(F.col("k"), F.col("w")).alias("v")).collect()]
    assert got == [5.0, 9.0, None, None]


def test_rating_counts_per_film_add_up(spark):
    sf = data_dir("sf0.001")
    table = MV.movies_with_ratings(spark, sf)
    labels = [c for c in table.columns if c.startswith("rating_")]
    assert labels == sorted(labels, key=lambda c: float(c[len("rating_"):]))
    per_film = {r.kaggle_id: sum(r[c] for c in labels) for r in table.collect()}
    con = duckdb.connect()
    want = dict(con.execute(f"SELECT movieId, count(userId) FROM '{sf}/ratings.parquet' "
                            "WHERE rating IS NOT NULL GROUP BY 1").fetchall())
    for film, total in per_film.items():
        assert total == want.get(film, 0)


def test_sparse_columns_boundary(spark):
    from cinecrate.operators.relational import drop_sparse_columns
    rows = [(i, None if i < 8 else 1, None if i < 9 else 1) for i in range(10)]
    df = spark.createDataFrame(rows, "id int, eight_null int, nine_null int")
    _, kept = drop_sparse_columns(df, 0.9)
    assert kept == ["id", "eight_null"]


def test_constant_columns_cases(spark):
    df = spark.createDataFrame([(1, None, 1, "a"), (1, None, None, "a ")], "a int, b int, c int, d string")
    got = {r.column_name: r.value for r in profile.constant_columns(df).collect()}
    assert got == {"a": "1", "b": None}


@pytest.mark.parametrize("limit", [100_000, 3])
def test_exact_quantiles_match_numpy(spark, monkeypatch, limit):
    import numpy as np
    monkeypatch.setattr(profile, "BRACKET_LIMIT", limit)
    monkeypatch.setattr(profile, "SKETCH_ACCURACY", 50)
    rng = np.random.default_rng(3)
    data = np.concatenate([rng.normal(size=3000).round(3), np.full(500, 1.5), rng.integers(0, 5, 400)])
    df = spark.createDataFrame([(float(x),) for x in data], "x double").repartition(5)
    got = profile.exact_quantiles(df, [0.25, 0.5, 0.75], len(data))
    want = np.quantile(data, [0.25, 0.5, 0.75])
    assert np.allclose(got, want, rtol=0, atol=1e-12), (got, want)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_money_coverage_and_leftovers_match_python_regex(spark, tables):
    sf = data_dir(tables)
    texts = {}
    for pos, rec in _records(sf).items():
        for field in ("Box office", "Budget"):
            if rec.get(field) is not None:
                value = rec[field]
                texts[(pos, field)] = " ".join(value) if isinstance(value, list) else value
    scaled = {k: bool(re.search(SCALED, t, re.I)) for k, t in texts.items()}
    grouped = {k: bool(re.search(GROUPED, t, re.I)) for k, t in texts.items()}
    cov = {r.field: tuple(r)[1:] for r in W.money_form_coverage(spark, sf).collect()}
    for field in ("Box office", "Budget"):
        keys = [k for k in texts if k[1] == field]
        assert cov[field] == (len(keys), sum(scaled[k] for k in keys), sum(grouped[k] for k in keys),
                              sum(not scaled[k] and not grouped[k] for k in keys))
    leftovers = {(r.pos, r.field): r.text for r in W.money_unmatched(spark, sf).collect()}
    assert leftovers == {k: t for k, t in texts.items() if not scaled[k] and not grouped[k]}


def test_clean_wiki_agrees_with_the_verified_jobs(spark):
    sf = data_dir("sf0.001")
    clean = {r.pos: r for r in W.clean_wiki(spark, sf).collect()}
    valid = {r.pos: r.imdb_id for r in W.valid_pages(spark, sf).collect()}
    assert {p: r.imdb_id for p, r in clean.items()} == valid
    box = {r.pos: r.box_office for r in W.parse_box_office(spark, sf).collect()}
    budget = {r.pos: r.budget for r in W.parse_budget(spark, sf).collect()}
    for pos, row in clean.items():
        assert row.box_office == box.get(pos) and row.budget == budget.get(pos)
    sparse = {r.column_name: r for r in W.wiki_sparse_columns(spark, sf).collect()}
    assert all(r.kept == (10 * r.nulls < 9 * len(valid)) for r in sparse.values())
    kept = {c for c, r in sparse.items() if r.kept}
    raw_parsed = {"Box office", "Budget", "Release date", "Running time"}
    assert (kept - raw_parsed) <= set(clean[next(iter(clean))].asDict())


def test_reconcile_and_comparisons_follow_the_pairs(spark):
    sf = data_dir("sf0.001")
    pairs = MV.reconcile_zero_fallback(spark, sf).collect()
    for r in pairs:
        for kaggle, wiki, out in (("runtime_kaggle", "runtime_wiki", "runtime"),
                                  ("budget_kaggle", "budget_wiki", "budget"),
                                  ("revenue_kaggle", "revenue_wiki", "revenue")):
            want = r[wiki] if r[kaggle] == 0 else r[kaggle]
            assert r[out] == want
    runtime = Counter({(r.runtime_kaggle, r.runtime_wiki): r.rows for r in MV.compare_runtime_sources(spark, sf).collect()})
    assert runtime == Counter((r.runtime_kaggle or 0.0, r.runtime_wiki or 0.0) for r in pairs)
    money = Counter({(r.measure, r.kaggle, r.wiki): r.rows for r in MV.compare_money_sources(spark, sf).collect()})
    want = Counter()
    for r in pairs:
        want[("budget", float(r.budget_kaggle or 0), r.budget_wiki or 0.0)] += 1
        want[("revenue", r.revenue_kaggle or 0.0, r.revenue_wiki or 0.0)] += 1
    assert money == want
    outliers = MV.release_date_outliers(spark, sf).collect()
    import datetime as dt
    assert all(r.release_date_wiki > dt.date(1996, 1, 1) and r.release_date_kaggle < dt.date(1965, 1, 1)
               for r in outliers)


def test_typed_pages_agree_with_clean_wiki(spark):
    import json as _json
    sf = data_dir("sf0.01")
    typed = {r.pos: r for r in W.typed_pages(W.load_pages(spark, sf)).collect()}
    clean = {r.pos: r.asDict() for r in W.clean_wiki(spark, sf).collect()}
    assert typed.keys() == clean.keys()
    for pos, row in typed.items():
        c = clean[pos]
        assert (row.url, row.title, row.imdb_id) == (c.get("url"), c.get("title"), c["imdb_id"])
        for key, name in W.PAGE_LIST_KEYS.items():
            text = c.get(key)
            want = None if text is None else (_json.loads(text) if text.startswith("[") else [text])
            assert row[name] == want, (pos, key)
        for name in ("box_office", "budget", "release_date", "running_time"):
            assert row[name] == c[name], (pos, name)


def test_distributor_results_match_plain_python(spark):
    sf = data_dir("sf0.001")
    movies = MV.build_movies_table(W.load_pages(spark, sf), M.load_metadata(spark, sf)).collect()
    ratings = spark.read.parquet(f"{sf}/ratings.parquet").collect()
    films, ids = {}, {}
    for m in movies:
        for name in set(m.distributor or []):
            revenues = films.setdefault(name, {}).setdefault(m.imdb_id, [])
            revenues += [] if m.revenue is None else [m.revenue]
            ids.setdefault(name, set()).add(m.kaggle_id)
    got = {r.distributor: r for r in MV.distributor_results(spark, sf).collect()}
    assert got.keys() == films.keys()
    for name, row in got.items():
        own = [r.rating for r in ratings if r.movieId in ids[name]]
        known = [x for x in own if x is not None]
        revenues = [max(r) for r in films[name].values() if r]
        assert (row.films, row.ratings) == (len(films[name]), len(own))
        assert row.mean_rating == (pytest.approx(sum(known) / len(known)) if known else None)
        assert row.revenue == (pytest.approx(sum(revenues)) if revenues else None)


def test_movies_table_fails_on_unmatched_metadata_that_does_not_type(spark):
    sf = data_dir("sf0.001")
    metadata = M.load_metadata(spark, sf)
    # A made-up row for this test: no page has its id, and its budget is no number.
    bad = metadata.filter("adult = 'False'").limit(1).withColumns({"imdb_id": F.lit("none"), "budget": F.lit("many")})
    with pytest.raises(Exception, match="budget does not type"):
        MV.build_movies_table(W.load_pages(spark, sf), metadata.union(bad))


def test_page_values_in_the_movies_table_are_text(spark):
    sf = data_dir("sf0.001")
    lists = {r.imdb_id: r for r in MV.build_movies_table(W.load_pages(spark, sf), M.load_metadata(spark, sf)).collect()}
    for row in MV.build_movies(spark, sf).collect():
        for name in MV.LIST_COLUMNS:
            want = lists[row.imdb_id][name]
            if row[name] is None:
                assert want is None
            elif row[name].startswith("["):
                assert json.loads(row[name]) == want
            else:
                assert [row[name]] == want


def test_pages_whose_keys_differ_only_in_case_keep_both(spark):
    # Made-up pages for this test.
    record = json.dumps({"Director": "A", "imdb_link": "tt0000001", "title": "small", "Title": "large"})
    pages = parse_records(spark.createDataFrame([(1, record), (2, '{"a":1},0]')], "pos long, record string"))
    row = W.clean_pages(pages).collect()
    assert len(row) == 1 and {row[0]["Title"], row[0]["title_2"]} == {"small", "large"}
    assert [r.pos for r in W.parse_failures(pages).collect()] == [2]
