"""Record parsing, key filters, alias merging and first-per-key dedupe."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cinecrate.functions import json_values as J
from cinecrate.operators import records
from cinecrate.plans import wiki as W


def _pages(spark, rows):
    return records.parse_records(spark.createDataFrame(rows, "pos bigint, record string"))


def test_parse_object_rejects_everything_but_one_object(spark):
    # Made-up records for this test, most of them deliberately malformed.
    rows = [(1, '{"a": 1}'), (2, '{"a": 1} x'), (3, '{"a": 1}}'), (4, '[1, 2]'), (5, '"text"'),
            (6, ''), (7, 'null'), (8, '{"a": '), (9, ' {"a": 1}\n'), (10, '{"a": 1, "a": 2}'),
            (11, '{"a": 1}, 0'), (12, '{"a": 1}]'), (13, '{}')]
    got = {r.pos: r.ok for r in _pages(spark, rows).select("pos", F.col("v").isNotNull().alias("ok")).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: False, 8: False,
                   9: True, 10: True, 11: False, 12: False, 13: True}


def test_repeated_key_keeps_last_value(spark):
    df = _pages(spark, [(1, '{"a": 1, "a": 2}')])
    assert df.select(F.expr(J.value_as_text(J.get_value("v", "a")))).first()[0] == "2"


def test_film_filter_tests_presence_not_value(spark):
    # Made-up page records for this test.
    rows = [
        (1, '{"Director": null, "imdb_link": "x/tt0000001/"}'),           # kept: null director
        (2, '{"Directed by": "A", "imdb_link": "x", "No. of episodes": null}'),  # series
        (3, '{"Directed by": "A"}'),                                        # no link
        (4, '{"director": "A", "imdb_link": "x"}'),                        # wrong case
        (5, '{"Directed by": "A", "imdb_link": null}'),                    # link present
    ]
    kept = sorted(r.pos for r in W.film_pages(_pages(spark, rows)).collect())
    assert kept == [1, 5]


def test_merge_aliases_last_alias_wins(spark):
    rows = [
        (1, '{"Director": "D", "imdb_link": "l", "Writer(s)": "A", "Story by": "B", "Written by": "C"}'),
        (2, '{"Director": "A", "Directed by": null, "imdb_link": "l"}'),
        (3, '{"Director": "D", "imdb_link": "l", "Released": "A", "Release Date": "B", "Release date": "C"}'),
        (4, '{"Director": "D", "imdb_link": "l", "Release date": "C", "Original release": "O"}'),
        (5, '{"Director": "D", "imdb_link": "l", "Productioncompanies ": ["X", "Y"]}'),
    ]
    merged = W.merged_film_records(_pages(spark, rows))
    out = {r.pos: r for r in merged.select(
        "pos", *[F.expr(J.value_as_text(f"element_at(m, {J.lit(k)})")).alias(k.replace(" ", "_"))
                 for k in ("Writer(s)", "Director", "Release date", "Production company(s)")]).collect()}
    assert out[1]["Writer(s)"] == "C"
    assert out[2]["Director"] is None
    assert out[3]["Release_date"] == "A"
    assert out[4]["Release_date"] == "O"
    assert out[5]["Production_company(s)"] == '["X","Y"]'
    keys = merged.filter("pos = 1").select(F.map_keys("m")).first()[0]
    assert "Story by" not in keys and "Written by" not in keys


def test_alt_titles_nested_only_when_present(spark):
    rows = [(1, '{"Director": "D", "imdb_link": "l", "French": "F", "Hangul": null}'),
            (2, '{"Director": "D", "imdb_link": "l"}')]
    merged = W.merged_film_records(_pages(spark, rows))
    got = {r.pos: r.alt for r in merged.select("pos", F.to_json("alt_titles").alias("alt")).collect()}
    assert got[2] is None
    assert got[1] is not None and '"French"' in got[1] and '"Hangul"' in got[1]


def test_first_per_key_keeps_lowest_pos_null_group_included(spark):
    df = spark.createDataFrame([(5, "a", "x"), (3, "a", "y"), (7, None, "z"), (4, None, "w"), (9, "b", "v")],
                               "pos bigint, k string, payload string")
    got = sorted((r.pos, r.k, r.payload) for r in records.first_per_key(df, "k", "pos").collect())
    assert got == [(3, "a", "y"), (4, None, "w"), (9, "b", "v")]


def test_flatten_text_and_lists(spark):
    df = _pages(spark, [(1, '{"a": ["x", "y"], "b": "s", "c": null, "d": 5}')])
    r = df.select(*[F.expr(J.flatten_text(J.get_value("v", k))).alias(k) for k in "abcd"],
                  F.expr(J.text_list(J.get_value("v", "b"))).alias("lb"),
                  F.expr(J.text_list(J.get_value("v", "a"))).alias("la")).first()
    assert (r.a, r.b, r.c, r.d) == ("x y", "s", None, "5")
    assert r.lb == ["s"] and r.la == ["x", "y"]


def test_small_filters(spark):
    import datetime as dt
    from cinecrate.operators import filters
    df = spark.createDataFrame([(1, "a", "a", dt.date(2000, 1, 1)), (2, "", None, None), (3, None, "b", dt.date(1960, 1, 1))],
                               "i int, s string, t string, d date")
    ids = lambda frame: sorted(r.i for r in frame.collect())
    assert ids(filters.filter_not_null(df, "s")) == [1, 2]
    assert ids(filters.filter_missing(df, "s")) == [3]
    assert ids(filters.filter_missing(df, "s", blank=True)) == [2, 3]
    assert ids(filters.filter_outside_domain(df, "s", ["a"])) == [2, 3]
    assert ids(filters.filter_mismatch(df, "s", "t")) == [2, 3]
    assert ids(filters.filter_range(df, {"d": (dt.date(1965, 1, 1), None)})) == [1]
    assert ids(filters.filter_equals(df, "s", "a", drop=False)) == [1]
    assert filters.row_count(df).first().rows == 3
    assert dict(map(tuple, filters.type_profile(df).collect()))["d"] == "date"
    v = _pages(spark, [(1, '{"a": "x"}'), (2, '{"a": ["x"]}'), (3, '{"a": null}'), (4, '{}')])
    v = v.select("pos", F.expr(J.get_value("v", "a")).alias("a"))
    assert [r.pos for r in filters.filter_non_string(v, "a").collect()] == [2]


_scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), st.text(max_size=5),
                     st.floats(allow_nan=False, allow_infinity=False, width=32))
_values = st.recursive(_scalars, lambda inner: st.lists(inner, max_size=3)
                       | st.dictionaries(st.text(max_size=4), inner, max_size=3), max_leaves=6)
_objects = st.dictionaries(st.text(max_size=6), _values, max_size=5)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(_objects, st.sampled_from(["", "cut", "tail", "array", "space"])), min_size=1, max_size=40))
def test_parse_object_agrees_with_python_json(spark, cases):
    import json
    texts = []
    for obj, change in cases:
        text = json.dumps(obj, ensure_ascii=bool(len(texts) % 2))
        if change == "cut":
            text = text[: max(1, len(text) // 2)]
        elif change == "tail":
            text += " x"
        elif change == "array":
            text = f"[{text}]"
        elif change == "space":
            text = f" \n{text}\t "
        texts.append(text)
    got = {r.pos: r.keys for r in _pages(spark, list(enumerate(texts))).select(
        "pos", F.map_keys(F.expr("try_variant_get(v, '$', 'map<string,variant>')")).alias("keys")).collect()}
    for i, text in enumerate(texts):
        try:
            value = json.loads(text)
        except ValueError:
            value = None
        if isinstance(value, dict):
            assert got[i] is not None and sorted(got[i]) == sorted(value), text
        else:
            assert got[i] is None, text
