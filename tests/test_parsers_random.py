"""The Spark parsers agree with Python regular expressions on random texts."""

import math

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cinecrate.functions import parsers as P

from .test_clean_wiki_bruteforce import _py_date, _py_minutes
from .test_jobs_without_sql import _py_money

PIECES = ["$", "US$", "£", "1", "2", "12", "3.5", "4.500", ",", ".", " ", " ", "-", "–", "—", "million",
          "Million", "millon", "billion", "billon", "[1]", "(est.)", "x", "h", "hour", "hours", "min",
          "minutes", "m", "July", "January", "14", "1997", "/", ", ", "2003-02-18", "99", "30"]

texts = st.lists(st.lists(st.sampled_from(PIECES), min_size=0, max_size=8).map("".join),
                 min_size=1, max_size=60)


def _same(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b))


@settings(max_examples=8, deadline=None)
@given(texts)
def test_parsers_agree_with_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select("i", F.expr(P.parse_money("t")).alias("box"),
                     F.expr(P.parse_money("t", True)).alias("budget"),
                     F.expr(P.parse_release_date("t")).alias("date"),
                     F.expr(P.parse_minutes("t")).alias("minutes")).collect()
    for r in rows:
        text = values[r.i]
        assert _same(r.box, _py_money(text, False)), (text, r.box)
        assert _same(r.budget, _py_money(text, True)), (text, r.budget)
        assert r.date == _py_date(text), (text, r.date)
        assert r.minutes == _py_minutes(text), (text, r.minutes)
