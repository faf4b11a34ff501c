"""Money, date and running-time parsing on hand-written texts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinecrate.functions import parsers as P

MONEY = [
    ("$21.5 million", 21_500_000.0, 21_500_000.0),
    ("$ 1.5 Billion", 1_500_000_000.0, 1_500_000_000.0),
    ("$3 millon", 3_000_000.0, 3_000_000.0),
    ("$12,345,678", 12_345_678.0, 12_345_678.0),
    ("$1,234.56", 1234.0, 1234.0),
    ("$6 million (US)", 6_000_000.0, 6_000_000.0),
    ("$10–12 million", 12_000_000.0, 12_000_000.0),
    ("$10–$12 million", 12_000_000.0, 12_000_000.0),
    ("$3 million (re-release)", 3_000_000.0, 3_000_000.0),
    ("$5 million (1998-99)", None, None),
    ("$5[1] million", None, 5_000_000.0),
    ("HK$4 million", 4_000_000.0, 4_000_000.0),
    ("$1,234 million", None, None),
    ("$1,234,567 million", 1234.0, 1234.0),
    ("$4.500", 4.5, 4.5),
    ("$4.500.000", None, None),
    ("$750", None, None),
    ("£3 million", None, None),
    ("N/A", None, None),
    ("$8.2 million", 8.2 * 10**6, 8.2 * 10**6),
    ("$7 million", 7_000_000.0, 7_000_000.0),
    ("", None, None),
    (None, None, None),
]

DATES = [
    ("July 14, 1997", dt.date(1997, 7, 14)),
    ("1997-07-14", dt.date(1997, 7, 14)),
    ("1997/07/14", dt.date(1997, 7, 14)),
    ("July 1997", dt.date(1997, 7, 1)),
    ("14 July 1997", dt.date(1997, 7, 1)),
    ("1997", dt.date(1997, 1, 1)),
    ("July 4, 1997", dt.date(1997, 1, 1)),
    ("1997-07-04", dt.date(1997, 1, 1)),
    ("JULY 14, 1997", dt.date(1997, 1, 1)),
    ("1996 (festival) July 14, 1997", dt.date(1996, 1, 1)),
    ("February 30, 1997", None),
    ("TBA", None),
    ("July 14, 1997", dt.date(1997, 7, 14)),
    (None, None),
]

DURATIONS = [
    ("102 minutes", 102.0), ("1 hour 42 minutes", 102.0), ("1h 42min", 102.0),
    ("2 hours", 120.0), ("1 hour, 42 minutes", 60.0), ("1.5 hours", 300.0),
    ("90–100 minutes", 100.0), ("95 min 110 min", 95.0), ("unknown", 0.0),
    ("102 Minutes", 0.0), ("", 0.0), (None, None),
]


def _one_col(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")


@pytest.mark.parametrize("cite", [False, True])
def test_money(spark, cite):
    df = _one_col(spark, [m[0] for m in MONEY])
    got = dict(df.select("i", F.expr(P.parse_money("t", cite)).alias("v")).collect())
    for i, (text, box_office, budget) in enumerate(MONEY):
        want = budget if cite else box_office
        assert got[i] == want, (text, got[i], want)


def test_dates(spark):
    df = _one_col(spark, [d[0] for d in DATES])
    got = dict(df.select("i", F.expr(P.parse_release_date("t")).alias("v")).collect())
    for i, (text, want) in enumerate(DATES):
        assert got[i] == want, (text, got[i], want)


def test_durations(spark):
    df = _one_col(spark, [d[0] for d in DURATIONS])
    got = dict(df.select("i", F.expr(P.parse_minutes("t")).alias("v")).collect())
    for i, (text, want) in enumerate(DURATIONS):
        assert got[i] == want, (text, got[i], want)


def test_imdb_id_and_epoch(spark):
    df = spark.createDataFrame([("/title/tt12345678/", 0), ("/name/nm1/", 86_400), (None, None)],
                               "link string, ts bigint")
    rows = df.select(F.expr(P.extract_imdb_id("link")).alias("id"),
                     F.expr(P.epoch_to_timestamp("ts")).alias("t")).collect()
    assert [r.id for r in rows] == ["tt1234567", None, None]
    assert [r.t for r in rows] == [dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 2), None]


def test_epoch_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(0,)], "ts bigint")
        assert df.select(F.expr(P.epoch_to_timestamp("ts"))).first()[0] == dt.datetime(1970, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
