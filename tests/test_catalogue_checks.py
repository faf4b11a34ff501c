"""Replacing, refreshing and auditing tables, and the reports on texts, types and competing sources."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from cinecrate.plans import metadata, movies, wiki
from cinecrate.plans.ratings import RATING_COLUMNS
from cinecrate.sources import sinks
from cinecrate.sources.readers import read_table

from .conftest import data_dir

RATINGS = "userId long, movieId long, rating double, timestamp long"


def test_readers_find_a_complete_table_wherever_a_run_stops(spark, scratch):
    target = f"{scratch}/t"
    with pytest.raises(FileNotFoundError):
        sinks.read_published(spark, target)
    old = spark.range(10)
    assert sinks.publish_table(old, target).rows == 10
    with pytest.raises(Exception, match="stopped"):  # some files are written before one task fails
        sinks.publish_table(spark.range(0, 100, 1, 4).withColumn("x", F.expr("if(id = 99, raise_error('stopped'), id)")), target)
    assert sinks.read_published(spark, target).count() == 10
    sinks.publish_table(sinks.read_published(spark, target).filter("id < 3"), target)  # computed from itself
    assert sinks.read_published(spark, target).count() == 3


def test_left_over_texts_by_shape(spark):
    tables = data_dir("sf0.001")
    want = defaultdict(set)
    for field, job in (("Box office", wiki.parse_box_office), ("Budget", wiki.parse_budget), ("Release date", wiki.parse_release_date)):
        for r in job(spark, tables).collect():
            if r[2] is None:
                want[field].add((r.pos, r.raw))
    want["Running time"] = {(r.pos, r.text) for r in wiki.running_time_unmatched(spark, tables).collect()}

    def shape(text):
        text = re.sub(r"[^\W\d_]+", "a", text)
        return re.sub(r"\s+", " ", re.sub(r"[0-9]+", "9", text))

    counts = Counter((field, shape(text)) for field, texts in want.items() for _, text in texts)
    got = wiki.unparsed_text_shapes(spark, tables).collect()
    totals = Counter()
    for r in got:
        totals[r.field, r["shape"]] += r.texts
        assert shape(r.example) == r["shape"] and r.status in ("unmatched", "invalid")
    assert totals == counts


def test_grid_counts_every_pair(spark):
    pairs = [("a", float(x % 50), float(x * x % 97 - 3)) for x in range(500)] + [("b", 0.0, 7.0)] * 3
    rows = movies.grid(spark.createDataFrame(pairs, "measure string, kaggle double, wiki double"), ("a", "b", "c")).collect()
    assert len(rows) == 363 and Counter({m: sum(r.rows for r in rows if r.measure == m) for m in "abc"}) == Counter(a=500, b=3, c=0)
    for side, at in (("kaggle", 1), ("wiki", 2)):
        for m in "ab":
            upto = {r[f"{side}_bin"]: r[f"{side}_upto"] for r in rows if r.measure == m}
            above = [p[at] for p in pairs if p[0] == m and p[at] > 0]
            assert upto[0] == 0 and upto[10] == (max(above) if above else None)
            for k in range(1, 10) if above else ():
                assert upto[k] in above and sum(x < upto[k] for x in above) <= (k / 10 + 0.01) * len(above)
                assert sum(x <= upto[k] for x in above) >= (k / 10 - 0.01) * len(above)
            for k in range(11):
                lower = upto[k - 1] if k else float("-inf")
                expected = sum(1 for p in pairs if p[0] == m and upto[k] is not None and lower < p[at] <= upto[k])
                assert sum(r.rows for r in rows if r.measure == m and r[f"{side}_bin"] == k) == expected
    assert {r.wiki_upto for r in rows if r.measure == "c"} == {0.0, None}


def test_numbers_beyond_64_bits_fail_instead_of_becoming_null(spark):
    row = {c: None for c in metadata.METADATA_COLUMNS} | {"id": "9" * 25, "adult": "False", "budget": "0"}
    schema = ", ".join(f"{c} string" for c in metadata.METADATA_COLUMNS)
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="metadata column id does not type"):
            metadata.type_metadata(spark.createDataFrame([row], schema)).collect()
        fine = metadata.type_metadata(spark.createDataFrame([row | {"id": str(2**63 - 1)}], schema)).first()
        assert fine.id == 2**63 - 1
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def test_a_page_key_named_like_a_parsed_column_keeps_its_own(spark):
    """Made-up pages that hold 'budget', but 'Budget' on too few of them to be kept."""
    rows = [(k, f'{{"Director": "D", "imdb_link": "tt{k:07}", "budget": "$5"}}') for k in range(30)]
    table = wiki.clean_pages(wiki.records.parse_records(spark.createDataFrame(rows, "pos long, record string")))
    assert len({c.lower() for c in table.columns}) == len(table.columns)
    assert table.count() == 30
