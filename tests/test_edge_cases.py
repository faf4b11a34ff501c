"""Small inputs, made up for these tests, that once gave wrong answers or failed."""

import json

import pytest
from pyspark.sql import functions as F

from cinecrate.operators import profile
from cinecrate.plans import metadata, streams, wiki
from cinecrate.sources import readers, sinks
from tests.conftest import data_dir


def test_histogram_of_one_value(spark):
    rows = profile.histogram(spark.createDataFrame([(3.5,), (3.5,)], "x double"), "x", 10).orderBy("bin").collect()
    assert [r.rows for r in rows] == [2] + [0] * 9


def test_numbers_with_a_trailing_line_break_are_not_numbers(spark):
    frame = spark.createDataFrame([("862",), ("862\n",)], "id string")
    assert [r[0] for r in frame.select(F.regexp_like("id", F.lit(metadata.WHOLE_NUMBER))).collect()] == [True, False]


def test_streams_read_tables_stored_as_folders(spark, scratch):
    ratings = readers.read_table(spark, data_dir("sf0.001"), "ratings")
    ratings.repartition(3).write.parquet(f"{scratch}/ratings.parquet")
    assert streams.ratings_stream_load(spark, scratch).exceptAll(ratings).count() == 0
    assert streams.ratings_stream_load(spark, scratch).count() == ratings.count()
    assert streams.rating_counts_stream(spark, scratch).count() > 0


def test_page_lines_keep_their_order_over_splits(spark, scratch):
    lines = [json.dumps({"n": i, "x": "y" * (i % 300)}) for i in range(20_000)]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/pages")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        rows = readers.read_json_lines(spark, f"{scratch}/pages")
        assert [r.record for r in rows.orderBy("pos").collect()] == lines
        assert rows.select("pos").distinct().count() == len(lines)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_failed_replacement_leaves_the_old_table(spark, scratch):
    sinks.replace_table(spark.range(5), f"{scratch}/t")
    with pytest.raises(Exception, match="broken"):
        sinks.replace_table(spark.range(5).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_non_string_values_match_plain_python(spark, folder):
    tables = data_dir(folder)
    pages = {r.pos: r.record for r in readers.read_table(spark, tables, "wiki_movies").collect()}
    wanted = set()
    for row in wiki.valid_pages(spark, tables).collect():
        page = json.loads(pages[row.pos])
        for field in ("Box office", "Budget", "Release date", "Running time"):
            value = page.get(field)
            if value is not None and not isinstance(value, str):
                kind = {bool: "boolean", list: "array", dict: "object"}.get(type(value), "number")
                wanted.add((row.pos, field, kind, json.dumps(value, ensure_ascii=False, separators=(",", ":"))))
    assert wanted and set(map(tuple, wiki.wiki_non_string_values(spark, tables).collect())) == wanted
