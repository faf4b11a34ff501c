"""Files read in many small splits give what a plain reader gives."""

import csv
import io
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from cinecrate.sources import readers

SPLITS = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "1"}


@pytest.fixture
def small_splits(spark):
    """Splits of 97 bytes, so that they begin anywhere: in strings, quotes and nested objects."""
    for key, value in SPLITS.items():
        spark.conf.set(key, value)
    yield
    for key in SPLITS:
        spark.conf.unset(key)


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return folder


def made_up_objects(n):
    """Made-up pages whose texts hold brackets, braces, quotes, backslashes and line breaks."""
    draw = random.Random(3)
    bits = ["{", "}", "[", "]", '"', "\\", "\n", ",", ":", "é", "a b", "\\\"}", "映"]

    def value(depth):
        kind = draw.randrange(6 if depth < 3 else 3)
        if kind < 3:
            return [None, 2.5, True][kind] if draw.random() < 0.3 else "".join(draw.choices(bits, k=draw.randrange(9)))
        return [value(depth + 1) for _ in range(3)] if kind == 3 else {f"k{i}": value(depth + 1) for i in range(draw.randrange(4))}
    return [{f"{k}": value(0) for k in range(draw.randrange(5))} for _ in range(n)]


@pytest.mark.parametrize("indent", [None, 1])
def test_json_array_in_splits(spark, small_splits, scratch, indent):
    pages = made_up_objects(60)
    path = write(f"{scratch}/a", "x.json", json.dumps(pages, ensure_ascii=False, indent=indent))
    table = readers.read_json_array(spark, path)
    rows = table.select("pos", "record", F.to_json("v").alias("v")).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(60))
    assert [json.loads(r.record) for r in rows] == pages == [json.loads(r.v) for r in rows]


def test_wrong_json_arrays_fail(spark, scratch):
    good = '[{"a": "x}"}, {"b": {"c": [1]}}]'
    wrong = [good[:-1], good[:-2], good + "}", good.replace("}, {", "} {"), good.replace("}, {", "}}, {"),
             good.replace("}, {", "}, 1, {"), "", "{}", "[1]"]
    for k, text in enumerate(wrong):
        with pytest.raises(Exception, match="not a JSON array"):
            readers.read_json_array(spark, write(f"{scratch}/w{k}", "x.json", text)).collect()
    for k, (text, n) in enumerate([(good, 2), (f" {good}\n", 2), ("[]", 0), ("[ ]\n", 0), ("[{}]", 1)]):
        assert readers.read_json_array(spark, write(f"{scratch}/g{k}", "x.json", text)).count() == n
