"""The cleaned page table against a plain-Python version of the same rules."""

import datetime as dt
import json
import math
import re

import duckdb
import pytest

from cinecrate.plans import wiki as W

from .conftest import data_dir
from .test_jobs_without_sql import _py_money

MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
FORMS = [rf"(?:{MONTHS})\s[123]\d,\s\d{{4}}", r"\d{4}.[01]\d.[123]\d", rf"(?:{MONTHS})\s\d{{4}}", r"\d{4}"]


def _py_date(text):
    m = re.search("(" + "|".join(FORMS) + ")", text)
    if not m:
        return None
    s = m.group(1)
    try:
        if re.fullmatch(FORMS[0], s):
            return dt.datetime.strptime(re.sub(r"\s", " ", s), "%B %d, %Y").date()
        if re.fullmatch(FORMS[1], s):
            return dt.date(int(s[0:4]), int(s[5:7]), int(s[8:10]))
        if re.fullmatch(FORMS[2], s):
            return dt.datetime.strptime("1 " + re.sub(r"\s", " ", s), "%d %B %Y").date()
        return dt.date(int(s), 1, 1)
    except ValueError:
        return None


def _py_minutes(text):
    m = re.search(r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m", text)
    groups = [float(g) if g else 0.0 for g in (m.groups() if m else (None, None, None))]
    return groups[2] if groups[2] != 0 else groups[0] * 60 + groups[1]


def _flat(value):
    return " ".join(value) if isinstance(value, list) else value


def _text(value):
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _brute_clean(sf):
    rows = duckdb.connect().execute(f"SELECT pos, record FROM '{sf}/wiki_movies.parquet' ORDER BY pos").fetchall()
    films = []
    for pos, rec in rows:
        try:
            d = json.loads(rec)
        except ValueError:
            continue
        if not isinstance(d, dict):
            continue
        if ("Director" in d or "Directed by" in d) and "imdb_link" in d and "No. of episodes" not in d:
            films.append((pos, d))
    cleaned, seen, held = {}, set(), {"imdb_id"} if films else set()
    for pos, d in films:
        d = dict(d)
        alt = {k: d.pop(k) for k in W.ALT_TITLE_KEYS if k in d}
        if alt:
            d["alt_titles"] = alt
        for target, aliases in W.ALIAS_RULES:
            for name in [*aliases, target]:
                if name in d:
                    value = d[name]
                    for other in [*aliases, target]:
                        d.pop(other, None)
                    d[target] = value
                    break
        held |= d.keys()
        link = d.get("imdb_link")
        m = re.search(r"tt[0-9]{7}", link) if isinstance(link, str) else None
        imdb_id = m.group(0) if m else None
        if imdb_id in seen:
            continue
        seen.add(imdb_id)
        d["imdb_id"] = imdb_id
        cleaned[pos] = d
    n = len(cleaned)
    nulls = {k: sum(d.get(k) is None for d in cleaned.values()) for k in held}
    return cleaned, {k: (missing, 10 * missing < 9 * n) for k, missing in nulls.items()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_clean_wiki_matches_plain_python(spark, tables):
    sf = data_dir(tables)
    cleaned, decisions = _brute_clean(sf)
    kept = {k for k, (_, keep) in decisions.items() if keep}
    got = {r.pos: r.asDict() for r in W.clean_wiki(spark, sf).collect()}
    assert got.keys() == cleaned.keys()
    parsed_from = {"Box office": "box_office", "Budget": "budget", "Release date": "release_date",
                   "Running time": "running_time"}
    columns = set(next(iter(got.values())))
    assert (kept - set(parsed_from)) <= columns
    for pos, d in cleaned.items():
        row = got[pos]
        for key in kept - set(parsed_from) - {"imdb_id", "alt_titles"}:
            assert row[key] == (None if d.get(key) is None else _text(d[key])), (pos, key)
        assert row["imdb_id"] == d["imdb_id"]
        box = d.get("Box office")
        want = None if box is None else _py_money(_flat(box), False)
        assert (row["box_office"] is None and want is None) or math.isclose(row["box_office"], want)
        budget = d.get("Budget")
        want = None if budget is None else _py_money(_flat(budget), True)
        assert (row["budget"] is None and want is None) or math.isclose(row["budget"], want)
        date = d.get("Release date")
        assert row["release_date"] == (None if date is None else _py_date(_flat(date))), (pos, date)
        runtime = d.get("Running time")
        assert row["running_time"] == (None if runtime is None else _py_minutes(_flat(runtime))), (pos, runtime)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sparse_columns_match_plain_python(spark, tables):
    sf = data_dir(tables)
    got = {r.column_name: (r.nulls, r.kept) for r in W.wiki_sparse_columns(spark, sf).collect()}
    assert got == _brute_clean(sf)[1]
