"""Near-duplicate documents and vectors against brute force."""

import math
import random
import re
import tracemalloc

import numpy as np
import pytest

from cinecrate.llm import shingle_join
from cinecrate.llm.components import components
from cinecrate.llm.shingle_join import near_duplicates
from cinecrate.llm.vector_duplicates import close_pairs, cover_tree, near_duplicate_vectors
from cinecrate.sources.readers import read_table
from cinecrate.sources.sinks import stage
from tests.conftest import data_dir


def smallest_reachable(ids, linked):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(low[a], low[b])
            if low[a] != least or low[b] != least:
                low[a] = low[b] = least
                changed = True
    return low


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    low = smallest_reachable(sets, linked)
    return {(i, len(sets[i]), low[i]) for i in sets}


def edited_copies():
    """Made-up texts: families of copies with a few to many edits, shared passages, ties and empty texts."""
    draw = random.Random(5)
    passage = [f"p{i}" for i in range(30)]
    rows, at = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "One  two"), (5, "two one")], 10
    for family in range(4):
        base = [f"f{family}w{i}" for i in range(draw.randint(40, 120))] + passage
        for edits in [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 6]:
            words = list(base)
            for _ in range(edits):
                words[draw.randrange(len(words))] = f"e{draw.random()}"
            rows.append((at, " ".join(words)))
            at += 1
    for k in range(20):  # mostly the shared passage
        rows.append((at + k, " ".join(passage + [f"q{k}_{i}" for i in range(k)])))
    draw.shuffle(rows)
    return rows


def test_near_duplicates_match_brute_force_on_edited_copies(make_docs):
    rows = edited_copies()
    assert set(map(tuple, near_duplicates(make_docs(rows)).collect())) == expected(rows)


def test_near_duplicates_of_lists_that_two_groups_share(make_docs, monkeypatch):
    """Made-up families of three texts, with shingles ordered by hash alone: often two of them have equal prefixes."""
    monkeypatch.setattr(shingle_join, "common_shingles", lambda docs, width: np.zeros(0, np.uint64))
    draw, rows = random.Random(8), []
    for family in range(150):
        words = [f"f{family}w{i}" for i in range(60)]
        for version in range(3):
            rows.append((3 * family + version, " ".join(words)))
            words[draw.randrange(10, 50)] = f"f{family}e{version}"
    assert set(map(tuple, near_duplicates(make_docs(rows)).collect())) == expected(rows)


def test_only_shingles_of_several_groups_are_listed(make_docs):
    """Made-up texts of words of their own; every third begins with a passage that others have too."""
    passage = [f"p{i}" for i in range(40)]
    docs = make_docs([(k, " ".join((passage if k % 3 == 0 else []) + [f"d{k}w{i}" for i in range(60)])) for k in range(30)])
    table = shingle_join.prefixes(docs, np.zeros(0, np.uint64), 5, 80)
    whole = {r.doc_id: r.prefix for r in table.collect()}
    found = [s for prefix in whole.values() for s in prefix]
    left = shingle_join.shared_prefixes(table, table.select(table.doc_id.alias("group_id"))).collect()
    listed = {(r.doc_id, place, s) for r in left for place, s in zip(r.places, r.prefix)}
    assert listed == {(k, place, s) for k, prefix in whole.items() for place, s in enumerate(prefix) if found.count(s) > 1}
    assert listed


def test_a_filter_is_as_large_as_its_entries_need(spark):
    places = np.random.default_rng(3).choice(shingle_join.FILTER_BITS, 3000, replace=False).astype(np.int32)
    table = spark.createDataFrame([(int(p),) for p in places[:1000]], "place int")
    bits = shingle_join.bit_filter(table, 1000)
    assert len(bits) <= 1000 * 8
    assert shingle_join.is_set(bits, places[:1000]).all()
    assert shingle_join.is_set(bits, places[1000:]).mean() < 0.06


def test_long_texts_with_a_shared_half_are_told_apart_without_their_whole_sets(make_docs, monkeypatch):
    """Made-up texts, with shingles ordered by hash alone, so that the shared half makes them candidates."""
    monkeypatch.setattr(shingle_join, "common_shingles", lambda docs, width: np.zeros(0, np.uint64))
    stage, sets = shingle_join.stage, []

    def counted(df, name):
        staged = stage(df, name)
        if name == "shingle_sets":
            sets.append(staged.count())
        return staged

    monkeypatch.setattr(shingle_join, "stage", counted)
    rows = [(k, " ".join([f"s{i}" for i in range(1500)] + [f"d{k}w{i}" for i in range(1500)])) for k in range(4)]
    assert set(map(tuple, near_duplicates(make_docs(rows)).collect())) == expected(rows)
    assert sets and not any(sets)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_near_duplicates_match_brute_force_on_tables(spark, folder):
    docs = read_table(spark, data_dir(folder), "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert set(map(tuple, near_duplicates(docs).collect())) == expected(rows)


def test_near_duplicates_of_no_and_of_repeated_documents(make_docs):
    assert near_duplicates(make_docs([])).count() == 0
    twice = near_duplicates(make_docs([(4, "a b c"), (4, "a b c"), (9, "A b c"), (None, "x y")]))
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in twice.collect()) == [
        (0, 1, None), (4, 1, 4), (4, 1, 4), (9, 1, 4)]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100), (200, 150), (150, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()))
    assert found == {**{i: 0 for i in range(61)}, 150: 150, 200: 150}


def test_known_components_take_no_further_step(spark, monkeypatch):
    written = []
    monkeypatch.setattr("cinecrate.llm.components.stage", lambda df, name: written.append(name) or stage(df, name))
    links = spark.createDataFrame([(1, 1), (5, 1), (9, 1), (4, 3), (3, 3)], "a long, b long")
    assert dict(map(tuple, components(links, "a", "b").collect())) == {1: 1, 5: 1, 9: 1, 3: 3, 4: 3}
    assert len(written) == 1


def test_vector_duplicates_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(5, 8))
    rows = [(i, (centres[i % 5] + draw.normal(size=8) * (0.1 + 0.1 * (i % 4))).tolist()) for i in range(300)]
    rows += [(300, None), (301, []), (302, [0.0] * 8), (303, [float("nan")] + [1.0] * 7), (304, [None] + [1.0] * 7),
             (305, [1e200] + [0.0] * 7), (306, [1e-200] + [0.0] * 7), (307, [2.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, id string")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(frame, 0.9).collect()}
    usable = {i: np.pad(v, (0, 8 - len(v))) / max(map(abs, v)) for i, v in rows
              if i not in range(300, 305)}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    linked = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.9]
    low = smallest_reachable([i for i, _ in rows], linked)
    assert found == {i: (sum(i in pair for pair in linked), low[i], low[i] == i) for i, _ in rows}
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0.1, 0.3, 5.0])
def test_groups_of_vectors_are_compared_without_holding_all_products(spread):
    """Made-up vectors around common centres, from near copies to no structure."""
    draw = np.random.default_rng(7)
    centres, n = draw.normal(size=(40, 32)), 2048
    a, b = (centres[draw.integers(0, 40, n)] + spread * draw.normal(size=(n, 32)) for _ in range(2))
    a, b = a / np.linalg.norm(a, axis=1, keepdims=True), b / np.linalg.norm(b, axis=1, keepdims=True)
    trees = [cover_tree(x.astype(np.float32), math.sqrt(0.2) / 2) for x in (a, b)]
    tracemalloc.start()
    try:
        close = close_pairs(a, b, *trees, 0.9)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.array_equal(close, a @ b.T >= 0.9)
    assert peak < n * n * np.dtype(np.float32).itemsize
