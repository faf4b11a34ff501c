"""Mixing, boilerplate lines, url rules and packing."""

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinecrate.llm.jobs import URL_RULES
from cinecrate.llm.line_dedup import without_boilerplate
from cinecrate.llm.sequence_packing import best_fit, pack_sequences
from cinecrate.llm.source_mixing import mix_sources, mixed_documents, word_count
from cinecrate.llm.url_filter import filter_urls
from cinecrate.sources.readers import read_table
from tests.conftest import data_dir


def targets(sizes):
    """Shares the words by weight, moving what exceeds three times a source's size to the others, step by step."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        free = [s for s in names if s not in full]
        shares = {s: (left - sum(full.values())) * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: 3.0 * sizes[s] for s in free if shares[s] > 3 * sizes[s]}
        if not over:
            return {**full, **shares}
        full |= over


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sources_come_near_their_targets(spark, folder):
    docs = read_table(spark, data_dir(folder), "documents")
    texts = {r.doc_id: r for r in docs.collect()}
    mix = mix_sources(docs).collect()
    assert sorted(mix) == sorted(mix_sources(docs.repartition(5)).collect())
    assert {r.doc_id for r in mix} == set(texts)
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in mix:
        source = texts[r.doc_id].source
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id].text or ""))
        assert r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
        sizes[source] += r.size
        taken[source] += r.taken
        longest[source] = max(longest[source], r.size)
    wanted = targets(sizes)
    for r in mix:
        source = texts[r.doc_id].source
        assert r.source_size == sizes[source] and r.target == pytest.approx(wanted[source])
    assert all(abs(taken[s] - wanted[s]) <= longest[s] / 2 + 1 for s in sizes)


def test_sources_that_fill_up_together_get_their_whole_share(make_docs):
    draw = np.random.default_rng(4)
    for sizes in ([30] * 6, [20, 40], [1, 100, 1, 100, 1, 100], *draw.choice([0, 10, 20, 40, 500], (5, 7)).tolist()):
        named = {f"s{k}": n for k, n in enumerate(sizes)}
        docs = make_docs([(k, "w " * n, s) for k, (s, n) in enumerate(named.items())])
        got = {r.doc_id: r.target for r in mix_sources(docs).collect()}
        wanted = targets(named)
        assert [got[k] for k in range(len(sizes))] == pytest.approx([wanted[f"s{k}"] for k in range(len(sizes))]), sizes


def test_mix_of_odd_documents(make_docs):
    docs = make_docs([(1, None, "a"), (2, "", "a"), (3, "x y z " * 50, None), (4, "x", "b"), (4, "x", "b")])
    rows = mix_sources(docs).collect()
    assert len(rows) == 5 and {r.taken for r in rows if r.doc_id < 3} == {0}
    assert {r.taken for r in rows if r.doc_id == 4} == {3}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.filter("doc_id = 4 AND size = 7").count() == 6
    assert mix_sources(make_docs([])).count() == 0
    assert mix_sources(make_docs([(1, None, "a")])).first().target == 0


def test_boilerplate_goes_and_copied_documents_stay(make_docs):
    rows = [(i, f"start {i}\n Shared notice. \n\nend {i}", f"s{i}") for i in range(12)]
    rows += [(100 + i, "copied head\ncopied body\ncopied end", f"s{i}") for i in range(12)]
    rows += [(200 + i, f"a {i}\nseen on few sites\nb {i}", f"s{i % 9}") for i in range(30)]
    rows += [(300, None, "s0"), (301, "", None), (302, "Shared notice.", "s1")]
    docs = make_docs(rows)
    got = {r.doc_id: r for r in without_boilerplate(docs, min_sites=10).collect()}
    assert len(got) == len(rows) and got[0].size == 7
    for i, text, _ in rows:
        gone = i < 12 or i == 302
        assert got[i].lines_removed == int(gone)
        assert got[i].text == (f"start {i}\n\nend {i}" if i < 12 else "" if gone else text)
    assert without_boilerplate(make_docs([])).count() == 0


def expected_boilerplate(rows, min_sites):
    """Lines of documents that are not copies, on enough sites, by counting sets."""
    lines = {i: {x.strip(" ") for x in (t or "").split("\n")} - {""} for i, t, _ in rows}
    site = {i: s for i, _, s in rows}

    def often(documents):
        sites = defaultdict(set)
        for i in documents:
            for line in lines[i]:
                sites[line].add(site[i])
        return {line for line, found in sites.items() if len(found) >= min_sites}

    many = often(lines)
    own = [i for i, found in lines.items() if sum(map(len, found - many)) > 0.2 * sum(map(len, found))]
    return often(own) & many


def test_lines_removed_are_those_of_direct_counting(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents").select("doc_id", "text", "source")
    rows = [tuple(r) for r in docs.collect()]
    gone = expected_boilerplate(rows, 4)
    got = {r.doc_id: r.text for r in without_boilerplate(docs, min_sites=4).collect()}
    assert gone and got == {i: t if t is None else "\n".join(x for x in t.split("\n") if x.strip(" ") not in gone)
                            for i, t, _ in rows}


def test_footer_goes_from_pages_of_one_paragraph(make_docs):
    footer = "\n".join(f"foot line {k}" for k in range(6))
    rows = [(i, f"{f'paragraph {i} ' * 30}\n{footer}", f"s{i}") for i in range(40)]
    got = without_boilerplate(make_docs(rows), min_sites=10).collect()
    assert {(r.doc_id, r.text, r.lines_removed) for r in got} == {(i, t.split("\n")[0], 6) for i, t, _ in rows}


def test_footers_go_whole_whatever_is_copied(make_docs):
    """Made-up texts: a footer of three lines, one of which also stands in thousands of copies, and near copies."""
    rows = [(i, f"own {i}\nfoot 1\nfoot 2\nfoot 3", f"s{i}") for i in range(12)]
    rows += [(1000 + i, "copied head\nfoot 2\ncopied end", f"s{i % 12}") for i in range(3000)]
    near = [[f"edit {i}" if k == i % 10 else f"near {k}" for k in range(10)] for i in range(60)]
    rows += [(5000 + i, "\n".join(lines), f"s{i % 12}") for i, lines in enumerate(near)]
    got = {r.doc_id: (r.text, r.lines_removed) for r in without_boilerplate(make_docs(rows), min_sites=10).collect()}
    assert got == {i: (f"own {i}", 3) if i < 1000 else ("copied head\ncopied end", 1) if i < 5000 else (text, 0)
                   for i, text, _ in rows}


def test_url_rules(spark):
    cases = [
        ("http://a.com/x", "a.com", "/x", "com/", "allow"),
        ("http://com/", "com", "/", "com/", "allow"),
        ("http://acom/", "acom", "/", None, None),
        ("HTTPS://Example.COM/en/x?q=/", "example.com", "/en/x", "example.com/en/", "block"),
        ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("https://m.www.example.com/en/1#a", "m.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://b.net/es/?", "b.net", "/es/", "net/es/", "block"),
        ("http://a.com?x", "a.com", "", None, None),
        ("http://a.net#/fr/", "a.net", "", None, None),
        ("a://b://c/d", "b:", "//c/d", None, None),
        ("no scheme", "", "", None, None), ("", "", "", None, None), (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(k, c[0], "x") for k, c in enumerate(cases)], "page_id long, url string, host string")
    for r in filter_urls(pages, URL_RULES).collect():
        url, host, path, rule, verdict = cases[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule), url
        assert r.verdict in ({verdict} if verdict else {"allow", "block"})
    assert filter_urls(pages.limit(0), URL_RULES).count() == 0
    assert {r.verdict for r in filter_urls(pages, ()).collect()} == {"allow"}


def test_character_model_tells_unseen_urls_apart(spark):
    urls = [f"http://good{k}.org/read/story{k}" for k in range(300)] + [f"http://spin{k}.biz/win/cash{k}" for k in range(300)]
    rules = [(f"good{k}.org", "/", "allow") for k in range(0, 200)] + [(f"spin{k}.biz", "/", "block") for k in range(0, 200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    free = filter_urls(pages, rules).filter("rule IS NULL").collect()
    assert len(free) == 200 and all(r.verdict == ("allow" if r.page_id < 300 else "block") for r in free)


def test_character_model_reads_query_strings_and_urls_without_scheme(spark):
    urls = [f"http://good{k}.org/?read=story{k}" for k in range(200)] + [f"http://spin{k}.biz/?win=cash{k}" for k in range(200)]
    rules = [("org", "/", "allow"), ("biz", "/", "block")]
    free = ["http://a.net/x?read=story", "http://a.net/x?win=cash", "good.org/?read=story", "spin.biz/?win=cash"]
    pages = spark.createDataFrame(list(enumerate(urls + free)), "page_id long, url string")
    got = [r.score for r in filter_urls(pages, rules).filter("rule IS NULL").orderBy("page_id").collect()]
    assert got[0] > got[1] and got[2] > 0 > got[3]


def test_packing_places_every_word_once(make_docs, spark):
    draw = np.random.default_rng(2)
    sizes = {i: int(n) for i, n in enumerate(draw.integers(0, 300, 400))} | {1000: 5000, 1001: 1024, 1002: 1025}
    docs = spark.createDataFrame([(i, n, 1) for i, n in sizes.items()], "doc_id long, length int, start int")
    rows = pack_sequences(docs, F.col("length"), (128, 512, 1024)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.n_words))
        sequences[r.sequence_id, r.capacity].append((r.position, r.n_words))
    for i, n in sizes.items():
        ends = [0]
        for start, length in sorted(pieces[i]):
            assert start == ends[-1]
            ends.append(start + length)
        assert ends[-1] == n
    assert len({s for s, _ in sequences}) == len(sequences)
    for (_, capacity), parts in sequences.items():
        used = 0
        for position, length in sorted(parts):
            assert position == used
            used += length
        assert used <= capacity and capacity in (128, 512, 1024) and not any(used <= c < capacity for c in (128, 512))
    assert sum(c for _, c in sequences) < 1.03 * sum(sizes.values()) + 1024
    assert pack_sequences(make_docs([]), word_count("text")).count() == 0
    assert pack_sequences(make_docs([(1, None), (2, "a b")]), word_count("text")).count() == 2


def test_pieces_of_exactly_one_capacity_fill_it():
    bins, offsets, capacities = best_fit(np.array([8, 8, 4, 4]), (4, 8))
    assert len(set(bins[:2])) == 2 and sum(capacities) == 24 and len(offsets) == 4
