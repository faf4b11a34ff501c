"""Exact duplicates against direct comparison of the texts."""

import hashlib
import re
from collections import defaultdict

import pytest

from cinecrate.llm import block_naming
from cinecrate.llm.block_naming import exact_duplicates
from cinecrate.sources.readers import read_table
from tests.conftest import data_dir


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    for bare, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0]))[0]
        for doc_id, _ in members:
            yield doc_id, keep, len(members), doc_id == keep, hashlib.sha256(bare.encode()).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_copies_are_those_of_direct_comparison(spark, folder):
    docs = read_table(spark, data_dir(folder), "documents")
    got = exact_duplicates(docs).collect()
    assert sorted(map(tuple, got)) == sorted(expected(map(tuple, docs.select("doc_id", "text").collect())))


def test_long_texts_differ_by_one_character_anywhere(make_docs):
    """Texts of one to many blocks, which share all but one block with others."""
    size = block_naming.BLOCK
    whole = "".join(chr(0x4E00 + k * 7919 % 20000) for k in range(5 * size + 17))
    texts = [whole, whole[:-1], whole + "x", whole[:size], whole[:size] * 2, whole[:size] * 3, whole[size:] + whole[:size]]
    texts += [whole[:at] + "y" + whole[at + 1:] for at in (0, size - 1, size, 3 * size, len(whole) - 1)]
    texts += [t[:100] + " \n" + t[100:] for t in texts]  # white space makes no difference
    texts += [None, "", " \t\r\n", " ", " ", "a", "A", "a "]
    rows = list(enumerate(texts))
    got = exact_duplicates(make_docs(rows)).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_repeated_and_missing_ids_and_no_rows(make_docs):
    got = exact_duplicates(make_docs([(1, "a b"), (1, "a b"), (None, "ab "), (2, "ab"), (None, "c"), (3, "d")])).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == [
        ("1", "1", 4, False), ("1", "1", 4, True), ("2", "1", 4, False), ("3", "3", 1, True),
        ("None", "1", 4, False), ("None", "None", 1, True)]
    assert exact_duplicates(make_docs([])).count() == 0


def test_blocks_that_share_a_key_are_named_anew(make_docs, monkeypatch):
    """The first seed gives all blocks the same key; texts must stay apart all the same."""
    key = block_naming.block_key
    monkeypatch.setattr(block_naming, "block_key", lambda block, seed: key(block.substr(1, 0) if seed == 0 else block, seed))
    got = exact_duplicates(make_docs([(1, "a"), (2, "b"), (3, "a")])).collect()
    assert {(r.doc_id, r.keep_id) for r in got} == {(1, 1), (2, 2), (3, 1)}
