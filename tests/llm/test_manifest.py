"""The Merkle manifest against a tree built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cinecrate.llm.jobs import document_manifest
from cinecrate.llm.merkle_manifest import folded_root, merkle_manifest, row_digest
from cinecrate.sources.readers import read_table
from tests.conftest import data_dir


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root, and what stands left and right of each leaf's node at every level."""
    below, witnesses = [[k] for k in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for k in range(len(nodes)):
            left, right = (nodes[k - 1], "") if k % 2 else ("", "".join(nodes[k + 1:k + 2]))
            for leaf in below[k]:
                witnesses[leaf].append((left, right))
        below = [sum(below[k:k + 2], []) for k in range(0, len(nodes), 2)]
        nodes = [digest("".join(nodes[k:k + 2])) for k in range(0, len(nodes), 2)]
    return nodes[0], witnesses


def expected(leaves):
    """(id, digest, subroot, root, witness) of (id, tree, digest) rows."""
    names = sorted({t for _, t, _ in leaves}, key=lambda t: (t is not None, (t or "").encode()))
    members = {t: sorted((i, d) for i, x, d in leaves if x == t) for t in names}
    subtrees = {t: tree([d for _, d in members[t]]) for t in names}
    root, above = tree([subtrees[t][0] for t in names])
    return sorted((i, d, subtrees[t][0], root, w + top) for t, top in zip(names, above)
                  for (i, d), w in zip(members[t], subtrees[t][1]))


@pytest.mark.parametrize("sizes", [(1,), (2, 1), (3, 4, 5), (17, 64, 65, 1), (260,)])
def test_trees_of_any_size(spark, sizes):
    """Blocks of four leaves, so that trees of up to four layers arise."""
    leaves = [(100 * k + i, [None, "b", "a", "é"][k], digest(f"{k} {i}")) for k, n in enumerate(sizes) for i in range(n)]
    table = spark.createDataFrame(leaves, "id long, tree string, digest string").withColumn("part", F.lit("kept")).repartition(7)
    got = merkle_manifest(table, "id", levels=2).collect()
    assert sorted((r.id, r.digest, r.subroot, r.root, [tuple(s) for s in r.witness]) for r in got) == expected(leaves)
    assert {r.part for r in got} == {"kept"}


def test_repeated_rows_and_no_rows(spark):
    leaves = [(1, "a", digest("x"))] * 5 + [(None, "a", digest("y")), (1, "a", digest("z"))]
    table = spark.createDataFrame(leaves, "id long, tree string, digest string")
    got = merkle_manifest(table, "id", levels=1).withColumn("folded", folded_root("digest")).collect()
    assert len(got) == 7 and all(r.folded == r.root for r in got) and len({str(r.witness) for r in got}) == 7
    assert merkle_manifest(table.limit(0), "id").count() == 0


def test_digest_tells_missing_from_written_values(spark):
    rows = spark.createDataFrame([(None, "a"), ("-", "a"), ("1:a", None), ("", "1:a"), ("é", "")], "x string, y string")
    got = [r[0] for r in rows.select(row_digest(F.col("x"), F.col("y"))).collect()]
    assert got == [digest(t) for t in ("-1:a", "1:-1:a", "3:1:a-", "0:3:1:a", "2:é0:")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changed_documents_fail_the_check(spark, folder):
    docs = read_table(spark, data_dir(folder), "documents").collect()

    def leaf(r):
        values = [None if v is None else str(v) for v in (r.doc_id, r.source, r.lang, r.n_chars, r.text)]
        return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))

    want = {i: (d, subroot, root, digest("".join(a + b for a, b in w)))
            for i, d, subroot, root, w in expected([(r.doc_id, r.lang, leaf(r)) for r in docs])}
    got = {r.doc_id: r for r in document_manifest(spark, data_dir(folder)).collect()}
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in got.items()} == want
    failed = {i for i, r in got.items() if not r.verified}
    assert failed and all(got[i].folded_root != got[i].root for i in failed)
    assert failed == {r.doc_id for r in spark.createDataFrame(docs).filter(
        "crc32(cast(doc_id AS string)) % 7 = 0 AND n_chars IS NOT NULL").collect()}
