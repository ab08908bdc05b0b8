"""Manifest digests against a tree that is built node by node."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, frame
from vitrine.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes, fanout):
    """Root of some leaves and, for each of them, what stands left and right of its path on each level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + fanout, len(nodes))) for k in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(("".join(nodes[run.start:k]), "".join(nodes[k + 1:run.stop])))
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [digest(*nodes[run.start:run.stop]) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fanout, part", [(2, 4096), (2, 4), (3, 9)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, fanout, part):
    monkeypatch.setattr(manifest, "PART_LEAVES", part)
    rows = documents() + [(1000 + i, f"text {i}", "a", None, i) for i in range(70)]
    leaves = frame(spark, rows).select("*", F.col("source").alias("group"), manifest.row_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    got = {r.doc_id: r for r in manifest.prove_rows(leaves, ["doc_id"], fanout).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()}
    shown = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, r[2] or "", r[0] is not None, r[0] or 0)):
        groups.setdefault(row[2], []).append(row)
    trees = {g: tree([digest(shown(r[0]), shown(r[1])) for r in members], fanout) for g, members in groups.items()}
    root, tops = tree([t[0] for t in trees.values()], fanout)
    for (group, members), top in zip(groups.items(), tops):
        for row, path in zip(members, trees[group][1]):
            r = got[row[0]]
            assert (r.subroot, r.root, r.folded, r.kept) == (trees[group][0], root, root, row[3])
            assert [tuple(p) for p in r.proof] == path + top


def test_altered_and_repeated_rows(spark):
    leaves = lambda rows: frame(spark, rows).select("doc_id", F.col("source").alias("group"), manifest.row_digest(F.col("text")).alias("leaf"))
    roots = lambda rows: {r.root for r in manifest.prove_rows(leaves(rows), ["doc_id"]).collect()}
    assert roots(documents()) == roots(documents()[::-1]) != roots([(1, "other", "a", None, 0), *documents()[1:]])
    assert len(roots(documents() * 2)) == 1 and roots([]) == set()
    assert roots(documents()[:1]) == {digest("-" if documents()[0][1] is None else f"{len(documents()[0][1].encode())}:{documents()[0][1]}")}
