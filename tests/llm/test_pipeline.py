"""The corpus pipeline on a folder of documents, and how close a mix comes to its targets."""

import os
import tempfile
from collections import Counter

import corpus_pipeline
from tests.llm.rows import documents, frame
from vitrine.llm import mixing


def test_pipeline_keeps_good_texts_once_and_encodes_them(spark):
    root = tempfile.mkdtemp(prefix="vitrine-corpus-")
    prose = [" ".join(f"w{i}x{k}" for k in range(80)) for i in range(40)]
    near = prose[0].replace("w0x79", "other")
    rows = documents() + [(2000 + i, t, "b", None, i) for i, t in enumerate([*prose, prose[1], near, "too short"])]
    frame(spark, rows).write.parquet(os.path.join(root, "documents.parquet"))
    got = corpus_pipeline.run(spark, root).collect()
    ids = {r.doc_id for r in got}
    assert {*range(2000, 2040)} & ids and len(ids & {2001, 2040}) <= 1 and len(ids & {2000, 2041}) <= 1 and 2042 not in ids
    assert all(r.ids and r.decoded for r in got)


def test_no_documents(spark):
    root = tempfile.mkdtemp(prefix="vitrine-corpus-")
    frame(spark, []).write.parquet(os.path.join(root, "documents.parquet"))
    assert corpus_pipeline.run(spark, root).count() == 0


def test_taken_words_come_near_their_targets(spark):
    rows = [(i, "word " * (20 + i % 30), "abbbbbbb"[i % 8], None, i) for i in range(4000)]
    taken, target = Counter(), {}
    for r in mixing.mix_sources(frame(spark, rows)).collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) < 0.05 * t for s, t in target.items())
