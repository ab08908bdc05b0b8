"""Search results against a score of every document for every query."""

import math
import re
from collections import Counter

from tests.llm.rows import documents, frame
from vitrine.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute(docs, queries, top):
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t, *_ in docs]
    n, total, holders = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    found = []
    for query, text in queries:
        scores = []
        for i, c in counts:
            damping = 8 * (25 + 75 * c.total() * n // total)
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + damping))
                                for t in TERM.findall((text or "").translate(LOWER)) if t in c), i))
        best = sorted(s for s in scores if s[0] and s[1] is not None)[:top]
        found += [(query, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    return sorted(found)


def test_same_results_as_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical, "QUERIES", 3)
    texts = [t for _, t, *_ in documents()]
    queries = [(0, "Edited " + texts[4][:300]), (1, None), (2, "?!"), (3, "nowhere"), (4, texts[12]), (5, "id NO a a b"), (6, "été é 日本語"), (6, "été é 日本語")]
    asked = spark.createDataFrame(queries, "query_id long, text string")
    equal = documents() + [(500 + i, "same words here", "a", None, 0) for i in range(30)] + [(900, "HERE same", None, None, 0)]
    for docs in (documents(), equal):
        got = lexical.best_documents(frame(spark, docs).repartition(3), asked.unionByName(spark.createDataFrame([(7, "same here")], asked.schema)), top=5)
        assert sorted(map(tuple, got.collect())) == brute(docs, [*queries[:7], (7, "same here")], 5)


def test_no_documents_or_no_queries(spark):
    asked = spark.createDataFrame([(1, "a")], "query_id long, text string")
    assert lexical.best_documents(frame(spark, []), asked).count() == 0
    assert lexical.best_documents(frame(spark), asked.where("false")).count() == 0
