"""Ranked search of a whole corpus for a set of queries.

A term's impact on a document depends on the two of them alone. Each document's impacts are folded into a
small sketch: terms are hashed to its places, and a place keeps the largest impact that falls on it. Sketches
multiplied by the queries' term weights bound all scores of a block of documents from above. Documents are then
scored exactly in descending order of their bounds, until no bound reaches the score in the last rank. Every
task does so for its part of the corpus and hands on its best documents; the best of these are the answer.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from vitrine.llm.common import translated

#: Documents returned for each query.
TOP = 10
#: Places of a document's sketch.
PLACES = 2048
#: Queries that are answered in one pass over the corpus.
QUERIES = 1000
#: Documents whose sketches are held at once.
BLOCK = 1000
#: Terms are runs of ASCII letters, ASCII digits and all characters beyond ASCII, only A-Z in lower case.
_TERMS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


class TermCounts:
    """How often each term occurs in each of some texts: arrays doc, term and times, ordered by both."""

    def __init__(self, texts: pa.Array):
        split = pc.split_pattern(translated(texts, _TERMS), " ")
        coded = split.flatten().dictionary_encode()
        self.terms, which = coded.dictionary, coded.indices.to_numpy()
        doc = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
        real = pc.not_equal(self.terms, "").to_numpy(zero_copy_only=False)[which] if len(which) else np.zeros(0, bool)
        doc, which = doc[real], which[real]
        self.length = np.bincount(doc, minlength=len(texts))
        self.keys, self.times = np.unique(doc * len(self.terms) + which, return_counts=True)
        self.doc, self.term = np.divmod(self.keys, max(1, len(self.terms)))

    def places_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Each word's number among these terms, -1 if none of the texts has it."""
        return pc.index_in(vocabulary, value_set=self.terms).fill_null(-1).to_numpy()


class QuerySet:
    """Queries as terms with weights, once the corpus has told how common the terms are."""

    def __init__(self, texts: list[str | None]):
        counts = [Counter(t.encode().translate(_TERMS).split()) for t in (t or "" for t in texts)]
        words = sorted(set().union(*counts))
        number = {w: i for i, w in enumerate(words)}
        self.vocabulary = pa.array([w.decode() for w in words], pa.string())
        self.sizes = np.array([len(c) for c in counts], np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.terms = np.array([number[w] for c in counts for w in c], np.int64)
        self.repeats = np.array([n for c in counts for n in c.values()], np.int64)

    def weigh(self, n_docs: int, n_terms: int, holders: dict[int, int]) -> None:
        self.n_docs, self.n_terms = n_docs, n_terms
        weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(self.vocabulary))]
        self.weights = np.array(weight, np.int64)[self.terms] * self.repeats
        place = np.array([crc32(w.encode()) % PLACES for w in self.vocabulary.to_pylist()], np.int64)
        self.by_place = np.zeros((PLACES, len(self.sizes)))
        np.add.at(self.by_place, (place[self.terms], np.repeat(np.arange(len(self.sizes)), self.sizes)), self.weights)


class BestDocuments:
    """The best documents of those seen so far, for each query."""

    def __init__(self, queries: QuerySet, top: int):
        self.queries, self.top = queries, top
        self.query = self.score = self.doc_id = np.zeros(0, np.int64)
        self.least = np.ones(len(queries.sizes), np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> None:
        query, score, doc_id = (np.concatenate(p) for p in ((self.query, query), (self.score, score), (self.doc_id, doc_id)))
        order = np.lexsort((doc_id, -score, query))
        order = order[(score[order] > 0)]
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, rank = order[rank < self.top], rank[rank < self.top]
        self.query, self.score, self.doc_id = query[order], score[order], doc_id[order]
        last = rank == self.top - 1
        self.least[self.query[last]] = self.score[last]

    def see(self, texts: pa.Array, ids: np.ndarray) -> None:
        """Bound all scores of these documents, then score the promising ones, highest bounds first."""
        queries, found = self.queries, TermCounts(texts)
        if not len(found.keys) or not len(queries.terms):
            return
        damping = 8 * (25 + 75 * found.length * queries.n_docs // queries.n_terms)
        impact = 1_000_000_000 * found.times // (1000 * found.times + damping[found.doc])
        place = np.array([crc32(t) % PLACES for t in found.terms.cast(pa.binary()).to_pylist()], np.int64)
        sketches = np.zeros(len(texts) * PLACES)
        np.maximum.at(sketches, found.doc * PLACES + place[found.term], impact)
        # Whole numbers below 2 ** 53 are exact; the factor covers rounding beyond.
        bounds = sketches.reshape(-1, PLACES) @ queries.by_place * (1 + 1e-9)
        doc, query = np.nonzero(bounds >= self.least)
        bound = bounds[doc, query]
        order = np.lexsort((-bound, query))
        doc, query, bound, step = doc[order], query[order], bound[order], self.top
        known = found.places_of(queries.vocabulary)
        while len(doc):
            now = np.arange(len(doc)) - np.searchsorted(query, query) < step
            self.add(query[now], self._scores(found, impact, known, doc[now], query[now]), ids[doc[now]])
            later = ~now & (bound >= self.least[query])
            doc, query, bound, step = doc[later], query[later], bound[later], 2 * step

    def _scores(self, found: TermCounts, impact: np.ndarray, known: np.ndarray, doc: np.ndarray, query: np.ndarray) -> np.ndarray:
        sizes = self.queries.sizes[query]
        starts = np.cumsum(sizes) - sizes
        entry = np.repeat(self.queries.firsts[query] - starts, sizes) + np.arange(sizes.sum())
        term = known[self.queries.terms[entry]]
        key = np.repeat(doc, sizes) * len(found.terms) + term
        at = np.minimum(np.searchsorted(found.keys, key), len(found.keys) - 1)
        return np.add.reduceat(np.where((term >= 0) & (found.keys[at] == key), impact[at] * self.queries.weights[entry], 0), starts)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK))


def _answer(docs: DataFrame, rows: tuple[Row, ...], top: int) -> DataFrame:
    """Best documents for some queries: one pass for the statistics, one for the search."""
    context = docs.sparkSession.sparkContext
    queries = QuerySet([r.text for r in rows])
    vocabulary = context.broadcast(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs, n_terms, holders = 0, 0, np.zeros(len(vocabulary.value), np.int64)
        for block in _blocks(batches):
            found = TermCounts(block.column("text"))
            n_docs, n_terms = n_docs + np.count_nonzero(found.length), n_terms + found.length.sum()
            known = found.places_of(vocabulary.value)
            holders += np.where(known >= 0, np.bincount(found.term, minlength=len(found.terms) + 1)[known], 0)
        yield pa.RecordBatch.from_arrays([pa.array(range(-2, len(holders))), pa.array([n_docs, n_terms, *holders.tolist()], pa.int64())], ["term", "n"])

    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    known = {r.term: r.n for r in counts.where("n > 0").collect()}
    queries.weigh(known.get(-2, 0), known.get(-1, 0), known)
    sent = context.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(sent.value, top)
        for block in _blocks(batches):
            best.see(block.column("text"), block.column("doc_id").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(best.query), pa.array(best.doc_id), pa.array(best.score)], ["query", "doc_id", "score"])

    named = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    found = named.mapInArrow(search, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    ids = docs.sparkSession.createDataFrame([(i, r.query_id) for i, r in enumerate(rows)], "query long, query_id long")
    return ranked.join(F.broadcast(ids), "query").select("query_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """query_id, rank, doc_id and score of the ``top`` documents for each query, all if fewer match.

    Only scores above 0 count; of equal scores the smaller doc_id comes first. Repeated queries are answered
    once, those without a term not at all. Documents without doc_id count in the statistics, but are not
    found. A document that is stored twice can be found twice. Each thousand queries take two passes over ``docs``.
    """
    asked = queries.select(F.col("query_id").cast("long"), "text").distinct()
    answers = [_answer(docs, rows, top) for rows in batched(asked.toLocalIterator(), QUERIES)]
    return reduce(DataFrame.unionAll, answers or [_answer(docs, (), top)])
