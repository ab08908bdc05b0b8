"""Passages that stood in the corpus before, found by seeds and extended both ways.

A window (so many words or bytes in a row) is a repeat if an equal one starts earlier: in a document
with a smaller id, or further up in the same one. Every window picks as its seed the smallest hash
among the short grams inside it, so equal windows pick equal seeds, and neighbouring windows mostly
share theirs: such a run of windows is one row. Rows are joined on seeds that occur more than once.
Each is then extended to its whole run; runs that are equal from end to end are settled at once,
whatever number of copies there is, and only the first of each kind is compared window by window
with the other runs around its seed. Each task settles the windows that repeat among its own texts, so
a passage that stands everywhere sends few rows to the task that compares it across the corpus. Repeats
that touch or overlap are one removed span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import staged

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: A second hash confirms that windows are equal.
_CHECK_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: A run has at most as many windows as fit around its seed: room for 128 beside its place.
_RUN_BITS = 7
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, kept for later texts."""
    if len(_powers.get(int(base), ())) < n:
        steps = np.full(max(n, 1 << 15), base, np.uint64)
        steps[0] = 1
        _powers[int(base)] = np.multiply.accumulate(steps)
    return _powers[int(base)][:n]


class Hashes:
    """Hashes of any stretch of a sequence of 64-bit units, from running sums."""

    def __init__(self, units: np.ndarray, base: np.uint64 = _BASE):
        self.n = len(units)
        self.inverse = np.uint64(pow(int(base), -1, 1 << 64))
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(units * _power(base, self.n), out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        """Hashes of units start to end (exclusive), arrays or a slice's bounds."""
        raw = (self.sums[end] - self.sums[start]) * _power(self.inverse, self.n + 1)[start]
        raw = (raw ^ (raw >> np.uint64(32))) * _MIX
        return raw ^ (raw >> np.uint64(29))


class _Words(dict):
    """64-bit hash of each word, the same on every machine."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_words = _Words()
_byte_units = np.array([xxhash.xxh3_64_intdigest(bytes([i])) for i in range(256)], np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words; ``bytes.split`` parts at the six ASCII white-space characters."""
    words = text.split()
    return np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))


def word_units(text: str) -> np.ndarray:
    return word_hashes(text.encode())


def byte_units(text: str) -> np.ndarray:
    return _byte_units[np.frombuffer(text.encode(), np.uint8)]


def _without(parts, removed: np.ndarray) -> list:
    return [p for p, gone in zip(parts, removed.tolist()) if not gone]


@dataclass(frozen=True)
class Passages:
    """What a passage is made of: units of a text, the window that must repeat, and the seeds' length."""

    units: Callable[[str], np.ndarray]
    window: int
    gram: int
    keep: Callable[[str, np.ndarray], bytes]


WORDS = Passages(word_units, 20, 5, lambda text, gone: b" ".join(_without(text.encode().split(), gone)))
BYTES = Passages(byte_units, 100, 48, lambda text, gone: np.frombuffer(text.encode(), np.uint8)[~gone].tobytes())


def _runs(h: Hashes, p: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed, first window and number of windows of each run of windows that share a seed.

    The lowest upper half of a gram's hash wins, then the leftmost gram, whose place is the lower half.
    """
    place = np.arange(h.n - p.gram + 1)
    grams = h.of(place, place + p.gram)
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | place.view(np.uint64)
    span, width = 1, p.window - p.gram + 1
    while span < width:  # lowest of ``width`` grams, doubling the reach
        step = min(span, width - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    first = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
    return grams[(low[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)], first, np.diff(np.append(first, len(low)))


_RUNS = "doc_id long, seed long, whole long, at long"


def _seed_rows(docs: DataFrame, p: Passages) -> DataFrame:
    """A row per run: seed, hash of the whole run, and its place (first window and their number)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                units = p.units(text.as_py())
                if len(units) < p.window:
                    continue
                h = Hashes(units)
                seed, first, n = _runs(h, p)
                whole = h.of(first, first + n - 1 + p.window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(seed), doc_id, np.int64)), pa.array(seed.view(np.int64)), pa.array(whole.view(np.int64)),
                     pa.array((first << _RUN_BITS) | (n - 1))], ["doc_id", "seed", "whole", "at"])

    return docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(_joined(rows), _RUNS)


def _joined(rows: Callable) -> Callable:
    """Gather the small batches that ``rows`` makes, one per text, into batches of some size."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in rows(batches):
            held.append(batch)
            n += batch.num_rows
            if n > 50_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, n = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return joined


#: A span is one number: its start, and its length in the lowest bits.
_SPAN_BITS = 8
#: Windows that a task compares among themselves before it hands them on.
_HELD_WINDOWS = 2_000_000
#: Stands in place of the second hash where a window is known to be a repeat.
_AGAIN = -1


def _settled(doc_id: np.ndarray, window: np.ndarray, check: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """The windows, those that repeat an earlier one among them marked and spread over all partitions."""
    order = np.lexsort((start, doc_id, window))
    doc_id, window, check, start = doc_id[order], window[order], check[order], start[order]
    new = np.concatenate(([True], (window[1:] != window[:-1]) | (check[1:] != check[:-1])))
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    again = (doc_id != doc_id[first]) | (start != start[first])
    window = np.where(again, window + start * 0x9E3779B1 + doc_id, window)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (doc_id, window, np.where(again, _AGAIN, check), start)],
                                      ["doc_id", "window", "check", "start"])


def _window_rows(texts: DataFrame, p: Passages) -> DataFrame:
    """A row per window of the runs listed in ``runs``: its two hashes and place."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in batches:
            for doc_id, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"]):
                at = runs.values.to_numpy()
                n = (at & ((1 << _RUN_BITS) - 1)) + 1
                start = np.repeat((at >> _RUN_BITS) - np.cumsum(n) + n, n) + np.arange(n.sum())
                units = p.units(text.as_py())
                window = Hashes(units).of(start, start + p.window).view(np.int64)
                check = (Hashes(units, _CHECK_BASE).of(start, start + p.window) >> np.uint64(40)).view(np.int64)
                held.append((np.full(len(start), doc_id, np.int64), window, check, start))
                n_held += len(start)
                if n_held > _HELD_WINDOWS:
                    yield _settled(*map(np.concatenate, zip(*held)))
                    held, n_held = [], 0
        if held:
            yield _settled(*map(np.concatenate, zip(*held)))

    return texts.mapInArrow(rows, "doc_id long, window long, check long, start long")


def repeated_spans(docs: DataFrame, texts: DataFrame, p: Passages) -> DataFrame:
    """doc_id and span of repeated windows and runs of them; these may overlap."""
    start, more = F.shiftright("at", _RUN_BITS), F.col("at").bitwiseAND(F.lit((1 << _RUN_BITS) - 1))
    recurring = lambda rows: rows.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed")
    seeds = recurring(_seed_rows(docs, p))
    found = staged(_seed_rows(docs, p).join(seeds, "seed", "left_semi"), "repeat-runs")
    place = F.struct("doc_id", "at")
    firsts = staged(found.groupBy("seed", "whole").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")), "repeat-firsts")
    copies = found.join(firsts.where("n > 1"), ["seed", "whole"]).where(place != F.col("first"))
    spanning = lambda at, length: F.shiftleft(at, _SPAN_BITS).bitwiseOR(length).alias("span")
    whole = copies.select("doc_id", spanning(start, more + p.window))
    kinds = firsts.select("seed", "first.*")
    open_runs = kinds.join(recurring(kinds), "seed", "left_semi")
    by_doc = open_runs.groupBy("doc_id").agg(F.collect_list("at").alias("runs"))
    windows = _window_rows(texts.join(by_doc, "doc_id").select("doc_id", "text", "runs"), p)
    # Equal places are rows that repeat a doc_id: they share a rank and don't remove each other.
    earlier = F.rank().over(Window.partitionBy("window", "check").orderBy("doc_id", "start"))
    single = windows.withColumn("rank", earlier).where((F.col("rank") > 1) | (F.col("check") == _AGAIN)).select(
        "doc_id", spanning(F.col("start"), F.lit(p.window).cast("long")))
    return whole.unionByName(single)


def remove_repeats(docs: DataFrame, p: Passages) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_units, n_removed, n_spans and ``kept``, the rest as bytes.

    Texts shorter than a window, null and empty ones stay whole. Rows that repeat a doc_id count as
    one document, so they don't remove each other; rows without one take no part and stay whole.
    """
    every = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Both joins by doc_id read this one selection, so that texts are moved once.
    texts = every.where("doc_id IS NOT NULL")
    spans = repeated_spans(docs, texts, p).groupBy("doc_id").agg(F.collect_set("span").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"], batch["spans"]):
                text = text.as_py()
                n = len(text.encode().split()) if p.units is word_units else len(text.encode())
                edges = np.zeros(n + 1, np.int64)
                if spans.is_valid:
                    own = spans.values.to_numpy()
                    start = own >> _SPAN_BITS
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + (own & ((1 << _SPAN_BITS) - 1)), -1)
                gone = np.cumsum(edges)[:n] > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((n, int(gone.sum()), runs, p.keep(text, gone)))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_units", "n_removed", "n_spans", "kept"])

    unnamed = every.where("doc_id IS NULL").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return texts.join(spans, "doc_id", "left").unionByName(unnamed).mapInArrow(cut, "doc_id long, n_units long, n_removed long, n_spans long, kept binary")
