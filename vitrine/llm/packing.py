"""Packing tokenised documents into sequences of a fixed size, as few of them as possible.

Sequences are filled one after the other. For each, subset sums over the lengths still to be had, kept
as the bits of one number, tell which combination with the longest remaining piece fills it best; that
combination is then removed. What to combine depends on lengths only, and there are no more lengths than
a sequence has places. So the plan is made from the number of pieces of each length, and a combination is
taken as often as these numbers allow at once. Executors cut, count and place the pieces themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import staged
from vitrine.llm.tokens import BLOCK, encoder, tokenizer_spec

CAPACITY = 4096
END_ID = 1
#: Ranks among pieces of one length stay below this.
_RANKS = 1 << 48
_PIECE = "doc_id long, piece int, start long, length int, ids array<int>, ids_crc32 long, task int, nth long"


def fullest(left: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination that fills ``capacity`` best among those with the longest length, as length: times.

    ``left`` holds the number of pieces per length, longest first. Of equal fillings, longer pieces win.
    """
    longest = next(iter(left))
    room, sums, steps = capacity - longest, 1, []
    for length, count in left.items():
        count, some = min(count - (length == longest), room // length), 1
        while count > 0 and not sums >> room & 1:
            times = min(some, count)
            steps.append((length, times, sums))
            sums |= (sums << times * length) & ((2 << room) - 1)
            count, some = count - times, 2 * some
    chosen, total = {longest: 1}, sums.bit_length() - 1
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + times
            total -= times * length
    return chosen


def filling_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go by length and rank among the pieces of that length.

    One row per length of a combination: key (length and first rank), first rank, first sequence, number
    of sequences filled alike, offset of the first such piece. Rows are ordered by key.
    """
    left, used, rows, sequence = dict(sorted(counts.items(), reverse=True)), dict.fromkeys(counts, 0), [], 0
    while left:
        chosen, offset = fullest(left, capacity), 0
        alike = min(left[length] // times for length, times in chosen.items())
        for length, times in chosen.items():
            rows.append((length * _RANKS + used[length], used[length], sequence, alike, offset))
            offset += times * length
            used[length] += times * alike
            left[length] -= times * alike
            if not left[length]:
                del left[length]
        sequence += alike
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _cut(ids: pa.Array, capacity: int, end: int):
    """Pieces of each document's ids with ``end`` after them: document, piece, start, length and all ids."""
    ends = ids.offsets.to_numpy().astype(np.int64)
    flat = np.insert(ids.values.to_numpy()[ends[0]:ends[-1]], ends[1:] - ends[0], end).astype(np.int32)
    ends = ends - ends[0] + np.arange(len(ends))
    size = np.diff(ends)
    pieces = -(-size // capacity)
    doc = np.repeat(np.arange(len(size)), pieces)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return doc, piece, piece * capacity, np.minimum(capacity, size[doc] - piece * capacity), flat


def token_pieces(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY, end: int = END_ID) -> DataFrame:
    """The pieces of each document with their ids, counted per length (nth) in each task that writes them."""
    spec = tokenizer_spec(docs.sparkSession, path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(spec.value, library_merges=True).encode, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK)):
            doc, piece, start, length, flat = _cut(encode(batch.column("text")), capacity, end)
            order, many = np.argsort(length, kind="stable"), np.bincount(length, minlength=capacity + 1)
            nth = np.empty(len(doc), np.int64)
            nth[order] = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(seen, many)
            seen += many
            ends = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
            raw = memoryview(flat.astype("<u4").tobytes())
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(length, pa.int32()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                pa.array(crc, pa.int64()), pa.array(np.full(len(doc), task), pa.int32()), pa.array(nth)],
                ["doc_id", "piece", "start", "length", "ids", "ids_crc32", "task", "nth"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECE)


def pack_documents(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY, end: int = END_ID) -> DataFrame:
    """Each document's pieces with the sequence that holds them and their offset there.

    Columns: doc_id, piece, start (ids of the document before it), length, ids, ids_crc32 (checksum of the
    ids as little-endian 32-bit numbers), sequence_id, offset. Every row of ``docs`` is packed, repeated
    ones and those without doc_id too; a null or empty text is a piece of the end mark alone. Only documents
    longer than ``capacity`` are cut. The driver sees one count per length, ``capacity`` counts at most.
    """
    pieces = staged(token_pieces(docs, path, capacity, end), "pieces")
    counts = staged(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    plan = docs.sparkSession.sparkContext.broadcast(filling_plan(
        {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy().astype(np.int64), ranks.to_numpy()
        rows = plan.value[np.searchsorted(plan.value[:, 0], length * _RANKS + rank, "right") - 1]
        later, (sequence, alike, offset) = rank - rows[:, 1], rows[:, 2:].T
        return pa.StructArray.from_arrays([pa.array(sequence + later % alike), pa.array(offset + later // alike * length)],
                                          ["sequence_id", "offset"])

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("length", "task", F.coalesce(before, F.lit(0)).alias("before"))
    ranked = pieces.join(offsets, ["length", "task"])
    placed = ranked.withColumn("_at", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "ids_crc32",
                         "_at.sequence_id", "_at.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and ids of each whole sequence: its pieces in order of their offsets."""
    held = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("held"))
    return held.select("sequence_id", F.flatten(F.col("held.ids")).alias("ids"))
