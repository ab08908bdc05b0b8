"""Packed sequences: whole, without gaps, and as few as an exhaustive search finds."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, frame
from vitrine.llm import packing


def fewest(lengths, capacity):
    """The smallest number of sequences that hold all pieces, by trying every place for each piece."""
    def fits(rest, free):
        if not rest:
            return True
        return any(fits(rest[1:], free[:i] + [room - rest[0]] + free[i + 1:]) for i, room in enumerate(free) if room >= rest[0] and room not in free[:i])
    n = -(-sum(lengths) // capacity)
    while not fits(sorted(lengths, reverse=True), [capacity] * n):
        n += 1
    return n


def sequences_of(plan, counts, capacity):
    """Each sequence's pieces as (offset, length), read from the plan piece by piece."""
    held = {}
    for length, count in counts.items():
        for rank in range(count):
            _, first, sequence, alike, offset = plan[np.searchsorted(plan[:, 0], length * packing._RANKS + rank, "right") - 1]
            held.setdefault(sequence + (rank - first) % alike, []).append((offset + (rank - first) // alike * length, length))
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return held


def test_plans_hold_all_pieces_in_few_sequences():
    rng, more = random.Random(3), 0
    for _ in range(150):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(1, 11))]
        counts = {x: lengths.count(x) for x in lengths}
        more += len(sequences_of(packing.filling_plan(counts, 20), counts, 20)) - fewest(lengths, 20)
    assert more <= 2
    many = {x: rng.randint(1, 900) for x in range(1, 300)}
    assert len(sequences_of(packing.filling_plan(many, 512), many, 512)) <= -(-sum(x * n for x, n in many.items()) // 512) + 1
    assert packing.filling_plan({}, 20).shape == (0, 5)


def test_documents_come_back_from_their_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(frame(spark).repartition(3), path, capacity=256).cache()
    rows = packed.collect()
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert max(map(len, whole.values())) <= 256 and sum(map(len, whole.values())) == sum(r.length for r in rows)
    library, got = Tokenizer.from_file(path), {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.ids == whole[r.sequence_id][r.offset:r.offset + r.length] and r.start == 256 * r.piece
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        got.setdefault(r.doc_id, []).extend(r.ids)
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t, *_ in documents()}


def test_repeated_rows_and_no_rows(spark):
    twice = frame(spark).unionByName(frame(spark))
    assert packing.pack_documents(twice).count() == 2 * packing.pack_documents(frame(spark)).count()
    assert packing.pack_documents(frame(spark, [])).count() == 0
