"""Byte-pair encoding and decoding with a finite automaton.

The automaton reads tokens: its states are the tokens themselves, and an arc from u to v says that v
may follow u inside a word. It starts with an arc between any two base symbols. Each merge (a, b), in
order, then adds a gadget: the new token takes over a's incoming and b's outgoing arcs as they are at
that time, and the arc from a to b goes. In the finished automaton exactly one path spells a word,
and its arc labels are the word's tokens. Arcs between 49,000 tokens are too many to write out, so an
arc's row in the table is filled in when a word first asks for it, by replaying the gadgets involved.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words, and a quarter as many chunks of unusual text, that a worker remembers: those used last. Each word
#: takes about 600 bytes, and most that are not among the commonest never come again.
MAX_KNOWN = 200_000
#: Texts that are encoded at once.
BLOCK = 1_000
#: White space, printable ASCII and the letters of Latin-1: text whose normal form is its lower case.
_PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
#: What the split pattern means for such text in lower case.
_PLAIN_WORD = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^\t-\r a-zß-öø-ÿ0-9]+")
_SPACES = re.compile(r"[\t-\r ]+")
#: Bytes without a printable Latin-1 character, in byte-level words written with those from 256 on.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_BYTE_LEVEL = {b: 256 + n for n, b in enumerate(_UNPRINTED)}


class MergeAutomaton:
    """Encodes pre-split words whose last symbol carries the end-of-word mark."""

    def __init__(self, vocab: dict[str, int], merges: list, word_end: str = "</w>"):
        self.vocab, self.word_end = vocab, word_end
        #: Length of the longest token for each beginning of three symbols; others have two at most.
        self.reach: dict[str, int] = {}
        for token in vocab:
            body = token.removesuffix(word_end)
            self.reach[body[:3]] = max(len(body), self.reach.get(body[:3], 0))
        self.gadgets: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for order, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right = vocab[a], vocab[b]
            self.gadgets[left, right] = order
            self.parts[vocab[a + b]] = (order, left, right)
        self.arcs: dict[tuple[int, int], bool] = {}

    def follows(self, u: int, v: int) -> bool:
        """Whether the arc from u to v is there; answers are kept in the table."""
        if (known := self.arcs.get((u, v))) is None:
            if len(self.arcs) > 3 * MAX_KNOWN:
                self.arcs.clear()
            known = self.arcs[u, v] = self._replay(u, v)
        return known

    def _replay(self, u: int, v: int) -> bool:
        """Go back to the base symbols that meet between u and v; an earlier gadget there cut the arc.

        Of equal merges the left one comes first: it wins over one that ends in v, not over u's own.
        """
        base, until = (-1, 0, 0), len(self.gadgets)
        while True:
            if self.gadgets.get((u, v), until) < until:
                return False
            of_u, of_v = self.parts.get(u, base), self.parts.get(v, base)
            if of_u is base and of_v is base:
                return True
            if of_u[0] > of_v[0]:
                until, u = of_u[0], of_u[2]
            else:
                until, v = of_v[0] + 1, of_v[1]

    def encode(self, word: str) -> list[int]:
        """Token ids of a word in byte-level characters: follow the one path that spells it."""
        n = len(word)
        if (whole := self.vocab.get(word + self.word_end)) is not None:
            return [whole]
        out, starts, dead = [], [], set()
        at, most = 0, n
        while at < n:
            for end in range(min(most, at + self.reach.get(word[at:at + 3], 2)), at, -1):
                token = self.vocab.get(word[at:end] if end < n else word[at:] + self.word_end)
                if token is not None and end not in dead and (not out or self.follows(out[-1], token)):
                    out.append(token)
                    starts.append(at)
                    at, most = end, n
                    break
            else:
                # One path only leads to each place, so this place is not on the word's.
                dead.add(at)
                out.pop()
                at, most = starts.pop(), at - 1
        return out


class TextEncoder:
    """Encodes whole texts like the tokenizer file it is made from, and decodes ids.

    Texts are split into words by the file's rules, and each distinct word of a block of texts is encoded
    once. With ``library_merges`` the tokenizers library merges the words; otherwise the automaton reads them.
    """

    def __init__(self, spec: str, library_merges: bool = False):
        parsed = json.loads(spec)
        model = parsed["model"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.labels = {i: t for t, i in {**model["vocab"], **self.special}.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        library = Tokenizer.from_str(spec)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer[0]
        self.texts = pa.array([self.labels.get(i, "") for i in range(max(self.labels) + 1)], pa.string())
        if library_merges:
            self.merge = lambda word: [t.id for t in library.model.tokenize(word)]
        else:
            self.merge = MergeAutomaton(model["vocab"], model["merges"], model["end_of_word_suffix"]).encode
        self._word = lru_cache(MAX_KNOWN)(self._ids)
        self._chunk = lru_cache(MAX_KNOWN // 4)(self._split_unusual)

    def _ids(self, word: str) -> bytes:
        """A word's ids as 32-bit numbers, which take little room among the known words."""
        if word in self.special:
            return array("i", [self.special[word]]).tobytes()
        plain = word.isascii() and word.isprintable()
        return array("i", self.merge(word if plain else word.encode().decode("latin-1").translate(_BYTE_LEVEL))).tobytes()

    def _split_unusual(self, chunk: str) -> list[str]:
        return [w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(chunk))]

    def split(self, text: str) -> list[str]:
        """The words of a text in normal form; special tokens are words of their own."""
        if self.cut and "<" in text and len(pieces := self.cut.split(text)) > 1:
            return [w for p in pieces for w in ([p] if p in self.special else self.split(p))]
        if _PLAIN.fullmatch(text):
            return _PLAIN_WORD.findall(text.lower())
        words = []
        for chunk in _SPACES.split(text):
            words += _PLAIN_WORD.findall(chunk.lower()) if _PLAIN.fullmatch(chunk) else self._chunk(chunk)
        return words

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, none for a null."""
        blocks = [self._block(texts.slice(at, BLOCK)) for at in range(0, len(texts), BLOCK)]
        return pa.concat_arrays(blocks) if blocks else pa.array([], pa.list_(pa.int32()))

    def _block(self, texts: pa.Array) -> pa.Array:
        words = [self.split(t) if t else [] for t in texts.to_pylist()]
        firsts = np.cumsum([0, *map(len, words)])
        coded = pa.array(chain.from_iterable(words), pa.string()).dictionary_encode()
        distinct = list(map(self._word, coded.dictionary.to_pylist()))
        sizes = np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
        ids = np.frombuffer(b"".join(distinct), np.int32)
        which = coded.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[which])))
        shift = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        own = ids[np.repeat(shift, sizes[which]) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(ends[firsts], pa.int32()), pa.array(own))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The labels of each list's ids joined by spaces; empty for a null."""
        ids = ids.fill_null([])
        labels = self.texts.take(ids.flatten())
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, labels), " ")


_encoders: dict[tuple[str, bool], TextEncoder] = {}


def encoder(spec: str, library_merges: bool = False) -> TextEncoder:
    """One encoder per tokenizer in each worker, so what it has learned serves later tasks."""
    if (spec, library_merges) not in _encoders:
        _encoders[spec, library_merges] = TextEncoder(spec, library_merges)
    return _encoders[spec, library_merges]


def tokenizer_spec(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file that the driver reads, by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class BpeCodec:
    """Column functions for a tokenizer file with end-of-word marks: ``encode``, ``decode`` and ``encode_decode``.

    The last gives a struct of a text's ids and what they decode to. One Python worker does both, where two
    functions in a row would keep a worker each, with a tokenizer of its own.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        spec = tokenizer_spec(spark, path)

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return encoder(spec.value).encode(texts)

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return encoder(spec.value).decode(ids)

        @F.arrow_udf("ids array<int>, decoded string")
        def encode_decode(texts: pa.Array) -> pa.Array:
            codec = encoder(spec.value)
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

        self.encode, self.decode, self.encode_decode = encode, decode, encode_decode


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, ids and decoded of each whole text; null and empty texts have no ids and decode to ''.

    Special tokens written in a text become their own ids. Decoded text is the tokens' labels joined
    by spaces, end-of-word marks included.
    """
    codec = BpeCodec(docs.sparkSession, path)
    return docs.select("doc_id", codec.encode_decode("text").alias("coded")).select("doc_id", "coded.ids", "coded.decoded")
