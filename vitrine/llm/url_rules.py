"""Allow and block rules for urls, looked up in Bloom filter cascades instead of joins.

A rule names a host with all its subdomains and a folder, such as ``example.net/en/``. The keys under
which a url could be listed are the ends of its host joined to the beginnings of its path. A cascade
holds one list: its first filter encodes the listed keys, the second those keys of the corpus that
pass the first by mistake, the third the listed keys that pass the second, and so on until a level
lets none through. Because levels are built over every key that the corpus can ask for, the answer
is exact for all of them, and millions of urls are judged without moving them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import staged

#: Filters go to every executor and take 8 bytes per listed key at most, 64 MB in all. Longer lists are
#: split by hash into several cascades, which are asked one after the other.
MAX_KEYS = 8 << 20
_ASCII = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url):
    """Host (A-Z lower-cased) and path of a url column; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), *_ASCII), part(2)


def _hashes(key):
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(key, F.lit(1)).alias("b"))


def _in_filters(levels, a, b) -> np.ndarray:
    """For keys with hashes a and b, how many filters in a row hold them, from the first on."""
    depth, alive = np.zeros(len(a), np.int64), np.ones(len(a), bool)
    for level, (words, n_hashes) in enumerate(levels):
        places = _places(a, b, level, n_hashes, 64 * len(words))
        alive &= ((words[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1)).astype(bool).all(axis=0)
        depth += alive
    return depth


def _places(a, b, level: int, n_hashes: int, n_bits: int) -> np.ndarray:
    """The bits of keys with hashes a and b: a row per hash function. Each level has functions of its own."""
    a, b = a.astype(np.uint64), b.astype(np.uint64) | np.uint64(1)
    mixed = np.array([a + np.uint64(64 * level + i) * b for i in range(n_hashes)])
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) % np.uint64(n_bits)


class Cascade:
    """Exact membership for every key of the universe that it was built over."""

    def __init__(self, levels: list[tuple[np.ndarray, int]]):
        self.levels = levels

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> Cascade:
        """``listed`` and ``universe`` have a column ``key``; null keys are left out.

        The first filter lets about as many other keys through as are listed, each later one half.
        So the whole takes some bits per listed key, times the logarithm of the universe over it.
        """
        marks = listed.select("key", F.lit(True).alias("inside")).distinct()
        keys = staged(universe.select("key").where("key IS NOT NULL").distinct().join(marks, "key", "left").select(
            _hashes("key").alias("h"), F.coalesce("inside", F.lit(False)).alias("inside")).select("h.*", "inside"), "cascade-keys")
        levels: list[tuple[np.ndarray, int]] = []
        inside = True
        while True:
            passing = keys if not levels else keys.where(_passes(keys, levels))
            counts = dict(passing.groupBy("inside").count().collect())
            mine, others = counts.get(inside, 0), counts.get(not inside, 0)
            if not mine:
                return cls(levels)
            rate = min(0.5, mine / (1.5 * others)) if others and not levels else 0.5
            n_hashes = max(1, round(-np.log2(rate)))
            n_bits = 64 * max(1, int(np.ceil(1.45 * mine * n_hashes / 64)))
            levels.append((_filter(passing.where(F.col("inside") == inside), len(levels), n_hashes, n_bits), n_hashes))
            inside = not inside

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether keys with hashes a and b are listed: the first filter without a key decides."""
        return _in_filters(self.levels, a, b) % 2 == 1


def _passes(keys: DataFrame, levels):
    """Condition on columns a and b: the key is in every filter so far."""
    sent = keys.sparkSession.sparkContext.broadcast(levels)

    @F.pandas_udf("boolean")
    def passes(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(_in_filters(sent.value, a.to_numpy(), b.to_numpy()) == len(sent.value))

    return passes("a", "b")


def _filter(keys: DataFrame, level: int, n_hashes: int, n_bits: int) -> np.ndarray:
    """A Bloom filter of ``keys`` as 64-bit words, put together from the executors' parts."""

    @F.pandas_udf("array<long>")
    def places(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(list(_places(a.to_numpy(), b.to_numpy(), level, n_hashes, n_bits).T.astype(np.int64)))

    bits = keys.select(F.explode(places("a", "b")).alias("at"))
    word = bits.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 AS int))")).alias("bits"))
    words = np.zeros(n_bits // 64, np.int64)
    for at, value in word.toPandas().itertuples(index=False):
        words[at] = value
    return words.view(np.uint64)


def _rule_keys(host, path, labels: int, folders: int):
    """Keys under which a url could be listed, longest first, as far as rules go."""
    n_labels = F.when(host == "", 0).otherwise(F.size(F.split(host, r"\.", -1)))
    n_folders = F.size(F.split(path, "/", -1)) - 1
    key = lambda i, k: F.concat(F.substring_index(host, ".", -i), F.substring_index(path, "/", k), F.lit("/"))
    keys = [F.when((n_labels >= i) & (n_folders >= k), F.struct((-F.length(key(i, k))).alias("n"), key(i, k).alias("key")))
            for i in range(1, labels + 1) for k in range(1, folders + 1)]
    return F.transform(F.sort_array(F.array_compact(F.array(*keys))), lambda x: x["key"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of each url.

    ``rules`` has rule (host and folder, ending in a slash) and verdict (``allow`` or ``block``); a
    rule may stand there once. The longest rule that fits decides, and ``default`` where none does.
    Null urls and those without ``://`` have an empty host and path, which no rule fits. Without any
    rule all urls get ``default``.
    """
    depth = rules.select(
        F.count(F.lit(1)).alias("n"),
        F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\.", -1))).alias("labels"),
        F.max(F.size(F.split("rule", "/", -1)) - 1).alias("folders")).first()
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.withColumn("keys", _rule_keys(F.col("host"), F.col("path"), depth.labels or 1, depth.folders or 1))
    universe = judged.select(F.explode("keys").alias("key")).distinct()
    cascades = 1 + depth.n // MAX_KEYS
    if cascades > 1:
        universe = staged(universe, "url-keys")
    judged = judged.withColumn("found", F.lit(None).cast("struct<at: int, verdict: string>"))
    for number in range(cascades):
        own = lambda keys: keys.where(F.pmod(F.xxhash64("key"), F.lit(cascades)) == number)
        listed = {v: own(rules.where(F.col("verdict") == v).select(F.col("rule").alias("key"))) for v in ("allow", "block")}
        now = _first_listed({v: Cascade.build(keys, own(universe)) for v, keys in listed.items()}, cascades, number, pages.sparkSession)
        judged = judged.withColumn("now", now(F.transform("keys", _hashes)))
        sooner = F.col("now.at").isNotNull() & (F.col("found.at").isNull() | (F.col("now.at") < F.col("found.at")))
        judged = judged.withColumn("found", F.when(sooner, F.col("now")).otherwise(F.col("found"))).drop("now")
        if cascades > 1:
            judged = staged(judged, "judged-urls")
    return judged.select("page_id", "host", "path", F.get("keys", F.col("found.at")).alias("rule"),
                         F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def _first_listed(cascades: dict[str, Cascade], n: int, number: int, spark: SparkSession):
    """Function of a url's key hashes: place and verdict of the first listed key, of those that fall to cascade ``number`` of ``n``."""
    sent = spark.sparkContext.broadcast(cascades)

    @F.pandas_udf("struct<at: int, verdict: string>")
    def first_listed(hashes: pd.Series) -> pd.DataFrame:
        sizes = hashes.str.len().to_numpy()
        row, flat = np.repeat(np.arange(len(sizes)), sizes), [h for own in hashes for h in own]
        a, b = (np.array([h[k] for h in flat], np.int64) for k in ("a", "b"))
        at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out = pd.DataFrame({"at": pd.array([None] * len(sizes), "Int32"), "verdict": None})
        hits = [pd.DataFrame({"row": row[m], "at": at[m], "verdict": v}) for v, c in sent.value.items() if (m := c.contains(a, b) & (a % n == number)).any()]
        if hits:
            best = pd.concat(hits).sort_values(["row", "at"]).drop_duplicates("row").set_index("row")
            out.loc[best.index, "at"] = best["at"].astype("Int32")
            out.loc[best.index, "verdict"] = best["verdict"]
        return out

    return first_listed
