"""Near duplicates: MinHash signatures in a forest of sorted orders, links confirmed on whole sets.

Documents are sets of five-word shingles. Each has a signature of ``N_HASHES`` smallest hashes, read
from ``N_ORDERS`` starting points: as many sorted orders of the corpus. Two texts at the threshold
agree on the first ``DEPTH`` values of an order with probability 0.42, so all orders miss them once
in 40 million pairs. Texts that begin alike are a region. In a region, each text is compared with its
neighbours in the order, those with the longest common prefix: where a region is crowded these agree
far deeper than where it is not. It is also compared with the region's centre, the text that shares
most regions with others, to which a group of edited copies leads back. Where that leaves several
groups in a region, each text looks for a link among more neighbours outside its own group. These
searches are quick but may miss links in crowded regions, such as pages of one template. So the texts
of all regions that still hold several groups are joined on their rarest shingles, which finds every
link left between two groups. Every link is confirmed on the shingle sets of both texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from vitrine.llm.common import staged
from vitrine.llm.components import components
from vitrine.llm.repeats import Hashes, word_hashes

SHINGLE = 5
MIN_PERCENT = 75
N_HASHES, N_ORDERS, DEPTH, LABEL = 96, 32, 3, 10
#: Neighbours on each side in the wider search, and the share of signature values that make one worth
#: reading: four standard deviations below the threshold.
REACH, MIN_AGREED = 8, 0.57
_FACTORS = (np.random.default_rng(5).integers(1, 1 << 63, N_HASHES, np.int64).astype(np.uint64) << np.uint64(1)) | np.uint64(1)
_SIGNED = StructType([StructField("n_shingles", LongType()), StructField("a", LongType()), StructField("b", LongType()),
                      StructField("signature", BinaryType()), StructField("brief", BinaryType())])


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles, A-Z in lower case; a shorter text is one shingle."""
    units = word_hashes((text or "").encode().lower())
    if not len(units):
        return units
    size = min(SHINGLE, len(units))
    start = np.arange(len(units) - size + 1)
    return np.unique(Hashes(units).of(start, start + size) + np.uint64(size))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest of the set's hashes under each of ``N_HASHES`` permutations, upper halves."""
    low = np.full(N_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 512):
        np.minimum(low, np.multiply.outer(_FACTORS, hashes[at:at + 512]).min(axis=1), out=low)
    return (low >> np.uint64(32)).astype(">u4")


@F.arrow_udf(_SIGNED)
def _signed(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        own = shingles(text.as_py())
        # Two sums over the set tell equal sets apart from all others.
        sums = [int(x.sum().view(np.int64)) if len(own) else 0 for x in (own, (own ^ (own >> np.uint64(29))) * _FACTORS[0])]
        low = signature(own).tobytes() if len(own) else None
        rows.append((len(own), *sums, low, low and low[3::4]))
    n, a, b, low, brief = zip(*rows) if rows else ((),) * 5
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(low, pa.binary()), pa.array(brief, pa.binary())],
                                      ["n_shingles", "a", "b", "signature", "brief"])


@F.arrow_udf(LongType())
def _common(left: pa.Array, right: pa.Array) -> pa.Array:
    """Number of shingles that two texts share; the last left text's set serves its next rows too."""
    out, last, own = [], None, None
    for x, y in zip(left, right):
        if (x := x.as_py()) != last:
            last, own = x, shingles(x)
        out.append(len(np.intersect1d(own, shingles(y.as_py()), assume_unique=True)))
    return pa.array(out, pa.int64())


@F.arrow_udf(ArrayType(LongType()))
def _shingles(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(text.as_py()).view(np.int64) for text in texts], pa.list_(pa.int64()))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are alike enough."""
    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"{c}_text"), F.col("n_shingles").alias(f"{c}_n"))
    both = pairs.join(side("b"), "b").join(side("a"), "a").where(f"100 * least(a_n, b_n) >= {MIN_PERCENT} * greatest(a_n, b_n)")
    both = both.withColumn("common", _common("a_text", "b_text"))
    return both.where(f"100 * common >= {MIN_PERCENT} * (a_n + b_n - common)").select("a", "b")


def _pair(x, y) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _neighbours(shared: DataFrame, reach: int) -> DataFrame:
    """Pairs from different groups that stand ``reach`` places apart at most in a region's order.

    The order is cut into ranges of equal size, so no region, however crowded, is one task's.
    """

    def adjacent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            region, doc, group = (rows[c].to_numpy() for c in ("region", "doc_id", "group"))
            brief = np.frombuffer(b"".join(rows["brief"].to_pylist()), np.uint8).reshape(-1, N_HASHES)
            for k in range(1, min(reach + 1, len(doc))):
                at = np.flatnonzero((region[k:] == region[:-k]) & (group[k:] != group[:-k]))
                at = at[(brief[at] == brief[at + k]).mean(axis=1) >= MIN_AGREED] if len(at) else at
                yield pa.RecordBatch.from_arrays([pa.array(doc[at]), pa.array(doc[at + k])], ["x", "y"])
            held = rows.slice(max(0, len(doc) - reach)).combine_chunks().to_batches()[0]

    keys = ("region", "label", "doc_id")
    ordered = shared.repartitionByRange(*keys).sortWithinPartitions(*keys).select("region", "doc_id", "group", "brief")
    return ordered.mapInArrow(adjacent, "x long, y long").select(*_pair("x", "y")).distinct()


def _centres(shared: DataFrame) -> DataFrame:
    """Each text with the centre of every region it is in."""
    crowd = shared.groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    score = shared.join(crowd, "region").groupBy("doc_id").agg(F.sum("n").alias("score"))
    centre = shared.join(score, "doc_id").groupBy("region").agg(F.max(F.struct("score", (-F.col("doc_id")).alias("doc"))).alias("top"))
    pairs = shared.join(centre, "region").select("doc_id", (-F.col("top.doc")).alias("centre")).where("doc_id <> centre")
    return pairs.select(*_pair("doc_id", "centre"))


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """The shingles by which a text can be found, with how many of its shingles are left from each on.

    A text's shingles are ordered from rare to common, alike in all texts. Two texts share nothing
    before their first common shingle, so enough must be left there for all that they have to share:
    ``MIN_PERCENT`` of the larger text at least.
    """
    sets = staged(texts.select("doc_id", "group", "n_shingles", _shingles("text").alias("shingles")), "shingles")
    rows = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    # A shingle of one text only finds nothing, but it comes before the others.
    counts = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ordered = rows.join(counts, "shingle").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    placed = ordered.join(sets.drop("shingles"), "doc_id").select("doc_id", "group", "n_shingles", F.posexplode("common").alias("at", "c"), F.size("common").alias("n"))
    left = placed.select("doc_id", "group", "n_shingles", F.col("c.shingle").alias("shingle"), (F.col("n") - F.col("at")).alias("left"))
    return left.where(f"100 * left >= {MIN_PERCENT} * n_shingles")


def _across_groups(texts: DataFrame) -> DataFrame:
    """All pairs from different groups that can be alike enough, by a prefix filter on rare shingles."""
    rows = staged(_rare_shingles(texts), "rare-shingles")
    sizes = rows.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("n", "group"))["group"].alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    rows = rows.join(largest, "shingle").withColumn("in_largest", F.col("group") == F.col("largest"))
    # Texts of a shingle's largest group meet those of other groups only, never each other.
    meets = F.explode(F.when(F.col("in_largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("in_largest")
    side = lambda c: [F.col("doc_id").alias(c), F.col("group").alias(f"{c}_group"), F.col("n_shingles").alias(f"{c}_n"), F.col("left").alias(f"{c}_left")]
    larger = rows.select("shingle", meets, *side("x"))
    # The smaller text of a pair has to share more of its own shingles, so fewer of them can be the first.
    smaller = rows.where(f"{100 + MIN_PERCENT} * left >= {2 * MIN_PERCENT} * n_shingles").select("shingle", "in_largest", *side("y"))
    alike = f"x_group <> y_group AND x_n >= y_n AND {100 + MIN_PERCENT} * least(x_left, y_left) >= {MIN_PERCENT} * (x_n + y_n)"
    return larger.join(smaller, ["shingle", "in_largest"]).where(alike).select(*_pair("x", "y")).distinct()


def _split(shared: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of regions that hold several groups of linked texts, each with its group."""
    groups = components(links).withColumnRenamed("node", "doc_id")
    placed = shared.join(groups, "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id")).drop("component")
    split = placed.groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    return placed.join(split, "region", "left_semi")


def _links(shared: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed links that join all texts of a group, though not every link within it."""
    first = _neighbours(shared.withColumn("group", F.col("doc_id")), 1).unionByName(_centres(shared))
    tried = staged(first.distinct(), "candidates")
    links = staged(_confirmed(tried, texts), "confirmed")
    wider = lambda: _neighbours(_split(shared, links), REACH)
    rest = lambda: _across_groups(texts.join(_split(shared, links).select("doc_id", "group").distinct(), "doc_id"))
    for search in (wider, rest):
        fresh = staged(search().join(tried, ["a", "b"], "left_anti"), "candidates")
        tried, links = tried.unionByName(fresh), links.unionByName(staged(_confirmed(fresh, texts), "confirmed"))
    return links


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    component_id is the smallest doc_id that links lead to, itself included; that document is kept.
    Null, empty and all-space texts have no shingles and no links. Rows that repeat a doc_id count as
    one document; rows without one are linked with nothing and kept.
    """
    signed = staged(docs.select("doc_id", _signed("text").alias("s")).select("doc_id", "s.*"), "signatures")
    sets = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("a", "b", "n_shingles").agg(
        F.min("doc_id").alias("first"), F.first("signature").alias("signature"), F.first("brief").alias("brief"))
    firsts = staged(sets, "distinct-sets")

    value = 4
    orders = F.explode(F.transform(F.sequence(F.lit(0), F.lit(N_ORDERS - 1)), lambda k: F.struct(
        F.xxhash64(k, F.substring("signature", k * DEPTH * value + 1, F.lit(DEPTH * value))).alias("region"),
        F.substring(F.concat("signature", "signature"), k * DEPTH * value + 1, F.lit(LABEL * value)).alias("label"))))
    signatures = firsts.withColumnRenamed("first", "doc_id")
    # Most texts are alone in all their regions. Ids alone tell which are not; only those are looked at further.
    rows = signatures.select("doc_id", orders.alias("o")).select("doc_id", "o.region")
    common = rows.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("region")
    found = staged(rows.join(common, "region", "left_semi").groupBy("doc_id").agg(F.collect_set("region").alias("common")), "in-common")
    placed = signatures.join(found, "doc_id").select("doc_id", "brief", "common", orders.alias("o")).where("array_contains(common, o.region)")
    shared = staged(placed.select("doc_id", "brief", "o.region", "o.label"), "regions")
    sizes = signatures.select("doc_id", "n_shingles").join(found.select("doc_id"), "doc_id")
    texts = staged(sizes.join(docs.select("doc_id", "text").where("text IS NOT NULL"), "doc_id"), "texts")

    links = _links(shared, texts)
    groups = components(links).select(F.col("node").alias("first"), "component")
    member = firsts.join(groups, "first", "left").select("a", "b", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    joined = signed.select("doc_id", "a", "b", "n_shingles").join(member, ["a", "b", "n_shingles"], "left")
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return joined.withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))).select(
        "doc_id", "n_shingles", "component_id", F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates of a kept document, with all their columns."""
    dropped = near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("_dropped")).distinct()
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_key"))
    return rows.join(dropped, F.col("_key") == F.col("_dropped"), "left_anti").select("_row.*")
