"""A Merkle manifest of a dataset: one root over all rows, and a proof for each row.

Rows are numbered within their group and cut into aligned parts of ``fanout ** height`` leaves, each of
which hashes its own subtree. Then parts exchange roots as in a butterfly: in round r, the parts whose
numbers differ in digit r only (to base ``fanout``) swap the roots that they have reached, and each of them
works out their common ancestor. So every part ends up with the group's root and its own upper proof after
as many rounds as the tree has levels, without a pass back down. The groups' roots, in order of the groups,
are the leaves of one more such tree. A digest is the lower-case hex SHA-256 of its children's digests as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ordering import global_index
from vitrine.llm.common import staged

FANOUT = 2
#: Most leaves that one part holds.
PART_LEAVES = 4096
#: What stands beside a node on each level: the digests on its left and on its right, joined.
_PROOF = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as '-' for null, else its text after the text's length in bytes and ':'."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root to which a leaf and the digests beside its path lead."""
    return F.aggregate(proof, leaf, lambda node, p: F.sha2(F.concat(p["left"], node, p["right"]), 256))


def _levels(leaves: Column, height: Column, fanout: int) -> Column:
    """The levels of a part's subtree, leaves first, as arrays of digests."""
    runs = lambda level: F.sequence(F.lit(0), ((F.size(level) - 1) / fanout).cast("int"))
    parents = lambda level: F.transform(runs(level), lambda i: F.sha2(F.array_join(F.slice(level, i * fanout + 1, fanout), ""), 256))
    return F.aggregate(F.array_repeat(F.lit(0), height), F.array(leaves), lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))


def _beside(levels: Column, leaf: Column, fanout: int) -> Column:
    """The proof of leaf number ``leaf`` inside its part."""
    def on_level(level: Column, k: Column) -> Column:
        at = F.floor(leaf / F.pow(F.lit(fanout), k)).cast("int")
        own = at % fanout
        return F.struct(F.array_join(F.slice(level, at - own + 1, own), "").alias("left"),
                        F.array_join(F.slice(level, at + 2, fanout - 1 - own), "").alias("right"))
    return F.transform(F.slice(levels, 1, F.size(levels) - 1), on_level)


def _exchange(parts: DataFrame, rounds: int, fanout: int) -> DataFrame:
    """tree, part, node (now the tree's root) and proof of each part after all rounds.

    ``parts`` has tree, part, node and rounds (those of its tree). Part numbers beyond a tree's last, up to
    a power of the fanout, are taken by empty parts, which pass on what they learn and stay in the result.
    """
    none = F.array().cast(_PROOF)
    last = parts.groupBy("tree", "rounds").agg(F.max("part").alias("last")).withColumn("full", F.pow(F.lit(fanout), "rounds").cast("long"))
    empty = last.where("last + 1 < full").select("tree", F.explode(F.sequence(F.col("last") + 1, F.col("full") - 1)).alias("part"),
                                                 F.lit(None).cast("string").alias("node"), "rounds")
    held = parts.select("tree", "part", "node", "rounds").unionByName(empty).withColumn("proof", none)
    for r in range(rounds):
        digit = F.expr(f"part div {fanout ** r} % {fanout}")
        met = held.groupBy("tree", "rounds", (F.col("part") - digit * fanout ** r).alias("first")).agg(
            F.collect_list(F.struct(digit.alias("digit"), "part", "node", "proof")).alias("met"))
        swapped = met.withColumn("met", F.array_sort("met")).select("*", F.explode("met").alias("own"))
        nodes = lambda keep: F.array_join(F.transform(F.filter("met", keep), lambda m: m["node"]), "")
        both = F.struct(nodes(lambda m: m["digit"] < F.col("own.digit")).alias("left"), nodes(lambda m: m["digit"] > F.col("own.digit")).alias("right"))
        children, grows = nodes(lambda m: m["node"].isNotNull()), F.col("rounds") > r
        held = swapped.select(
            "tree", "own.part", F.when(grows, F.when(children != "", F.sha2(children, 256))).otherwise(F.col("own.node")).alias("node"), "rounds",
            F.when(grows, F.concat("own.proof", F.array(both))).otherwise(F.col("own.proof")).alias("proof"))
    return held.select("tree", "part", "node", "proof")


def _grow(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The leaves (group, key, leaf, row) with their places; the parts after the exchange; the tree of each group."""
    height = max(h for h in range(1, 13) if h == 1 or fanout ** h <= PART_LEAVES)
    numbered = global_index(leaves, ["group", "key", "leaf"], "at")
    groups = staged(numbered.groupBy("group").agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("n")), "manifest-groups")
    depth, size, most = 0, 1, groups.agg(F.max("n")).first()[0] or 0
    levels = F.lit(0)
    while size < most:
        levels = levels + (F.col("n") > size).cast("int")
        depth, size = depth + 1, size * fanout
    groups = groups.select(F.col("group").alias("_group"), "tree", F.least(levels, F.lit(height)).alias("height"),
                           F.greatest(levels - height, F.lit(0)).alias("rounds"))
    placed = numbered.join(groups, numbered["group"].eqNullSafe(groups["_group"])).drop("_group").withColumn("at", F.col("at") - F.col("tree"))
    placed = placed.withColumn("part", F.expr(f"at div {fanout ** height}")).withColumn("at", (F.col("at") % fanout ** height).cast("int"))
    own = placed.groupBy("tree", "part", "height", "rounds").agg(F.array_sort(F.collect_list(F.struct("at", "leaf"))).alias("leaves"))
    roots = own.select("tree", "part", "rounds", F.element_at(F.element_at(_levels(F.col("leaves.leaf"), F.col("height"), fanout), -1), 1).alias("node"))
    parts = _exchange(roots, max(0, depth - height), fanout)
    return placed, staged(parts, "manifest-parts"), groups.select("tree", F.col("_group").alias("group"))


def _with_proofs(placed: DataFrame, parts: DataFrame, fanout: int) -> DataFrame:
    """row and whole proof of each leaf, with the other columns of its part."""
    own = placed.groupBy("tree", "part", "height").agg(F.array_sort(F.collect_list(F.struct("at", "leaf", "row"))).alias("rows"))
    own = own.withColumn("levels", _levels(F.col("rows.leaf"), F.col("height"), fanout))
    rows = own.select("tree", "part", F.inline(F.transform(
        "rows", lambda r: F.struct(r["row"].alias("row"), _beside(F.col("levels"), r["at"], fanout).alias("inner")))))
    others = [c for c in parts.columns if c not in ("tree", "part", "proof")]
    return rows.join(parts, ["tree", "part"]).select("row", *others, F.concat("inner", "proof").alias("proof"))


def prove_rows(leaves: DataFrame, order: list[str], fanout: int = FANOUT) -> DataFrame:
    """The manifest: each row of ``leaves`` with subroot (its group's), root (the dataset's) and proof.

    ``leaves`` has a column group, a digest leaf, those named in ``order`` and any others but maps. Nulls
    come first in both orders, text is ordered bytewise. Rows with equal order are taken by their digest,
    so the root does not depend on how rows are stored. No rows give no manifest.
    """
    rows = staged(leaves.select("group", F.struct(*order).alias("key"), "leaf", F.struct("*").alias("row")), "manifest-leaves")
    placed, parts, groups = _grow(rows, fanout)
    subroots = parts.where("part = 0").join(groups, "tree").select(
        F.lit(0).alias("group"), F.struct("group").alias("key"), F.col("node").alias("leaf"), F.col("tree").alias("row"))
    top_placed, top_parts, _ = _grow(subroots, fanout)
    tops = _with_proofs(top_placed, top_parts.withColumnRenamed("node", "root"), fanout)
    whole = parts.join(tops.select(F.col("row").alias("tree"), "root", F.col("proof").alias("upper")), "tree").select(
        "tree", "part", F.col("node").alias("subroot"), "root", F.concat("proof", "upper").alias("proof"))
    return _with_proofs(placed, whole, fanout).select("row.*", "subroot", "root", "proof")
