"""Mixing sources to target weights.

Words are summed per source, a target is derived for each source, and target over size is its
repetition rate. Each document is then taken floor(rate) times, plus once more when a draw seeded
by its id falls below the fraction of the rate. A source with few or very long documents can land
far from its target under any single seed, so every source tries ``N_SEEDS`` seeds in the same
aggregation and keeps the one whose total comes closest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import n_words, staged

N_SEEDS = 32


def _draw(seed):
    """A number in [0, 1) that depends on the document's id and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", seed), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: tuple = (5, 2, 1), share: float = 1.5, max_rate: float = 2.0) -> DataFrame:
    """One row per source: source, source_size, target, rate.

    ``sizes`` has source and size. Sources take ``weights`` in turn by code point, null last, and
    share ``share`` times all words; no target exceeds ``max_rate`` times its source's size, and
    what is cut there is shared again by weight. Sorted by cap over weight, capped sources come
    first, so running sums find the common level that the rest reach. There is one row per source
    here, however many documents there are.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int") + 1))
    weighed = weighed.withColumn("cap", F.col("source_size") * F.lit(max_rate))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everywhere) * F.lit(share)
    level = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = weighed.withColumn("level", level)
    reached = F.min(F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "level")))
    target = F.least("cap", F.coalesce(reached.over(everywhere)["level"] * F.col("weight"), F.col("cap")))
    return levels.withColumn("target", target).select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: tuple = (5, 2, 1), share: float = 1.5, max_rate: float = 2.0) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies, taken.

    ``docs`` needs doc_id, text and source; other columns are ignored. Null and empty texts have
    size 0 and take part without weight; a null source is a source of its own. Rows that repeat a
    doc_id are drawn alike. Results depend on the rows alone, not on their order or partitions.
    """
    sized = staged(docs.select("doc_id", "source", n_words("text").alias("size")), "mix-sizes")
    targets = staged(source_targets(sized, weights, share, max_rate), "mix-targets")
    rated = _with_source(sized, targets)
    fraction = F.col("rate") - F.floor("rate")
    totals = rated.groupBy("source").agg(
        F.first("target").alias("target"), F.first(F.floor("rate") * F.col("source_size")).alias("whole"),
        *[F.sum(F.when(_draw(F.lit(k)) < fraction, F.col("size")).otherwise(0)).alias(f"drawn_{k}") for k in range(N_SEEDS)])
    misses = [F.struct(F.abs(F.col("whole") + F.col(f"drawn_{k}") - F.col("target")).alias("miss"), F.lit(k).alias("seed"))
              for k in range(N_SEEDS)]
    seeds = totals.select("source", F.array_min(F.array(*misses))["seed"].alias("seed"))
    copies = F.floor("rate") + F.when(_draw(F.col("seed")) < fraction, 1).otherwise(0)
    return _with_source(rated, seeds).withColumn("copies", copies.cast("long")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def _with_source(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Join the one-row-per-source table, matching the null source too."""
    other = by_source.withColumnRenamed("source", "_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mixed_documents(docs: DataFrame, **mix) -> DataFrame:
    """The mixed corpus itself: the rows of ``docs``, each as often as the mix takes it.

    All columns are kept, whatever their names. A row with an empty text counts as taken once or
    not at all by its rate, like any other.
    """
    counts = mix_sources(docs, **mix).select(F.col("doc_id").alias("_id"), "copies").groupBy("_id").agg(F.max("copies").alias("_copies"))
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_key"))
    taken = rows.join(counts.where("_copies > 0"), F.col("_key").eqNullSafe(F.col("_id")))
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select("_row.*")
