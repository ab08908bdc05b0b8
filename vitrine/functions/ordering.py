"""A consecutive 0-based index along a global sort order, without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one task. Here the data is
range-partitioned by ``orderBy``, each row takes ``monotonically_increasing_id`` (partition
number in the upper bits, row number within the partition in the lower 33 bits), and the index
is the row number plus the row count of all earlier partitions. The per-partition counts are
one row per partition, so broadcasting them is bounded by the partition count, not the data.
The sorted frame is checkpointed first so that recomputation cannot renumber rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import checkpoint_dir

_LOW_BITS = 33


def global_index(df: DataFrame, order: list, name: str = "idx") -> DataFrame:
    """``df`` with a column ``name``: 0, 1, 2, ... in ``order`` (ties must be broken by ``order``)."""
    checkpoint_dir(df.sparkSession)
    ranked = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    parts = ranked.select(F.shiftright("_mid", _LOW_BITS).alias("_pid")).groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"))
    offsets = parts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    low = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    with_pid = ranked.withColumn("_pid", F.shiftright("_mid", _LOW_BITS))
    out = with_pid.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_offset") + low).cast("bigint"))
    return out.drop("_pid", "_mid", "_offset")
