"""The seller daily order summary kept current while order rows arrive as a stream.

Orders are reloaded: a later row of the same order replaces its earlier state, even when it
arrives days later, and an order leaves the approved counts when its newest state is not
approved. The stream keeps the newest row of every order with a streaming aggregation keyed by
``order_id`` in update mode: ``min_by`` over the same preference as the batch
``latest_order_state`` (a JVM aggregate whose state lives in the state store), plus the set of São
Paulo days the order's rows were ever on. Each micro-batch therefore holds the new newest row
of every order it changed.

``foreachBatch`` keeps a table of newest rows partitioned by day. For every day a changed order
is or was on, the day's partition is rebuilt: its rows minus the changed orders, plus the
changed orders whose newest row falls on that day. The summary of those days is then
recomputed from the rebuilt partitions and replaces the old summary days. Both writes replace
whole partitions with the same content on a replay, so a restart from the checkpoint converges
to the same summary.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.timecols import sao_paulo_day
from vitrine.operators.orders import ORDER_COLUMNS, summarize_seller_days
from vitrine.session import checkpoint_dir
from vitrine.sources.sinks import read_slices, replace_slices, staged, table_exists
from vitrine.sources.tables import file_stream

_REST = [c for c in ORDER_COLUMNS if c != "order_id"]
_OTHERS = [c for c in _REST if c not in ("process_time", "payment_status", "quantity")]


def newest_rows(orders: DataFrame) -> DataFrame:
    """Streaming-safe newest row per order (the batch tie-break) and every day its rows were on."""
    preference = F.struct(
        (-F.unix_micros("process_time")).alias("newest"),
        F.col("payment_status").alias("status_order"),
        F.col("quantity").alias("quantity_order"),
        *[F.col(c).alias(f"{c}_order") for c in _OTHERS],
    )
    keyed = orders.withColumn("sp_day", sao_paulo_day("date_created"))
    agg = keyed.groupBy("order_id").agg(
        F.min_by(F.struct(*_REST, "sp_day"), preference).alias("_row"),
        F.collect_set("sp_day").alias("days_seen"),
    )
    return agg.select("order_id", *[F.col(f"_row.{c}").alias(c) for c in [*_REST, "sp_day"]], "days_seen")


class SellerSummaryStream:
    """Paths and steps of the streaming seller daily summary."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.latest = os.path.join(out_dir, "latest")
        self.summary = os.path.join(out_dir, "summary")
        self.checkpoint = os.path.join(out_dir, "checkpoint")

    def process(self, changed: DataFrame, batch_id: int) -> None:
        changed = staged(changed, "changed-orders", self.spark)
        days = changed.select(F.explode("days_seen").alias("sp_day")).distinct().persist()
        if days.limit(1).count() == 0:
            days.unpersist()
            return
        fresh = changed.drop("days_seen")
        rebuilt = fresh.join(days, "sp_day", "left_semi")
        if table_exists(self.spark, self.latest):
            current = read_slices(self.spark, self.latest).join(days, "sp_day", "left_semi")
            kept = current.join(fresh.select("order_id"), "order_id", "left_anti")
            # The day partitions are rebuilt from their own old rows: materialise before overwriting them.
            rebuilt = staged(kept.unionByName(rebuilt), "rebuilt-days")
        replace_slices(rebuilt, self.latest, ["sp_day"], days)
        day_rows = read_slices(self.spark, self.latest).join(days, "sp_day", "left_semi")
        summary = summarize_seller_days(day_rows.drop("sp_day")).withColumnRenamed("day", "sp_day")
        replace_slices(summary, self.summary, ["sp_day"], days)
        days.unpersist()

    def run(self, source: str, schema, max_files_per_trigger: int | None = None) -> None:
        checkpoint_dir(self.spark)
        reader, source = file_stream(self.spark, source, schema, max_files_per_trigger)
        changes = newest_rows(reader.parquet(source))
        query = (changes.writeStream.outputMode("update").foreachBatch(self.process)
                 .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def result(self) -> DataFrame:
        rows = read_slices(self.spark, self.summary)
        return rows.select("seller_id", F.col("sp_day").alias("day"), "n_orders", "approved_orders", "units", "revenue")
