"""Ledger-driven incremental loads: pending slices in, replaced slices and a marked ledger out.

For one target table: read the slices the ledger still marks pending, keep the landed rows of
those (seller, day) slices, flatten them, replace each loaded slice in the table (clearing
slices that yielded no rows), write the rejects beside it, and mark the slices loaded. The
ledger is returned, not written, so a refresh can chain every table and write one new ledger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators import landed_tables as L
from vitrine.operators import ledger as LG
from vitrine.sources.sinks import create_table_if_absent, read_slices, replace_slices, table_exists

SLICE = ["correspondent_date", "seller_id"]
# An order's own seller can differ from the store that landed it, so its slices go by the store.
ORDER_SLICE = ["correspondent_date", "landing_seller_id"]

# Target table: loader and the datasets it reads.
TABLE_LOADS = {
    "items_details": (L.listing_details, ["items_details", "variations"]),
    "items_costs": (L.listing_fees, ["costs"]),
    "items_catalog": (L.catalog_positions, ["catalog"]),
    "items_fullfilment": (L.fulfillment_stock, ["fullfilment"]),
    "items_prices": (L.channel_prices, list(L.SELLER_PRICE_FEEDS)),
    "items_shipping_cost": (L.shipping_costs, ["shipping_cost"]),
    "items_competitors_prices": (L.competitor_prices, list(L.COMPETITOR_PRICE_FEEDS)),
    "items_competitors_details": (L.competitor_details, ["competitors_details"]),
    "items_competitors_catalog": (L.catalog_competitors, ["competitors_catalog"]),
    "items_free_shipping_status": (L.shipping_channels, ["free_shipping_status"]),
    "items_visits": (L.daily_visits, ["visits"]),
    "items_promotions": (L.promotions, list(L.PROMOTION_FEEDS)),
    "orders": (L.order_facts, ["orders"]),
}


def _schema_ddl(schema: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in schema)


def load_pending(landed: DataFrame, sellers: DataFrame, ledger: DataFrame, table_name: str, out_root: str,
                 run_ts=LG.DEFAULT_RUN_TS) -> tuple[DataFrame, DataFrame]:
    """Load the pending slices of ``table_name``; return (loaded rows, ledger with them marked)."""
    loader, datasets = TABLE_LOADS[table_name]
    pending = LG.pending_slices(ledger).where(F.col("table_name") == table_name).select(
        "seller_id", F.col("process_date").alias("landing_day"))
    wanted = landed.where(F.col("dataset").isin(datasets))
    stores = pending.join(sellers.select("store_name", "seller_id"), "seller_id").select("store_name", "landing_day")
    # Rows of unknown stores belong to no slice; each load puts them all among the rejects again.
    unknown = wanted.join(sellers, "store_name", "left_anti")
    rows = wanted.join(stores, ["store_name", "landing_day"], "left_semi").unionByName(unknown)
    loaded = loader(rows, sellers, run_ts)
    target = os.path.join(out_root, table_name)
    if table_name == "items_promotions":
        create_table_if_absent(landed.sparkSession, target, _schema_ddl(L.PROMOTIONS_SCHEMA), SLICE)
    fresh, keys = loaded.rows, ORDER_SLICE if table_name == "orders" else SLICE
    if table_name == "items_visits":
        # Landings overlap in visit days: each day found in the data is built again from all of them.
        slices = fresh.select(*SLICE).distinct()
        fresh = loader(landed.where(F.col("dataset").isin(datasets)), sellers, run_ts).rows.join(slices, SLICE, "left_semi")
    else:
        slices = pending.select(F.col("landing_day").alias("correspondent_date"), F.col("seller_id").alias(keys[1]))
    replace_slices(fresh, target, keys, slices)
    reject_slices = pending.select("landing_day", "seller_id").unionByName(
        unknown.select("landing_day", F.lit(None).cast("long").alias("seller_id")).distinct())
    replace_slices(loaded.rejects, os.path.join(out_root, "rejects", table_name), ["landing_day", "seller_id"],
                   reject_slices)
    done = pending.select("seller_id", F.lit(table_name).alias("table_name"),
                          F.col("landing_day").alias("process_date"))
    return fresh, LG.mark_slices_loaded(ledger, done, run_ts)


def kept_ledger(ledger: DataFrame, out_root: str) -> DataFrame:
    """The ledger kept under ``out_root``, with the rows of ``ledger`` for tables that it does not know."""
    path = os.path.join(out_root, "ingest_ledger")
    if not table_exists(ledger.sparkSession, path):
        return ledger.select(*LG.LEDGER_COLUMNS)
    kept = read_slices(ledger.sparkSession, path).select(*LG.LEDGER_COLUMNS)
    return kept.unionByName(ledger.join(kept.select("table_name").distinct(), "table_name", "left_anti").select(*LG.LEDGER_COLUMNS))


def replace_ledger(ledger: DataFrame, out_root: str) -> DataFrame:
    """Replace the kept ledger's rows of every table in ``ledger``; return those rows."""
    rows = ledger.checkpoint()
    replace_slices(rows, os.path.join(out_root, "ingest_ledger"), ["table_name"], rows.select("table_name").distinct())
    return rows


def load_table(landed: DataFrame, sellers: DataFrame, ledger: DataFrame, table_name: str, out_root: str,
               run_ts=LG.DEFAULT_RUN_TS) -> DataFrame:
    """Load all outstanding slices of ``table_name`` under ``out_root``; return the stored table.

    The ledger kept there says what is outstanding. Before the first load the table holds nothing, so
    every landed slice is marked pending, in ``ledger`` if none is kept yet. Later loads add the
    slices that have landed since, so a load without new slices changes nothing. The ledger is
    replaced last; a load that breaks off before is done again with the same result.
    """
    spark = landed.sparkSession
    own = F.col("table_name") == table_name
    arrived = LG.rebuild_ledger(landed, sellers).where(own)
    known = kept_ledger(ledger, out_root).where(own)
    if table_exists(spark, os.path.join(out_root, table_name)):
        current = known.unionByName(arrived.join(known, LG.SLICE_KEY, "left_anti").select(*LG.LEDGER_COLUMNS)).checkpoint()
    else:
        current = replace_ledger(LG.register_slices(known, arrived, run_ts), out_root)
    fresh, marked = load_pending(landed, sellers, current, table_name, out_root, run_ts)
    replace_ledger(marked, out_root)
    return read_slices(spark, os.path.join(out_root, table_name)).select(fresh.columns)
