"""The load ledger: one row per (seller, target table, day) slice and whether it has been loaded.

Landing a slice registers it as pending; a load reads the pending slices, replaces them in the
target table and marks them done. Every function returns the whole new ledger (or a key list),
written back by the caller, so the ledger update is one overwrite, not row-by-row DML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.timecols import date_lit, instant_lit

LEDGER_COLUMNS = ("seller_id", "table_name", "process_date", "processed_to_bq", "last_bq_processing")
SLICE_KEY = ["seller_id", "table_name", "process_date"]
DEFAULT_RUN_TS = "2025-01-01T00:00:00+00:00"

# Target table of each landed dataset.
DATASET_TABLES = {
    "items_details": "items_details",
    "variations": "items_details",
    "costs": "items_costs",
    "catalog": "items_catalog",
    "fullfilment": "items_fullfilment",
    "prices_marketplace": "items_prices",
    "prices_mshops": "items_prices",
    "shipping_cost": "items_shipping_cost",
    "competitors_prices_marketplace": "items_competitors_prices",
    "competitors_prices_mshops": "items_competitors_prices",
    "competitors_details": "items_competitors_details",
    "competitors_catalog": "items_competitors_catalog",
    "free_shipping_status": "items_free_shipping_status",
    "visits": "items_visits",
    "promotions_marketplace": "items_promotions",
    "promotions_mshops": "items_promotions",
    "orders": "orders",
}


def table_of_dataset(col: str = "dataset"):
    expr = None
    for dataset, table in DATASET_TABLES.items():
        cond = F.col(col) == dataset
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr


def rebuild_ledger(landed: DataFrame, sellers: DataFrame) -> DataFrame:
    """Pending rows for every (seller, table, landing day) that holds landed elements."""
    rows = landed.select("store_name", "dataset", "landing_day").distinct().join(
        sellers.select("store_name", "seller_id"), "store_name")
    slices = rows.select("seller_id", table_of_dataset().alias("table_name"), F.col("landing_day").alias("process_date"))
    return slices.where(F.col("table_name").isNotNull()).distinct().select(
        *SLICE_KEY, F.lit(False).alias("processed_to_bq"), F.lit(None).cast("timestamp").alias("last_bq_processing"))


def register_slices(ledger: DataFrame, registered: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Replace every row of each registered slice by one pending row stamped run_ts; keep the rest."""
    keys = registered.select(*SLICE_KEY).distinct()
    kept = ledger.join(keys, SLICE_KEY, "left_anti")
    fresh = keys.select(*SLICE_KEY, F.lit(False).alias("processed_to_bq"), instant_lit(run_ts).alias("last_bq_processing"))
    return kept.select(*LEDGER_COLUMNS).unionByName(fresh)


def register_landed_day(ledger: DataFrame, landed: DataFrame, sellers: DataFrame, as_of, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Register the slices landed on as_of (the rebuilt ledger rows of that day)."""
    fresh = rebuild_ledger(landed.where(F.col("landing_day") == date_lit(as_of)), sellers)
    return register_slices(ledger, fresh, run_ts)


def pending_slices(ledger: DataFrame) -> DataFrame:
    """Distinct slices with at least one row still marked not loaded (null does not count)."""
    return ledger.where(F.col("processed_to_bq") == F.lit(False)).select(*SLICE_KEY).distinct()


def mark_slices_loaded(ledger: DataFrame, loaded: DataFrame | None = None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Pending rows of the loaded slices become done at run_ts; every other row is unchanged."""
    keys = (pending_slices(ledger) if loaded is None else loaded.select(*SLICE_KEY).distinct()).withColumn(
        "_loaded", F.lit(True))
    joined = ledger.join(keys, SLICE_KEY, "left")
    hit = F.coalesce(F.col("_loaded"), F.lit(False)) & (F.col("processed_to_bq") == F.lit(False))
    return joined.select(
        *SLICE_KEY,
        F.when(hit, F.lit(True)).otherwise(F.col("processed_to_bq")).alias("processed_to_bq"),
        F.when(hit, instant_lit(run_ts)).otherwise(F.col("last_bq_processing")).alias("last_bq_processing"),
    )


def seed_backfill(ledger: DataFrame, sellers: DataFrame, as_of="2025-01-01", days: int = 365) -> DataFrame:
    """Sellers without any 'orders' row get one pending 'orders' row per day of as_of-365 .. as_of."""
    day = date_lit(as_of)
    with_orders = ledger.where(F.col("table_name") == "orders").select("seller_id").distinct()
    fresh = sellers.select("seller_id").distinct().join(with_orders, "seller_id", "left_anti")
    seeded = fresh.select(
        "seller_id", F.lit("orders").alias("table_name"),
        F.explode(F.sequence(F.date_sub(day, days), day)).alias("process_date"),
        F.lit(False).alias("processed_to_bq"), F.lit(None).cast("timestamp").alias("last_bq_processing"),
    )
    return ledger.select(*LEDGER_COLUMNS).unionByName(seeded)
