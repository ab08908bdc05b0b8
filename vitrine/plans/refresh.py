"""The daily refresh, serving exports and the external order import.

``daily_refresh`` runs every step in dependency order for all sellers: register the day's
landed slices, load every pending slice of every table, derive the work lists, the sales
profile, the product groups and competitor suggestions, import uploads, add new competitor
profiles and publish the serving tables. Outputs go under one folder per run; the ledger is
written once, as a new version, at the end of the loads.

Serving tables are written over JDBC. Without a URL the jobs use an in-memory embedded Derby
database, which only the running process can see; a deployment passes its serving database.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from vitrine.functions.timecols import date_lit, instant_lit
from vitrine.operators import competitors as C
from vitrine.operators import grouping as G
from vitrine.operators import landed_tables as L
from vitrine.operators import ledger as LG
from vitrine.operators import orders as O
from vitrine.operators import worklists as W
from vitrine.plans import jobs
from vitrine.plans.incremental import TABLE_LOADS, kept_ledger, load_pending, replace_ledger
from vitrine.plans.search_cache import answered_searches, split_searches
from vitrine.session import checkpoint_dir, scratch_path
from vitrine.sources.sinks import overwrite, read_slices, replace_slices, staged, table_exists
from vitrine.sources.tables import Tables

LOCAL_SERVING_URL = "jdbc:derby:memory:vitrine_serving;create=true"
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
RUN_TS = jobs.RUN_TS
SERVING_BATCH_SIZE = 1000


def _jdbc_props(url: str) -> dict:
    props = {"batchsize": str(SERVING_BATCH_SIZE)}
    if url.startswith("jdbc:derby:"):
        props["driver"] = DERBY_DRIVER
    return props


def stamp_serving(df: DataFrame, run_ts=RUN_TS) -> DataFrame:
    return df.withColumn("created_at", instant_lit(run_ts)).withColumn("updated_at", instant_lit(run_ts))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating columns with NaN written as NULL."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(F.when(~F.isnan(F.col(field.name)), F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_serving(df: DataFrame, url: str, table: str, truncate: bool = True, column_types: str | None = None) -> None:
    """Replace a serving table's rows over JDBC (truncate keeps the table, otherwise it is recreated)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("overwrite")
    writer = writer.option("truncate", "true" if truncate else "false")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in _jdbc_props(url).items():
        writer = writer.option(key, value)
    writer.save()


def read_serving(spark: SparkSession, url: str, table: str) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in _jdbc_props(url).items():
        reader = reader.option(key, value)
    return reader.load()


def serving_frames(spark: SparkSession, base_dir: str, as_of_listing=jobs.LISTING_DAY,
                   as_of_sales=jobs.SALES_DAY) -> dict[str, DataFrame]:
    """The three serving tables: competitor suggestions, the sales profile and stock cover per listing."""
    return {
        "competitor": jobs.competitor_suggestions(spark, base_dir, as_of_listing),
        "general": jobs.sales_profile(spark, base_dir, as_of_sales),
        "stock_seller": jobs.stock_cover_days(spark, base_dir, as_of_listing),
    }


def publish_serving(spark: SparkSession, base_dir: str, url: str = LOCAL_SERVING_URL, run_ts=RUN_TS) -> DataFrame:
    """Truncate and reload the serving tables with created/updated stamps; rows read back per table."""
    counts = None
    for table, frame in serving_frames(spark, base_dir).items():
        write_serving(nan_to_null(stamp_serving(frame, run_ts)), url, table, truncate=True)
        back = read_serving(spark, url, table).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(table).alias("table_name"), "n_rows")
        counts = back if counts is None else counts.unionByName(back)
    return counts


# Column types of the typed listing export.
LISTING_EXPORT_TYPES = (
    "item_id STRING, item_name STRING, seller_id BIGINT, url STRING, price DOUBLE, "
    "stock BIGINT, sold_quantity BIGINT"
)


def publish_typed(spark: SparkSession, base_dir: str, url: str = LOCAL_SERVING_URL, table: str = "listing_totals",
                  as_of=jobs.LISTING_DAY) -> DataFrame:
    """Export today's listing totals with explicit column types and NaN as NULL, recreating the table."""
    frame = nan_to_null(jobs.active_listing_totals(spark, base_dir, as_of))
    write_serving(frame, url, table, truncate=False, column_types=LISTING_EXPORT_TYPES)
    back = read_serving(spark, url, table)
    return back.select([F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c) for c in frame.columns])


# ---------------------------------------------------------------------------------------------
# external order exports


def conform_external_orders(export: DataFrame, import_day, run_ts=RUN_TS) -> DataFrame:
    """Conform an exported orders sheet of unknown columns to the order table.

    Column names are matched to the order columns ignoring case, spaces and underscores; values
    are cast to the column types (unparseable values become null), missing columns are null and
    unknown columns are dropped. Rows are stamped with the import day and run time.
    """
    def key(name: str) -> str:
        return "".join(ch for ch in name.lower() if ch.isalnum())

    by_key = {key(c): c for c in export.columns}
    cols = []
    for name, type_ in L.ORDER_FACTS_SCHEMA:
        if name == "process_time":
            continue
        source = by_key.get(key(name))
        if source is None:
            cols.append(F.lit(None).cast(type_).alias(name))
        elif type_ == "timestamp":
            cols.append(F.coalesce(F.col(f"`{source}`").try_cast("timestamp"),
                                   L._api_instant(F.col(f"`{source}`").cast("string"))).alias(name))
        else:
            cols.append(F.col(f"`{source}`").cast("string").try_cast(type_).alias(name)
                        if type_ != "string" else F.col(f"`{source}`").cast("string").alias(name))
    return export.select(*cols).withColumn("process_time", instant_lit(run_ts)).withColumn(
        "import_date", F.lit(import_day).cast("date"))


def import_external_orders_job(export: DataFrame, target: str, import_day, run_ts=RUN_TS) -> DataFrame:
    """Create the table if absent, replace the import day's slice with the conformed rows; return the stored slice."""
    rows = conform_external_orders(export, import_day, run_ts)
    slices = export.sparkSession.createDataFrame([(import_day,)], "import_date string").select(
        F.col("import_date").cast("date").alias("import_date"))
    replace_slices(rows, target, ["import_date"], slices)
    return read_slices(export.sparkSession, target).where(F.col("import_date") == F.lit(import_day).cast("date")).select(rows.columns)


# ---------------------------------------------------------------------------------------------
# the daily refresh


def daily_refresh(spark: SparkSession, base_dir: str, out_root: str | None = None, as_of=jobs.LISTING_DAY,
                  sales_as_of=jobs.SALES_DAY, run_ts=RUN_TS, serving_url: str = LOCAL_SERVING_URL) -> DataFrame:
    """Run the whole refresh; returns one row per step with the rows it produced.

    Every step's output is written once and read back from storage for the steps after it and
    for its row count, so no result (least of all the product clustering) is computed twice.
    """
    checkpoint_dir(spark)
    out = out_root or scratch_path(spark, f"refresh-{uuid.uuid4().hex}")
    t = Tables(spark, base_dir)
    report: list[tuple[str, str, int]] = []

    def note(step: str, table: str, df: DataFrame) -> None:
        report.append((step, table, df.count()))

    def write_whole(frame: DataFrame, *parts: str) -> DataFrame:
        path = os.path.join(out, *parts)
        overwrite(frame, path)
        return spark.read.schema(frame.schema).parquet(path)

    known = kept_ledger(t.ingest_ledger, out)
    if table_exists(spark, os.path.join(out, "ingest_ledger")):
        arrived = LG.rebuild_ledger(t.landed_pages.where(F.col("landing_day") == date_lit(as_of)), t.seller_accounts)
        ledger = known.unionByName(arrived.join(known, LG.SLICE_KEY, "left_anti").select(*LG.LEDGER_COLUMNS))
    else:
        ledger = LG.register_landed_day(known, t.landed_pages, t.seller_accounts, as_of, run_ts)
    ledger = LG.seed_backfill(ledger, t.seller_accounts, sales_as_of).checkpoint()
    pending = dict(LG.pending_slices(ledger).groupBy("table_name").count().collect())
    for table in TABLE_LOADS:
        report.append(("pending", table, pending.get(table, 0)))
        if pending.get(table):
            _, ledger = load_pending(t.landed_pages, t.seller_accounts, ledger, table, out, run_ts)
            ledger = ledger.checkpoint()
        if table_exists(spark, os.path.join(out, table)):
            note("load", table, read_slices(spark, os.path.join(out, table)))
    note("ledger", "ingest_ledger", replace_ledger(ledger, out))

    worklists = {
        "item_ids": W.item_ids_from_pages(t.landed_pages, t.seller_accounts),
        "variation_keys": W.variation_keys(t.landed_pages, t.seller_accounts, only_without_sku=True),
        "catalog_and_inventory_keys": W.catalog_and_inventory_keys(t.landed_pages, t.seller_accounts),
        "backfill_ranges": W.backfill_ranges(t.seller_accounts, t.landed_pages, sales_as_of),
        "missing_responses": W.missing_responses(t.landed_pages, t.seller_accounts, as_of),
        "fee_inputs": W.fee_inputs(L.channel_prices(t.landed_pages, t.seller_accounts).rows,
                                   jobs.LS.distinct_key_tuples(t.listing_snapshots), as_of),
    }
    for name, frame in worklists.items():
        note("worklist", name, write_whole(frame, "worklists", name))

    profile = jobs.sales_profile(spark, base_dir, sales_as_of, out)
    note("sales", "sales_profile", profile)

    grouping = jobs.product_grouping(spark, base_dir, as_of, out)
    note("grouping", "group_items", grouping)

    top = staged(G.top_items_per_seller(grouping), "top-items")
    split = split_searches(top, t.search_responses, as_of, out)
    note("competitors", "search_misses", write_whole(split.where(~F.col("hit")), "search_misses"))
    answers = answered_searches(top, t.search_responses, as_of, out)
    suggestions = jobs.replace_day(C.competitor_suggestions(top, answers, as_of), "suggestions", "correspondent_date", as_of, out)
    note("competitors", "suggestions", suggestions)
    note("worklist", "competitor_ids", write_whole(C.competitor_ids_from_links(suggestions), "worklists",
                                                   "competitor_ids"))
    note("competitors", "new_competitor_profiles", jobs.refresh_competitor_profiles(spark, base_dir, run_ts, out))
    note("uploads", "sku_costs", jobs.import_seller_upload(spark, base_dir, as_of, run_ts, out))

    serving = {
        "competitor": suggestions,
        "general": profile,
        "stock_seller": O.stock_cover_days(t.listing_snapshots, t.order_history, as_of),
    }
    for table, frame in serving.items():
        write_serving(nan_to_null(stamp_serving(frame, run_ts)), serving_url, table, truncate=True)
        note("publish", table, read_serving(spark, serving_url, table))

    return spark.createDataFrame(report, "step string, table_name string, n_rows bigint")
