"""Jobs over a folder of stored tables: each takes (spark, base_dir) and returns its result frame.

These are the entry points a scheduler calls. Jobs that keep a table take ``out_root``, the folder
that holds it: they replace their slices there and return what is stored. Without one they write to
a new folder under the checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.timecols import date_lit

from vitrine.operators import buyers as B
from vitrine.operators import competitors as C
from vitrine.operators import forecast as FC
from vitrine.operators import grouping as G
from vitrine.operators import insights as I
from vitrine.operators import landed_tables as L
from vitrine.operators import ledger as LG
from vitrine.operators import listings as LS
from vitrine.operators import orders as O
from vitrine.operators import promotions as P
from vitrine.operators import uploads as U
from vitrine.operators import worklists as W
from vitrine.plans.incremental import kept_ledger, load_table, replace_ledger
from vitrine.plans.search_cache import answered_searches, split_searches
from vitrine.session import checkpoint_dir, scratch_path
from vitrine.sources import landed as LD
from vitrine.sources.sinks import append, overwrite, read_slices, replace_slices, staged, table_exists, write_landed_batches
from vitrine.sources.tables import Tables

LISTING_DAY = "2024-12-31"
SALES_DAY = "2025-01-01"
FORECAST_DAY = "2024-12-11"
RUN_TS = "2025-01-01T00:00:00+00:00"


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def _root(spark: SparkSession, out_root: str | None) -> str:
    checkpoint_dir(spark)
    return out_root or scratch_path(spark, f"tables-{uuid.uuid4().hex}")


def replace_day(rows: DataFrame, name: str, day_col: str, as_of, out_root: str | None) -> DataFrame:
    """Replace the as_of slice of table ``name``, also by nothing; return the slice as stored."""
    spark = rows.sparkSession
    path = os.path.join(_root(spark, out_root), name)
    replace_slices(rows, path, [day_col], spark.range(1).select(date_lit(as_of).alias(day_col)))
    return read_slices(spark, path).where(F.col(day_col) == date_lit(as_of)).select(rows.columns)


# ---------------------------------------------------------------- landed loads (all landed slices)


def _load(table, spark, base_dir, run_ts, out_root) -> DataFrame:
    t = _t(spark, base_dir)
    return load_table(t.landed_pages, t.seller_accounts, t.ingest_ledger, table, _root(spark, out_root), run_ts)


def load_listing_details(spark, base_dir, run_ts=RUN_TS, out_root=None):
    return _load("items_details", spark, base_dir, run_ts, out_root)


def load_listing_fees(spark, base_dir, run_ts=RUN_TS, out_root=None):
    return _load("items_costs", spark, base_dir, run_ts, out_root)


def load_catalog_positions(spark, base_dir, run_ts=RUN_TS, out_root=None):
    return _load("items_catalog", spark, base_dir, run_ts, out_root)


def load_fulfillment_stock(spark, base_dir, run_ts=RUN_TS, out_root=None):
    return _load("items_fullfilment", spark, base_dir, run_ts, out_root)


def load_channel_prices(spark, base_dir, run_ts=RUN_TS, out_root=None):
    return _load("items_prices", spark, base_dir, run_ts, out_root)


def load_shipping_costs(spark, base_dir, run_ts=RUN_TS, out_root=None):
    return _load("items_shipping_cost", spark, base_dir, run_ts, out_root)


def load_competitor_prices(spark, base_dir, run_ts=RUN_TS, out_root=None):
    return _load("items_competitors_prices", spark, base_dir, run_ts, out_root)


def load_competitor_details(spark, base_dir, run_ts=RUN_TS, out_root=None):
    return _load("items_competitors_details", spark, base_dir, run_ts, out_root)


def load_catalog_competitors(spark, base_dir, run_ts=RUN_TS, out_root=None):
    return _load("items_competitors_catalog", spark, base_dir, run_ts, out_root)


def load_shipping_channels(spark, base_dir, run_ts=RUN_TS, out_root=None):
    return _load("items_free_shipping_status", spark, base_dir, run_ts, out_root)


def load_daily_visits(spark, base_dir, run_ts=RUN_TS, out_root=None):
    return _load("items_visits", spark, base_dir, run_ts, out_root)


def load_promotions(spark, base_dir, run_ts=RUN_TS, out_root=None):
    return _load("items_promotions", spark, base_dir, run_ts, out_root)


def order_facts(spark, base_dir, run_ts=RUN_TS, out_root=None):
    return _load("orders", spark, base_dir, run_ts, out_root)


def refresh_competitor_profiles(spark, base_dir, run_ts=RUN_TS, out_root=None):
    """Append profiles of unknown sellers to the kept dimension; return all that it has beyond the given one."""
    t, path = _t(spark, base_dir), os.path.join(_root(spark, out_root), "competitor_profiles")
    if not table_exists(spark, path):
        overwrite(t.competitor_profiles, path)
    kept = spark.read.schema(t.competitor_profiles.schema).parquet(path)
    append(staged(L.new_competitor_profiles(t.landed_pages, kept, run_ts), "profiles"), path)
    kept = spark.read.schema(t.competitor_profiles.schema).parquet(path)
    return kept.join(t.competitor_profiles.select("competitor_seller_id"), "competitor_seller_id", "left_anti")


def visit_sources(spark, base_dir):
    t = _t(spark, base_dir)
    return L.visit_sources(t.landed_pages, t.seller_accounts)


def effective_channel_price(spark, base_dir):
    t = _t(spark, base_dir)
    return L.effective_channel_price(t.landed_pages, t.seller_accounts)


# ---------------------------------------------------------------- landed scans and work lists


def scan_landed_json(spark, base_dir):
    return LD.scan_landed_json(_t(spark, base_dir).landed_pages)


def landed_quality_summary(spark, base_dir):
    return LD.landed_quality_summary(_t(spark, base_dir).landed_pages)


def scan_latest_file_per_day(spark, base_dir):
    return W.scan_latest_file_per_day(_t(spark, base_dir).landed_pages)


def land_batches(spark, base_dir, out_root=None):
    """Write the landed responses anew in files of at most 500; each written day folder is replaced."""
    root = _root(spark, out_root)
    batches = staged(LD.number_batches(_t(spark, base_dir).landed_pages), "batches")
    write_landed_batches(batches, os.path.join(root, "landed"))
    return batches


def item_ids_from_pages(spark, base_dir):
    t = _t(spark, base_dir)
    return W.item_ids_from_pages(t.landed_pages, t.seller_accounts)


def order_day_completeness(spark, base_dir):
    t = _t(spark, base_dir)
    return W.order_day_completeness(t.landed_pages, t.seller_accounts)


def variation_keys(spark, base_dir, only_without_sku=False):
    t = _t(spark, base_dir)
    return W.variation_keys(t.landed_pages, t.seller_accounts, only_without_sku)


def catalog_and_inventory_keys(spark, base_dir):
    t = _t(spark, base_dir)
    return W.catalog_and_inventory_keys(t.landed_pages, t.seller_accounts)


def backfill_ranges(spark, base_dir, as_of=SALES_DAY):
    t = _t(spark, base_dir)
    return W.backfill_ranges(t.seller_accounts, t.landed_pages, as_of)


def distinct_key_tuples(spark, base_dir):
    return LS.distinct_key_tuples(_t(spark, base_dir).listing_snapshots)


def fee_inputs(spark, base_dir, as_of=LISTING_DAY):
    t = _t(spark, base_dir)
    prices = L.channel_prices(t.landed_pages, t.seller_accounts).rows
    return W.fee_inputs(prices, LS.distinct_key_tuples(t.listing_snapshots), as_of)


def missing_responses(spark, base_dir, as_of=LISTING_DAY):
    t = _t(spark, base_dir)
    return W.missing_responses(t.landed_pages, t.seller_accounts, as_of)


# ---------------------------------------------------------------- ledger


def rebuild_ledger(spark, base_dir):
    t = _t(spark, base_dir)
    return LG.rebuild_ledger(t.landed_pages, t.seller_accounts)


def register_slices(spark, base_dir, as_of=LISTING_DAY, run_ts=RUN_TS, out_root=None):
    t, root = _t(spark, base_dir), _root(spark, out_root)
    ledger = kept_ledger(t.ingest_ledger, root)
    return replace_ledger(LG.register_landed_day(ledger, t.landed_pages, t.seller_accounts, as_of, run_ts), root)


def pending_slices(spark, base_dir):
    return LG.pending_slices(_t(spark, base_dir).ingest_ledger)


def mark_slices_loaded(spark, base_dir, run_ts=RUN_TS, out_root=None):
    root = _root(spark, out_root)
    return replace_ledger(LG.mark_slices_loaded(kept_ledger(_t(spark, base_dir).ingest_ledger, root), None, run_ts), root)


def seed_backfill(spark, base_dir, as_of=SALES_DAY, out_root=None):
    t, root = _t(spark, base_dir), _root(spark, out_root)
    return replace_ledger(LG.seed_backfill(kept_ledger(t.ingest_ledger, root), t.seller_accounts, as_of), root)


# ---------------------------------------------------------------- orders and sales


def latest_order_state(spark, base_dir):
    return O.latest_order_state(_t(spark, base_dir).order_history)


def daily_units_per_sku(spark, base_dir):
    return O.daily_units_per_sku(_t(spark, base_dir).order_history)


def rolling_sales(spark, base_dir):
    return O.rolling_sales(_t(spark, base_dir).order_history)


def peak_sales(spark, base_dir, as_of=SALES_DAY):
    return O.peak_sales(_t(spark, base_dir).order_history, as_of)


def trailing_sales(spark, base_dir, as_of=SALES_DAY):
    return O.trailing_sales(_t(spark, base_dir).order_history, as_of)


def sales_profile(spark, base_dir, as_of=SALES_DAY, out_root=None):
    profile = O.sales_profile(_t(spark, base_dir).order_history, as_of)
    return replace_day(profile, "sales_profile", "insertion_date", as_of, out_root)


def seller_daily_summary(spark, base_dir):
    return O.seller_daily_summary(_t(spark, base_dir).order_history)


def stock_cover_days(spark, base_dir, as_of=LISTING_DAY):
    t = _t(spark, base_dir)
    return O.stock_cover_days(t.listing_snapshots, t.order_history, as_of)


def visit_conversion(spark, base_dir, run_ts=RUN_TS):
    t = _t(spark, base_dir)
    visits = L.daily_visits(t.landed_pages, t.seller_accounts, run_ts).rows
    return O.visit_conversion(visits, t.order_history)


def sales_forecast(spark, base_dir, as_of=FORECAST_DAY, out_root=None):
    forecast = FC.sales_forecast(_t(spark, base_dir).order_history, as_of)
    return replace_day(forecast, "sales_forecast", "prediction_date", as_of, out_root)


def buyer_cohorts(spark, base_dir, as_of=LISTING_DAY):
    return B.buyer_cohorts(_t(spark, base_dir).order_history, as_of)


# ---------------------------------------------------------------- loaded-table insights


def promotion_uplift(spark, base_dir, as_of=LISTING_DAY):
    t = _t(spark, base_dir)
    return P.promotion_uplift(L.promotions(t.landed_pages, t.seller_accounts).rows, t.order_history, as_of)


def item_net_price(spark, base_dir, as_of=LISTING_DAY):
    t = _t(spark, base_dir)
    prices = L.channel_prices(t.landed_pages, t.seller_accounts).rows
    fees = L.listing_fees(t.landed_pages, t.seller_accounts).rows
    shipping = L.shipping_costs(t.landed_pages, t.seller_accounts).rows
    return I.item_net_price(prices, fees, shipping, as_of)


def catalog_price_gap(spark, base_dir):
    t = _t(spark, base_dir)
    return I.catalog_price_gap(L.catalog_positions(t.landed_pages, t.seller_accounts).rows)


def catalog_offer_watch(spark, base_dir):
    t = _t(spark, base_dir)
    return I.catalog_offer_watch(L.catalog_competitors(t.landed_pages, t.seller_accounts).rows)


# ---------------------------------------------------------------- listings and product groups


class GroupingRun:
    """The frames of one grouping run, built once and shared by the grouping outputs."""

    def __init__(self, spark: SparkSession, base_dir: str, as_of=LISTING_DAY, exact: bool = True):
        t = _t(spark, base_dir)
        self.as_of = as_of
        self.totals = LS.active_listing_totals(t.listing_snapshots, as_of)
        self.rollup = LS.name_rollup(self.totals)
        self.pairs = G.similar_name_pairs(self.rollup) if exact else G.similar_name_pairs_blocked(self.rollup)
        self._groups = None
        self._grouping = None

    @property
    def groups(self) -> DataFrame:
        if self._groups is None:
            self._groups = G.product_groups(self.rollup, self.pairs)
        return self._groups

    @property
    def grouping(self) -> DataFrame:
        if self._grouping is None:
            self._grouping = G.product_grouping(self.totals, self.rollup, self.groups, self.as_of)
        return self._grouping

    def checked(self) -> DataFrame:
        """The grouping, computed once; raises if a name has no group or a seller is in a group twice."""
        grouping = self.grouping.checkpoint()
        failed = G.grouping_checks(self.totals, self.rollup, self.groups, grouping).where(~F.col("passed")).collect()
        if failed:
            raise RuntimeError(f"grouping checks failed: {[r.check for r in failed]}")
        return grouping


def active_listing_totals(spark, base_dir, as_of=LISTING_DAY):
    return LS.active_listing_totals(_t(spark, base_dir).listing_snapshots, as_of)


def listing_history(spark, base_dir):
    return LS.listing_history(_t(spark, base_dir).listing_snapshots)


def name_rollup(spark, base_dir, as_of=LISTING_DAY):
    return LS.name_rollup(active_listing_totals(spark, base_dir, as_of))


def similar_name_pairs(spark, base_dir, as_of=LISTING_DAY):
    return G.similar_name_pairs(name_rollup(spark, base_dir, as_of))


def similar_name_pairs_blocked(spark, base_dir, as_of=LISTING_DAY):
    return G.similar_name_pairs_blocked(name_rollup(spark, base_dir, as_of))


def product_groups(spark, base_dir, as_of=LISTING_DAY):
    return GroupingRun(spark, base_dir, as_of).groups


def product_grouping(spark, base_dir, as_of=LISTING_DAY, out_root=None):
    checkpoint_dir(spark)
    return replace_day(GroupingRun(spark, base_dir, as_of).checked(), "group_items", "correspondent_date", as_of, out_root)


def grouping_checks(spark, base_dir, as_of=LISTING_DAY):
    run = GroupingRun(spark, base_dir, as_of)
    return G.grouping_checks(run.totals, run.rollup, run.groups, run.grouping)


def top_items_per_seller(spark, base_dir, as_of=LISTING_DAY, top_n=50, excluded_sellers=()):
    return G.top_items_per_seller(GroupingRun(spark, base_dir, as_of).grouping, top_n, excluded_sellers)


# ---------------------------------------------------------------- competitor discovery


def offer_prices(spark, base_dir):
    return C.offer_prices(_t(spark, base_dir).search_responses)


def _top_items(spark, base_dir, as_of, top_n, excluded_sellers=()):
    return staged(top_items_per_seller(spark, base_dir, as_of, top_n, excluded_sellers), "top-items")


def search_cache_split(spark, base_dir, as_of=LISTING_DAY, top_n=50, out_root=None, search=None):
    items, root = _top_items(spark, base_dir, as_of, top_n), _root(spark, out_root)
    return split_searches(items, _t(spark, base_dir).search_responses, as_of, root, search)


def rank_offers(spark, base_dir, as_of=LISTING_DAY, top_n=50):
    items = top_items_per_seller(spark, base_dir, as_of, top_n)
    return C.rank_offers(items, _t(spark, base_dir).search_responses, as_of)


def offer_ranking_by_model(spark, base_dir, as_of=LISTING_DAY, top_n=50):
    t, items = _t(spark, base_dir), top_items_per_seller(spark, base_dir, as_of, top_n)
    return C.offer_ranking_by_model(items, t.search_responses, t.ranking_replies, as_of)


def competitor_suggestions(spark, base_dir, as_of=LISTING_DAY, top_n=50, excluded_sellers=(), out_root=None, search=None):
    items, root = _top_items(spark, base_dir, as_of, top_n, excluded_sellers), _root(spark, out_root)
    answers = answered_searches(items, _t(spark, base_dir).search_responses, as_of, root, search)
    return replace_day(C.competitor_suggestions(items, answers, as_of), "suggestions", "correspondent_date", as_of, root)


def competitor_price_board(spark, base_dir, as_of=LISTING_DAY):
    t = _t(spark, base_dir)
    prices = L.competitor_prices(t.landed_pages, t.seller_accounts).rows
    details = L.competitor_details(t.landed_pages, t.seller_accounts).rows
    return C.competitor_price_board(competitor_suggestions(spark, base_dir, as_of), prices, details, t.competitor_profiles, as_of)


def competitor_ids_from_links(spark, base_dir, as_of=LISTING_DAY):
    return C.competitor_ids_from_links(competitor_suggestions(spark, base_dir, as_of))


# ---------------------------------------------------------------- uploads


def latest_upload_file(spark, base_dir):
    return U.latest_upload_file(_t(spark, base_dir).upload_lines)


def import_seller_upload(spark, base_dir, as_of=LISTING_DAY, run_ts=RUN_TS, out_root=None):
    """Replace the upload rows of each seller with a sheet, then repair their SKUs; return the stored table."""
    t, root = _t(spark, base_dir), _root(spark, out_root)
    sheets = U.latest_files(t.upload_lines).join(t.seller_accounts, "store_name", "left").select(*U.SHEET)
    replace_slices(U.clean_upload(t.upload_lines, t.seller_accounts, run_ts), os.path.join(root, "seller_uploads"), U.SHEET, sheets)
    return repair_skus(spark, base_dir, as_of, run_ts, root)


def repair_skus(spark, base_dir, as_of=LISTING_DAY, run_ts=RUN_TS, out_root=None):
    """Rewrite the stored upload rows with repaired SKUs; where none are stored, the sheets are imported first."""
    root = _root(spark, out_root)
    path = os.path.join(root, "seller_uploads")
    if not table_exists(spark, path):
        return import_seller_upload(spark, base_dir, as_of, run_ts, root)
    stored = read_slices(spark, path)
    replace_slices(U.repair_skus(stored, _t(spark, base_dir).listing_snapshots, as_of), path, U.SHEET)
    return read_slices(spark, path).select(*U.UPLOAD_COLUMNS)
