"""Flatten landed API responses into the daily warehouse tables.

Every loader follows the same plan, written once here:

1. keep the datasets it reads and attach ``seller_id`` by exact ``store_name``;
2. parse each element once to VARIANT and classify it;
3. build candidate rows, each with a ``reason`` that is null for a good row;
4. split: rejects (null responses, error texts, wrong shapes, missing keys) go to a table of
   their own with the reason, good rows go on;
5. a key repeated within a (seller, day) slice keeps the element with the greatest
   ``(file_name, position[, entry])``, chosen with ``max_by`` so the choice is a map-side
   partial aggregate and a hot key never lands whole in one task;
6. conform to the table's schema and stamp ``process_time``.

The per-table functions below only say which fields they read and which keys they require.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import jsoncols as J
from vitrine.functions.timecols import instant_lit
from vitrine.sources.landed import classify

DEFAULT_RUN_TS = "2025-01-01T00:00:00+00:00"

REJECT_COLUMNS = ("store_name", "seller_id", "dataset", "landing_day", "file_name", "position", "entry", "reason", "element")


@dataclass
class Loaded:
    """Rows of a loaded table and the rejected elements, with the reason of each."""

    rows: DataFrame
    rejects: DataFrame


# ---------------------------------------------------------------------------------------------
# shared steps


def prepare(landed: DataFrame, sellers: DataFrame, datasets: dict[str, str | None]) -> DataFrame:
    """Landed rows of ``datasets`` with their seller, channel label, parse and kind."""
    wanted = landed.where(F.col("dataset").isin(list(datasets)))
    label = None
    for name, value in datasets.items():
        cond = F.col("dataset") == name
        label = F.when(cond, F.lit(value)) if label is None else label.when(cond, F.lit(value))
    seller_ids = sellers.select("store_name", "seller_id")
    joined = wanted.join(seller_ids, "store_name", "left")
    return classify(joined).withColumn("channel", label.cast("string")).withColumn("correspondent_date", F.col("landing_day"))


def kind_reason(expected: str = "object") -> Column:
    """Reason for rejecting an element of the wrong kind, null when it has the expected kind."""
    return (
        F.when(F.col("seller_id").isNull(), F.lit("unknown_store"))
        .when(F.col("kind") == expected, F.lit(None).cast("string"))
        .when(F.col("kind") == "null", F.lit("null_response"))
        .when(F.col("kind") == "string", F.lit("error_text"))
        .when(F.col("kind") == "invalid", F.lit("invalid_json"))
        .otherwise(F.lit(f"not_{expected}"))
    )


def missing_reason(variant: str, paths: list[str]) -> Column:
    """'missing_keys' when any required key is absent (JSON null counts as present)."""
    if not paths:
        return F.lit(None).cast("string")
    present = None
    for path in paths:
        cond = J.has_key(variant, path)
        present = cond if present is None else present & cond
    return F.when(~present, F.lit("missing_keys"))


def split(candidates: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = candidates.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull())
    bad = tagged.where(F.col("reason").isNotNull())
    if "entry" not in bad.columns:
        bad = bad.withColumn("entry", F.lit(None).cast("int"))
    rejects = bad.select(*REJECT_COLUMNS)
    return good, rejects


def keep_greatest(rows: DataFrame, key: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the payload of the row with the greatest ``order`` tuple."""
    agg = rows.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order])).alias("_kept")
    )
    return agg.select(*key, *[F.col(f"_kept.{c}").alias(c) for c in payload])


def conform(df: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Project to the target column order and types; absent columns become typed nulls."""
    cols = []
    for name, type_ in schema:
        if name in df.columns:
            cols.append(F.col(name).cast(type_).alias(name))
        else:
            cols.append(F.lit(None).cast(type_).alias(name))
    return df.select(*cols)


def stamp(df: DataFrame, run_ts) -> DataFrame:
    return df.withColumn("process_time", instant_lit(run_ts if run_ts is not None else DEFAULT_RUN_TS))


def _finish(good: DataFrame, rejects: DataFrame, key: list[str], order: list[str],
            schema: list[tuple[str, str]], run_ts) -> Loaded:
    slice_key = ["seller_id", "correspondent_date"]
    payload = [name for name, _ in schema if name not in slice_key + key + ["process_time"]]
    payload = [c for c in payload if c in good.columns]
    kept = keep_greatest(good, slice_key + key, order, payload)
    return Loaded(conform(stamp(kept, run_ts), schema), rejects)


def _fields(variant: str, spec: list[tuple[str, str, str]]) -> list[Column]:
    return [J.get(variant, path, type_).alias(name) for name, path, type_ in spec]


_SLICE = ["store_name", "seller_id", "dataset", "landing_day", "correspondent_date", "file_name", "position", "element", "channel"]


# ---------------------------------------------------------------------------------------------
# listing details and variations


LISTING_DETAILS_SCHEMA = [
    ("item_id", "string"), ("item_name", "string"), ("seller_id", "bigint"), ("category_id", "string"),
    ("official_store_id", "bigint"), ("price", "double"), ("base_price", "double"), ("original_price", "double"),
    ("initial_quantity", "bigint"), ("status", "string"), ("listing_type", "string"), ("url", "string"),
    ("free_shipping", "boolean"), ("logistic_type", "string"), ("catalog_id", "string"), ("picture_url", "string"),
    ("catalog_listing", "boolean"), ("item_health", "double"), ("fg_marketplace", "boolean"), ("fg_mshops", "boolean"),
    ("inventory_id", "string"), ("currency_id", "string"), ("stock", "bigint"), ("sold_quantity", "bigint"),
    ("seller_sku", "string"), ("variation_id", "bigint"), ("item_relations", "string"), ("stock_relations", "bigint"),
    ("variation_id_relations", "bigint"), ("correspondent_date", "date"), ("process_time", "timestamp"),
]

_ATTRS = "array<struct<id:string,value_name:string>>"


def first_seller_sku(variant: str) -> Column:
    """value_name of the first attribute whose id is SELLER_SKU."""
    attrs = J.get(variant, "$.attributes", _ATTRS)
    return F.get(F.filter(attrs, lambda a: a["id"] == "SELLER_SKU"), 0)["value_name"]


def channel_flag(variant: str, value: str) -> Column:
    return F.coalesce(F.array_contains(J.get(variant, "$.channels", "array<string>"), value), F.lit(False))


def listing_details(landed: DataFrame, sellers: DataFrame, run_ts=None) -> Loaded:
    """Items and their variations as one row per listing, or per variation for SKU-less items."""
    base = prepare(landed, sellers, {"items_details": None, "variations": None})
    items = base.where(F.col("dataset") == "items_details")
    good_items, item_rejects = split(items, F.coalesce(kind_reason("object"), missing_reason("v", ["$.id"])))

    item_fields = good_items.select(
        *_SLICE,
        *_fields("v", [
            ("item_id", "$.id", "string"), ("item_name", "$.title", "string"), ("category_id", "$.category_id", "string"),
            ("official_store_id", "$.official_store_id", "bigint"), ("price", "$.price", "double"),
            ("base_price", "$.base_price", "double"), ("original_price", "$.original_price", "double"),
            ("initial_quantity", "$.initial_quantity", "bigint"), ("status", "$.status", "string"),
            ("listing_type", "$.listing_type_id", "string"), ("url", "$.permalink", "string"),
            ("free_shipping", "$.shipping.free_shipping", "boolean"), ("logistic_type", "$.shipping.logistic_type", "string"),
            ("catalog_id", "$.catalog_product_id", "string"), ("picture_url", "$.pictures[0].url", "string"),
            ("catalog_listing", "$.catalog_listing", "boolean"), ("item_health", "$.health", "double"),
            ("inventory_id", "$.inventory_id", "string"), ("currency_id", "$.currency_id", "string"),
            ("stock", "$.available_quantity", "bigint"), ("sold_quantity", "$.sold_quantity", "bigint"),
            ("item_relations", "$.item_relations[0].id", "string"),
            ("stock_relations", "$.item_relations[0].stock_relation", "bigint"),
            ("variation_id_relations", "$.item_relations[0].variation_id", "bigint"),
        ]),
        channel_flag("v", "marketplace").alias("fg_marketplace"),
        channel_flag("v", "mshops").alias("fg_mshops"),
        first_seller_sku("v").alias("seller_sku"),
        J.get("v", "$.variations", "array<struct<id:bigint>>").alias("_variations"),
    )
    has_sku = F.coalesce(F.length("seller_sku") > 0, F.lit(False))
    with_sku = item_fields.where(has_sku).withColumn("variation_id", F.lit(None).cast("bigint")).withColumn("entry", F.lit(-1))

    per_variation = item_fields.where(~has_sku).select(
        "*", F.posexplode("_variations").alias("entry", "_var")
    ).withColumn("variation_id", F.col("_var.id")).drop("_var")

    variations = base.where(F.col("dataset") == "variations")
    good_vars, var_rejects = split(variations, F.coalesce(kind_reason("object"), missing_reason("v", ["$.id"])))
    var_fields = good_vars.select(
        "seller_id", "landing_day", "file_name", "position",
        J.get("v", "$.id", "bigint").alias("variation_id"),
        J.get("v", "$.inventory_id", "string").alias("inventory_id"),
        J.get("v", "$.currency_id", "string").alias("currency_id"),
        J.get("v", "$.available_quantity", "bigint").alias("stock"),
        J.get("v", "$.sold_quantity", "bigint").alias("sold_quantity"),
        first_seller_sku("v").alias("seller_sku"),
    ).where(F.col("variation_id").isNotNull())
    var_payload = ["inventory_id", "currency_id", "stock", "sold_quantity", "seller_sku"]
    first_var = var_fields.groupBy("seller_id", "landing_day", "variation_id").agg(
        F.min_by(F.struct(*var_payload), F.struct("file_name", "position")).alias("_var")
    ).select("seller_id", "landing_day", "variation_id", *[F.col(f"_var.{c}").alias(f"_v_{c}") for c in var_payload],
             F.lit(True).alias("_matched"))

    matched = per_variation.join(first_var, ["seller_id", "landing_day", "variation_id"], "left")
    for c in var_payload:
        matched = matched.withColumn(c, F.col(f"_v_{c}"))
    good_var_rows, unmatched = split(
        matched, F.when(F.col("_matched").isNull(), F.lit("unmatched_variation"))
    )

    rows = with_sku.unionByName(good_var_rows.select(with_sku.columns))
    rejects = item_rejects.unionByName(var_rejects).unionByName(unmatched)
    return _finish(rows, rejects, ["item_id", "variation_id"], ["file_name", "position", "entry"],
                   LISTING_DETAILS_SCHEMA, run_ts)


# ---------------------------------------------------------------------------------------------
# simple one-row-per-element tables


LISTING_FEES_SCHEMA = [
    ("item_id", "string"), ("channel", "string"), ("free_relist", "boolean"), ("listing_exposure", "string"),
    ("listing_fee_amount", "double"), ("listing_type_id", "string"), ("requires_picture", "boolean"),
    ("sale_fee_amount", "double"), ("fixed_fee", "double"), ("percentage_fee", "double"), ("seller_id", "bigint"),
    ("correspondent_date", "date"), ("process_time", "timestamp"),
]


def listing_fees(landed: DataFrame, sellers: DataFrame, run_ts=None) -> Loaded:
    """Fee quotes; item and channel come from the request struct stamped on the response."""
    base = prepare(landed, sellers, {"costs": None})
    details_ok = J.is_object("v", "$.sale_fee_details")
    reason = F.coalesce(
        kind_reason("object"),
        F.when(~details_ok, F.lit("missing_keys")),
        missing_reason("v", ["$.sale_fee_details.fixed_fee", "$.sale_fee_details.percentage_fee"]),
    )
    good, rejects = split(base, reason)
    rows = good.select(*[c for c in _SLICE if c != "channel"], *_fields("v", [
        ("item_id", "$.item_id.id", "string"), ("channel", "$.item_id.channel", "string"),
        ("free_relist", "$.free_relist", "boolean"), ("listing_exposure", "$.listing_exposure", "string"),
        ("listing_fee_amount", "$.listing_fee_amount", "double"), ("listing_type_id", "$.listing_type_id", "string"),
        ("requires_picture", "$.requires_picture", "boolean"), ("sale_fee_amount", "$.sale_fee_amount", "double"),
        ("fixed_fee", "$.sale_fee_details.fixed_fee", "double"),
        ("percentage_fee", "$.sale_fee_details.percentage_fee", "double"),
    ]))
    return _finish(rows, rejects, ["item_id", "channel"], ["file_name", "position"], LISTING_FEES_SCHEMA, run_ts)


CATALOG_POSITIONS_SCHEMA = [
    ("item_id", "string"), ("current_price", "double"), ("price_to_win", "double"), ("status_catalog", "string"),
    ("catalog_product_id", "string"), ("visit_share", "string"), ("competitors_sharing_first_place", "bigint"),
    ("winner_item_id", "string"), ("winner_price", "double"), ("seller_id", "bigint"),
    ("correspondent_date", "date"), ("process_time", "timestamp"),
]


def catalog_positions(landed: DataFrame, sellers: DataFrame, run_ts=None) -> Loaded:
    """Price to win, status and current winner; an absent or null winner gives null winner columns."""
    base = prepare(landed, sellers, {"catalog": None})
    good, rejects = split(base, F.coalesce(kind_reason("object"), missing_reason("v", ["$.item_id"])))
    rows = good.select(*_SLICE, *_fields("v", [
        ("item_id", "$.item_id", "string"), ("current_price", "$.current_price", "double"),
        ("price_to_win", "$.price_to_win", "double"), ("status_catalog", "$.status", "string"),
        ("catalog_product_id", "$.catalog_product_id", "string"), ("visit_share", "$.visit_share", "string"),
        ("competitors_sharing_first_place", "$.competitors_sharing_first_place", "bigint"),
        ("winner_item_id", "$.winner.item_id", "string"), ("winner_price", "$.winner.price", "double"),
    ]))
    return _finish(rows, rejects, ["item_id"], ["file_name", "position"], CATALOG_POSITIONS_SCHEMA, run_ts)


FULFILLMENT_SCHEMA = [
    ("inventory_id", "string"), ("total", "bigint"), ("available_quantity", "bigint"),
    ("not_available_quantity", "bigint"), ("transfer", "bigint"), ("lost", "bigint"), ("withdrawal", "bigint"),
    ("not_supported", "bigint"), ("seller_id", "bigint"), ("correspondent_date", "date"), ("process_time", "timestamp"),
]

# Unavailable-stock statuses pivoted into columns, as the API spells them: output column, status.
UNAVAILABLE_STATUSES = (("transfer", "transfer"), ("lost", "lost"), ("withdrawal", "withdrawal"), ("not_supported", "notSupported"))


def _last_quantity(detail: Column, status: str) -> Column:
    """Quantity of the last entry whose status equals ``status`` exactly, 0 when there is none."""
    matching = F.filter(detail, lambda d: d["status"] == F.lit(status))
    return F.coalesce(F.try_element_at(matching, F.lit(-1))["quantity"], F.lit(0).cast("bigint"))


def fulfillment_stock(landed: DataFrame, sellers: DataFrame, run_ts=None) -> Loaded:
    """Fulfilment stock with unavailable quantities pivoted by status; the last entry of a status wins."""
    base = prepare(landed, sellers, {"fullfilment": None})
    required = ["$.inventory_id", "$.total", "$.available_quantity", "$.not_available_quantity", "$.not_available_detail"]
    good, rejects = split(base, F.coalesce(kind_reason("object"), missing_reason("v", required)))
    detail = J.get("v", "$.not_available_detail", "array<struct<status:string,quantity:bigint>>")
    pivots = [_last_quantity(detail, status).alias(name) for name, status in UNAVAILABLE_STATUSES]
    rows = good.select(*_SLICE, *_fields("v", [
        ("inventory_id", "$.inventory_id", "string"), ("total", "$.total", "bigint"),
        ("available_quantity", "$.available_quantity", "bigint"),
        ("not_available_quantity", "$.not_available_quantity", "bigint"),
    ]), *pivots)
    return _finish(rows, rejects, ["inventory_id"], ["file_name", "position"], FULFILLMENT_SCHEMA, run_ts)


PRICES_SCHEMA = [
    ("item_id", "string"), ("price_id", "string"), ("regular_amount", "double"), ("price", "double"),
    ("channel", "string"), ("last_updated", "string"), ("seller_id", "bigint"), ("correspondent_date", "date"),
    ("process_time", "timestamp"),
]

SELLER_PRICE_FEEDS = {"prices_marketplace": "channel_marketplace", "prices_mshops": "channel_mshops"}
COMPETITOR_PRICE_FEEDS = {
    "competitors_prices_marketplace": "channel_marketplace",
    "competitors_prices_mshops": "channel_mshops",
}


def _prices(landed: DataFrame, sellers: DataFrame, feeds: dict[str, str], run_ts) -> Loaded:
    base = prepare(landed, sellers, feeds)
    good, rejects = split(base, F.coalesce(kind_reason("object"), missing_reason("v", ["$.item_id"])))
    rows = good.select(*_SLICE, *_fields("v", [
        ("item_id", "$.item_id", "string"), ("price_id", "$.price_id", "string"),
        ("regular_amount", "$.regular_amount", "double"), ("price", "$.amount", "double"),
        ("last_updated", "$.last_updated", "string"),
    ]))
    return _finish(rows, rejects, ["item_id", "channel"], ["file_name", "position"], PRICES_SCHEMA, run_ts)


def channel_prices(landed: DataFrame, sellers: DataFrame, run_ts=None) -> Loaded:
    """The seller's sale prices from the two channel feeds, in one table."""
    return _prices(landed, sellers, SELLER_PRICE_FEEDS, run_ts)


def competitor_prices(landed: DataFrame, sellers: DataFrame, run_ts=None) -> Loaded:
    """Competitor listing prices, kept as two channel feeds."""
    return _prices(landed, sellers, COMPETITOR_PRICE_FEEDS, run_ts)


SHIPPING_COSTS_SCHEMA = [
    ("item_id", "string"), ("shipping_cost", "double"), ("currency_id", "string"), ("billable_weight", "double"),
    ("seller_id", "bigint"), ("correspondent_date", "date"), ("process_time", "timestamp"),
]


def shipping_costs(landed: DataFrame, sellers: DataFrame, run_ts=None) -> Loaded:
    """Nationwide shipping cost; all three fields of coverage.all_country are required."""
    base = prepare(landed, sellers, {"shipping_cost": None})
    required = ["$.coverage.all_country.list_cost", "$.coverage.all_country.currency_id", "$.coverage.all_country.billable_weight"]
    good, rejects = split(base, F.coalesce(kind_reason("object"), missing_reason("v", required)))
    rows = good.select(*_SLICE, *_fields("v", [
        ("item_id", "$.item_id", "string"), ("shipping_cost", "$.coverage.all_country.list_cost", "double"),
        ("currency_id", "$.coverage.all_country.currency_id", "string"),
        ("billable_weight", "$.coverage.all_country.billable_weight", "double"),
    ]))
    return _finish(rows, rejects, ["item_id"], ["file_name", "position"], SHIPPING_COSTS_SCHEMA, run_ts)


COMPETITOR_DETAILS_SCHEMA = [
    ("item_id", "string"), ("category_id", "string"), ("official_store_id", "bigint"), ("initial_quantity", "bigint"),
    ("competitor_seller_id", "bigint"), ("buying_mode", "string"), ("listing_type_id", "string"),
    ("condition", "string"), ("permalink", "string"), ("status", "string"), ("competitors_type", "string"),
    ("flag_marketplace", "boolean"), ("flag_mshops", "boolean"), ("seller_id", "bigint"),
    ("correspondent_date", "date"), ("process_time", "timestamp"),
]


def competitor_details(landed: DataFrame, sellers: DataFrame, run_ts=None) -> Loaded:
    """Competitor listing attributes, tagged as input competitors."""
    base = prepare(landed, sellers, {"competitors_details": None})
    good, rejects = split(base, F.coalesce(kind_reason("object"), missing_reason("v", ["$.item_id"])))
    rows = good.select(*_SLICE, *_fields("v", [
        ("item_id", "$.item_id", "string"), ("category_id", "$.category_id", "string"),
        ("official_store_id", "$.official_store_id", "bigint"), ("initial_quantity", "$.initial_quantity", "bigint"),
        ("competitor_seller_id", "$.seller_id", "bigint"), ("buying_mode", "$.buying_mode", "string"),
        ("listing_type_id", "$.listing_type_id", "string"), ("condition", "$.condition", "string"),
        ("permalink", "$.permalink", "string"), ("status", "$.status", "string"),
    ]), F.lit("input").alias("competitors_type"),
        channel_flag("v", "marketplace").alias("flag_marketplace"), channel_flag("v", "mshops").alias("flag_mshops"))
    return _finish(rows, rejects, ["item_id"], ["file_name", "position"], COMPETITOR_DETAILS_SCHEMA, run_ts)


# ---------------------------------------------------------------------------------------------
# one row per entry of a list inside the element


CATALOG_COMPETITORS_SCHEMA = [
    ("catalog_product_id", "string"), ("item_id", "string"), ("category_id", "string"),
    ("official_store_id", "bigint"), ("competitor_seller_id", "bigint"), ("listing_type_id", "string"),
    ("condition", "string"), ("price", "double"), ("competitors_type", "string"), ("seller_id", "bigint"),
    ("correspondent_date", "date"), ("process_time", "timestamp"),
]


def _entries(good: DataFrame, path: str) -> DataFrame:
    return good.select("*", F.posexplode(J.get("v", path, "array<variant>")).alias("entry", "e"))


def catalog_competitors(landed: DataFrame, sellers: DataFrame, run_ts=None) -> Loaded:
    """Offers competing on each catalog product, one row per offer; the seller's own offer stays."""
    base = prepare(landed, sellers, {"competitors_catalog": None})
    good, rejects = split(base, F.coalesce(kind_reason("object"), missing_reason("v", ["$.item_id"])))
    rows = _entries(good, "$.results").select(
        *_SLICE, "entry",
        J.get("v", "$.item_id", "string").alias("catalog_product_id"),
        *_fields("e", [
            ("item_id", "$.item_id", "string"), ("category_id", "$.category_id", "string"),
            ("official_store_id", "$.official_store_id", "bigint"), ("competitor_seller_id", "$.seller_id", "bigint"),
            ("listing_type_id", "$.listing_type_id", "string"), ("condition", "$.condition", "string"),
            ("price", "$.price", "double"),
        ]), F.lit("catalog").alias("competitors_type"))
    return _finish(rows, rejects, ["catalog_product_id", "item_id"], ["file_name", "position", "entry"],
                   CATALOG_COMPETITORS_SCHEMA, run_ts)


SHIPPING_CHANNELS_SCHEMA = [
    ("item_id", "string"), ("default_shipping", "string"), ("channel_id", "string"), ("mode", "string"),
    ("logistic_type", "string"), ("local_pick_up", "boolean"), ("free_shipping", "boolean"),
    ("store_pick_up", "boolean"), ("seller_id", "bigint"), ("correspondent_date", "date"), ("process_time", "timestamp"),
]


def shipping_channels(landed: DataFrame, sellers: DataFrame, run_ts=None) -> Loaded:
    """Shipping mode, logistics and free-shipping flags per item and sales channel."""
    base = prepare(landed, sellers, {"free_shipping_status": None})
    good, rejects = split(base, F.coalesce(kind_reason("object"), missing_reason("v", ["$.item_id"])))
    rows = _entries(good, "$.channels").select(
        *_SLICE, "entry",
        J.get("v", "$.item_id", "string").alias("item_id"),
        J.get("v", "$.default", "string").alias("default_shipping"),
        *_fields("e", [
            ("channel_id", "$.id", "string"), ("mode", "$.mode", "string"),
            ("logistic_type", "$.logistic_type", "string"), ("local_pick_up", "$.local_pick_up", "boolean"),
            ("free_shipping", "$.free_shipping", "boolean"), ("store_pick_up", "$.store_pick_up", "boolean"),
        ]))
    return _finish(rows, rejects, ["item_id", "channel_id"], ["file_name", "position", "entry"],
                   SHIPPING_CHANNELS_SCHEMA, run_ts)


DAILY_VISITS_SCHEMA = [
    ("item_id", "string"), ("num_visits", "bigint"), ("seller_id", "bigint"), ("correspondent_date", "date"),
    ("process_time", "timestamp"),
]


def visit_entries(landed: DataFrame, sellers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good visit entries (one per item and visit-day entry) and the rejected elements."""
    base = prepare(landed, sellers, {"visits": None})
    good, rejects = split(base, F.coalesce(kind_reason("object"), missing_reason("v", ["$.item_id"])))
    entries = _entries(good, "$.results").select(
        "store_name", "seller_id", "dataset", "landing_day", "file_name", "position", "entry",
        J.get("v", "$.item_id", "string").alias("item_id"),
        J.get("e", "$.date", "string").alias("date_text"),
        J.get("e", "$.total", "bigint").alias("total"),
        J.get("e", "$.visits_detail", "array<struct<company:string>>").alias("visits_detail"),
    ).withColumn("visit_day", F.try_to_date(F.regexp_extract("date_text", r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)))
    return entries, rejects


def daily_visits(landed: DataFrame, sellers: DataFrame, run_ts=None) -> Loaded:
    """Visits per item and visit day; a day landed twice keeps the latest landing."""
    entries, rejects = visit_entries(landed, sellers)
    return Loaded(visits_from_entries(entries, run_ts), rejects)


def visit_rows(entries: DataFrame) -> DataFrame:
    """Visit entries keyed by visit day, with the landing order used to settle repeats."""
    return entries.select(
        "seller_id", "item_id", F.col("visit_day").alias("correspondent_date"), F.col("total").alias("num_visits"),
        "landing_day", "file_name", "position", "entry",
    )


def visits_from_entries(entries_or_rows: DataFrame, run_ts=None) -> DataFrame:
    """An (item, visit day) landed more than once keeps the latest landing_day, then (file, position)."""
    rows = entries_or_rows if "num_visits" in entries_or_rows.columns else visit_rows(entries_or_rows)
    kept = keep_greatest(rows, ["seller_id", "correspondent_date", "item_id"],
                         ["landing_day", "file_name", "position", "entry"], ["num_visits"])
    return conform(stamp(kept, run_ts), DAILY_VISITS_SCHEMA)


def visit_sources(landed: DataFrame, sellers: DataFrame) -> DataFrame:
    """Daily visits per item with the visiting companies joined by ', ' in array order."""
    entries, _ = visit_entries(landed, sellers)
    return entries.select(
        "seller_id", "item_id", F.col("visit_day").alias("date"), F.col("total").alias("total_visits"),
        F.coalesce(F.array_join(F.transform("visits_detail", lambda d: d["company"]), ", "), F.lit("")).alias("companies"),
        "file_name", "position",
    )


PROMOTIONS_SCHEMA = [
    ("item_id", "string"), ("promotion_id", "string"), ("status", "string"), ("type", "string"), ("name", "string"),
    ("meli_percent", "double"), ("seller_percent", "double"), ("target", "string"), ("buy_quantity", "bigint"),
    ("start_date", "string"), ("finish_date", "string"), ("channel", "string"), ("seller_id", "bigint"),
    ("correspondent_date", "date"), ("process_time", "timestamp"),
]

PROMOTION_FEEDS = {"promotions_marketplace": "Marketplace", "promotions_mshops": "mshops"}


def promotions(landed: DataFrame, sellers: DataFrame, run_ts=None) -> Loaded:
    """One row per promotion object of the landed lists, per item and channel."""
    base = prepare(landed, sellers, PROMOTION_FEEDS)
    good_lists, list_rejects = split(base, kind_reason("list"))
    objs = good_lists.select("*", F.posexplode(J.get("v", "$", "array<variant>")).alias("entry", "e"))
    obj_kind = F.expr("schema_of_variant(e)")
    common = ["$.item_id", "$.id", "$.status", "$.type", "$.name", "$.finish_date"]
    mshops = F.col("channel") == "mshops"
    reason = (
        F.when(~F.coalesce(obj_kind.startswith("OBJECT"), F.lit(False)), F.lit("not_object"))
        .when(missing_reason("e", common).isNotNull(), F.lit("missing_keys"))
        .when(mshops & missing_reason("e", ["$.target", "$.buy_quantity"]).isNotNull(), F.lit("missing_keys"))
    )
    good, obj_rejects = split(objs.withColumn("element", F.to_json("e")), reason)
    start = F.when(J.has_key("e", "$.start_date"), J.get("e", "$.start_date", "string")).otherwise(
        J.get("e", "$.offers[0].start_date", "string"))
    marketplace = F.col("channel") == "Marketplace"
    rows = good.select(
        *_SLICE, "entry",
        *_fields("e", [
            ("item_id", "$.item_id", "string"), ("promotion_id", "$.id", "string"), ("status", "$.status", "string"),
            ("type", "$.type", "string"), ("name", "$.name", "string"), ("finish_date", "$.finish_date", "string"),
        ]),
        F.when(marketplace, J.get("e", "$.benefits.meli_percent", "double")).alias("meli_percent"),
        F.when(marketplace, J.get("e", "$.benefits.seller_percent", "double")).alias("seller_percent"),
        F.when(mshops, J.get("e", "$.target", "string")).alias("target"),
        F.when(mshops, J.get("e", "$.buy_quantity", "bigint")).alias("buy_quantity"),
        start.alias("start_date"),
    )
    return _finish(rows, list_rejects.unionByName(obj_rejects), ["item_id", "promotion_id", "channel"],
                   ["file_name", "position", "entry"], PROMOTIONS_SCHEMA, run_ts)


# ---------------------------------------------------------------------------------------------
# price lists: the price in force per single channel


def effective_channel_price(landed: DataFrame, sellers: DataFrame) -> DataFrame:
    """Among prices restricted to exactly one channel, the last promotion wins, else the first price."""
    base = prepare(landed, sellers, {"price_lists": None})
    good, _ = split(base, F.coalesce(kind_reason("object"), missing_reason("v", ["$.id"])))
    prices_t = "array<struct<id:string,type:string,amount:double,conditions:struct<context_restrictions:array<string>>>>"
    entries = good.select(
        "seller_id", "landing_day", "file_name", "position",
        J.get("v", "$.id", "string").alias("item_id"),
        F.posexplode(J.get("v", "$.prices", prices_t)).alias("idx", "p"),
    )
    restricted = entries.where(F.size("p.conditions.context_restrictions") == 1).select(
        "seller_id", "landing_day", "item_id", F.get("p.conditions.context_restrictions", 0).alias("channel"),
        "file_name", "position", "idx",
        F.col("p.id").alias("price_id"), F.col("p.type").alias("type"), F.col("p.amount").alias("amount"),
    )
    is_promo = F.coalesce(F.col("type") == "promotion", F.lit(False))
    preference = F.struct(is_promo.alias("promo"), F.when(is_promo, F.col("idx")).otherwise(-F.col("idx")).alias("o"))
    key = ["seller_id", "landing_day", "item_id", "channel", "file_name", "position"]
    kept = restricted.groupBy(*key).agg(F.max_by(F.struct("price_id", "type", "amount"), preference).alias("k"))
    return kept.select(*key, "k.price_id", "k.type", "k.amount")


# ---------------------------------------------------------------------------------------------
# competitor seller profiles


PROFILE_SCHEMA = [
    ("competitor_seller_id", "bigint"), ("competitor_seller_nickname", "string"),
    ("competitor_seller_level_id", "string"), ("competitor_power_seller_status", "string"),
    ("competitor_transactions_period", "string"), ("competitor_transactions_total", "bigint"),
    ("competitor_site_status", "string"), ("competitor_permalink", "string"), ("process_time", "timestamp"),
]


def competitor_seller_ids(landed: DataFrame) -> DataFrame:
    """Distinct competitor seller ids of the landed competitor details and catalog offers."""
    base = classify(landed.where(F.col("dataset").isin("competitors_details", "competitors_catalog")))
    objs = base.where(F.col("kind") == "object")
    from_details = objs.where(F.col("dataset") == "competitors_details").select(
        J.get("v", "$.seller_id", "bigint").alias("competitor_seller_id"))
    from_catalog = objs.where(F.col("dataset") == "competitors_catalog").select(
        F.explode(J.get("v", "$.results", "array<struct<seller_id:bigint>>")).alias("r")
    ).select(F.col("r.seller_id").alias("competitor_seller_id"))
    return from_details.unionByName(from_catalog).distinct()


def new_competitor_profiles(landed: DataFrame, profiles: DataFrame, run_ts=None) -> DataFrame:
    """Profiles of competitor sellers absent from the dimension, from landed seller responses."""
    ids = competitor_seller_ids(landed).where(F.col("competitor_seller_id").isNotNull())
    new_ids = ids.join(profiles.select("competitor_seller_id"), "competitor_seller_id", "left_anti")
    info = classify(landed.where(F.col("dataset") == "sellers_info")).where(F.col("kind") == "object")
    info = info.where(F.size(F.expr("json_object_keys(element)")) > 0)
    fields = info.select(
        "landing_day", "file_name", "position",
        J.get("v", "$.id", "bigint").alias("competitor_seller_id"),
        F.coalesce(J.get("v", "$.nickname", "string"), F.lit("")).alias("competitor_seller_nickname"),
        F.coalesce(J.get("v", "$.seller_reputation.level_id", "string"), F.lit("")).alias("competitor_seller_level_id"),
        F.coalesce(J.get("v", "$.seller_reputation.power_seller_status", "string"), F.lit("")).alias("competitor_power_seller_status"),
        F.coalesce(J.get("v", "$.seller_reputation.transactions.period", "string"), F.lit("")).alias("competitor_transactions_period"),
        F.coalesce(J.get("v", "$.seller_reputation.transactions.total", "bigint"), F.lit(0)).alias("competitor_transactions_total"),
        F.coalesce(J.get("v", "$.status.site_status", "string"), F.lit("")).alias("competitor_site_status"),
        F.coalesce(J.get("v", "$.permalink", "string"), F.lit("")).alias("competitor_permalink"),
    ).where(F.col("competitor_seller_id").isNotNull())
    payload = [n for n, _ in PROFILE_SCHEMA if n not in ("competitor_seller_id", "process_time")]
    latest = keep_greatest(fields, ["competitor_seller_id"], ["landing_day", "file_name", "position"], payload)
    chosen = latest.join(new_ids, "competitor_seller_id", "left_semi")
    return conform(stamp(chosen, run_ts), PROFILE_SCHEMA)


# ---------------------------------------------------------------------------------------------
# order pages


# Columns of the order table and where a landed order holds them. Payment columns come from the first payment, item columns from the first line.
ORDER_FIELDS = [
    ("order_id", "bigint", "payments[0].order_id"), ("pack_id", "bigint", "pack_id"), ("date_created", "timestamp", "date_created"),
    ("seller_id", "bigint", "seller.id"), ("buyer_id", "bigint", "buyer.id"), ("item_id", "string", "order_items[0].item.id"),
    ("item_variation_id", "bigint", "order_items[0].item.variation_id"), ("item_title", "string", "order_items[0].item.title"),
    ("seller_sku", "string", "order_items[0].item.seller_sku"), ("context_channel", "string", "context.channel"),
    ("quantity", "bigint", "order_items[0].quantity"), ("unit_price", "double", "order_items[0].unit_price"),
    ("total_amount", "double", "total_amount"), ("payment_status", "string", "payments[0].status"), ("status", "string", "status"),
    # the order
    ("date_closed", "timestamp", "date_closed"), ("expiration_date", "timestamp", "expiration_date"),
    ("date_last_updated", "timestamp", "date_last_updated"), ("last_updated", "timestamp", "last_updated"), ("comment", "string", "comment"),
    ("status_detail", "string", "status_detail"), ("fulfilled", "boolean", "fulfilled"), ("paid_amount", "double", "paid_amount"),
    ("coupon_id", "string", "coupon.id"), ("coupon_amount", "double", "coupon.amount"), ("shipping_id", "bigint", "shipping.id"),
    ("shipping_cost", "double", "shipping_cost"), ("pickup_id", "string", "pickup_id"), ("context_application", "string", "context.application"),
    ("context_product_id", "string", "context.product_id"), ("context_site", "string", "context.site"),
    # the first payment
    ("payment_id", "bigint", "payments[0].id"), ("payer_id", "bigint", "payments[0].payer_id"), ("collector_id", "bigint", "payments[0].collector.id"),
    ("reason", "string", "payments[0].reason"), ("status_code", "string", "payments[0].status_code"),
    ("operation_type", "string", "payments[0].operation_type"), ("total_paid_amount", "double", "payments[0].total_paid_amount"),
    ("transaction_amount", "double", "payments[0].transaction_amount"),
    ("transaction_amount_refunded", "double", "payments[0].transaction_amount_refunded"), ("taxes_amount", "double", "payments[0].taxes_amount"),
    ("overpaid_amount", "double", "payments[0].overpaid_amount"), ("installments", "bigint", "payments[0].installments"),
    ("installment_amount", "double", "payments[0].installment_amount"), ("date_approved", "timestamp", "payments[0].date_approved"),
    ("date_last_modified", "timestamp", "payments[0].date_last_modified"), ("authorization_code", "string", "payments[0].authorization_code"),
    ("activation_uri", "string", "payments[0].activation_uri"), ("card_id", "bigint", "payments[0].card_id"), ("issuer_id", "string", "payments[0].issuer_id"),
    ("payment_method_id", "string", "payments[0].payment_method_id"), ("payment_type", "string", "payments[0].payment_type"),
    ("deferred_period", "string", "payments[0].deferred_period"),
    ("atm_transfer_reference_transaction_id", "string", "payments[0].atm_transfer_reference.transaction_id"),
    ("atm_transfer_reference_company_id", "string", "payments[0].atm_transfer_reference.company_id"),
    ("site_id", "string", "payments[0].site_id"), ("currency_id", "string", "payments[0].currency_id"),
    # the first line
    ("item_category_id", "string", "order_items[0].item.category_id"), ("seller_custom_field", "string", "order_items[0].item.seller_custom_field"),
    ("global_price", "double", "order_items[0].item.global_price"), ("net_weight", "double", "order_items[0].item.net_weight"),
    ("warranty", "string", "order_items[0].item.warranty"), ("condition", "string", "order_items[0].item.condition"),
    ("full_unit_price", "double", "order_items[0].full_unit_price"), ("manufacturing_days", "bigint", "order_items[0].manufacturing_days"),
    ("requested_quantity_measure", "string", "order_items[0].requested_quantity.measure"),
    ("requested_quantity_value", "double", "order_items[0].requested_quantity.value"), ("sale_fee", "double", "order_items[0].sale_fee"),
    ("listing_type_id", "string", "order_items[0].listing_type_id"), ("base_exchange_rate", "double", "order_items[0].base_exchange_rate"),
    ("base_currency_id", "string", "order_items[0].base_currency_id"), ("bundle", "string", "order_items[0].bundle"),
    ("element_id", "string", "order_items[0].element_id"),
]
ORDER_FACTS_SCHEMA = [(name, type_) for name, type_, _ in ORDER_FIELDS] + [("process_time", "timestamp")]


def _api_instant(col: Column) -> Column:
    """An API timestamp with its UTC offset (2024-12-21T07:29:07.000-04:00) as an instant."""
    return F.coalesce(F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
                      F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def _order_field(name: str, type_: str, path: str) -> Column:
    if type_ == "timestamp":
        return _api_instant(J.get("e", f"$.{path}", "string")).alias(name)
    return J.get("e", f"$.{path}", type_).alias(name)


def order_facts(landed: DataFrame, sellers: DataFrame, run_ts=None) -> Loaded:
    """One row per order of the landed order pages, from its first payment and first line.

    The order id is the first payment's order_id, so an order without payments is rejected.
    The seller comes from the order payload, landing_seller_id from the store whose pages hold it. An
    order repeated within a store's landing day keeps the greatest (file_name, position, entry), so
    the rows don't depend on which days are loaded together.
    """
    base = prepare(landed, sellers, {"orders": None})
    good, rejects = split(base, F.coalesce(kind_reason("object"), missing_reason("v", ["$.results"])))
    entries = _entries(good, "$.results")
    fields = entries.select(
        "store_name", "dataset", "landing_day", "file_name", "position", "entry", "correspondent_date",
        F.to_json("e").alias("element"), F.col("seller_id").alias("landing_seller_id"),
        J.get("e", "$.seller.id", "bigint").alias("seller_id"),
        F.struct(*[_order_field(*field) for field in ORDER_FIELDS]).alias("order"),
    )
    good_orders, order_rejects = split(fields, F.when(F.col("order.order_id").isNull(), F.lit("missing_payment")))
    good_orders = good_orders.select("correspondent_date", "landing_seller_id", "file_name", "position", "entry", "order.*")
    payload = [n for n, _ in ORDER_FACTS_SCHEMA if n not in ("seller_id", "order_id", "process_time")]
    kept = keep_greatest(good_orders, ["correspondent_date", "landing_seller_id", "seller_id", "order_id"],
                         ["file_name", "position", "entry"], payload)
    rows = conform(stamp(kept, run_ts), ORDER_FACTS_SCHEMA + [("correspondent_date", "date"), ("landing_seller_id", "bigint")])
    return Loaded(rows, rejects.unionByName(order_rejects))
