"""Landed-response loaders on small made-up landings with every odd kind of element."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from vitrine.operators import landed_tables as L
from vitrine.operators import ledger as LG
from vitrine.plans import jobs
from vitrine.plans.incremental import load_pending
from vitrine.sources import landed as LD
from vitrine.sources.sinks import read_slices, write_landed_batches
from vitrine.sources.tables import Tables, read_table

DAY = dt.date(2024, 12, 30)
SELLERS = [(1, "loja a"), (2, "lojab")]


def landed(spark, rows):
    """rows: (store, dataset, file_name, position, element text)."""
    data = [(s, d, DAY, f, p, e) for s, d, f, p, e in rows]
    return spark.createDataFrame(
        data, "store_name string, dataset string, landing_day date, file_name string, position int, element string")


@pytest.fixture(scope="module")
def sellers(spark):
    return spark.createDataFrame(SELLERS, "seller_id bigint, store_name string")


def price(item, amount):
    return json.dumps({"item_id": item, "price_id": "p" + item, "regular_amount": None, "amount": amount,
                       "last_updated": "2024-12-30T10:00:00Z"})


def test_channel_prices_kinds_and_repeats(spark, sellers):
    rows = [
        ("loja a", "prices_marketplace", "f_10:00:00_p0.json", 0, price("MLB1", 10.0)),
        ("loja a", "prices_marketplace", "f_10:00:00_p0.json", 1, "null"),
        ("loja a", "prices_marketplace", "f_10:00:00_p0.json", 2, '"Error 429: Too Many Requests"'),
        ("loja a", "prices_marketplace", "f_10:00:00_p0.json", 3, "[1, 2]"),
        ("loja a", "prices_marketplace", "f_10:00:00_p0.json", 4, '{"amount": 3}'),
        ("loja a", "prices_marketplace", "f_11:00:00_p0.json", 0, price("MLB1", 12.0)),
        ("loja a", "prices_mshops", "f_10:00:00_p0.json", 0, price("MLB1", 11.0)),
        ("nobody", "prices_mshops", "f_10:00:00_p0.json", 0, price("MLB9", 1.0)),
        ("lojab", "prices_mshops", "f_10:00:00_p0.json", 0, "{not json"),
    ]
    out = L.channel_prices(landed(spark, rows), sellers)
    got = sorted((r.seller_id, r.item_id, r.channel, r.price) for r in out.rows.collect())
    assert got == [(1, "MLB1", "channel_marketplace", 12.0), (1, "MLB1", "channel_mshops", 11.0)]
    reasons = sorted(r.reason for r in out.rejects.collect())
    assert reasons == ["error_text", "invalid_json", "missing_keys", "not_object", "null_response", "unknown_store"]


def test_listing_details_variations(spark, sellers):
    item_sku = {"id": "MLB1", "title": "Kit", "price": 10, "channels": ["marketplace"], "available_quantity": 3,
                "attributes": [{"id": "SELLER_SKU", "value_name": "007"}], "pictures": [{"url": "u1"}, {"url": "u2"}]}
    item_var = {"id": "MLB2", "title": "Capa", "price": 20.5, "attributes": [], "variations": [{"id": 11}, {"id": 12}]}
    var11 = {"id": 11, "available_quantity": 5, "sold_quantity": 1, "inventory_id": "INV11",
             "attributes": [{"id": "SELLER_SKU", "value_name": "V11"}]}
    rows = [
        ("loja a", "items_details", "d_10:00:00.json", 0, json.dumps(item_sku)),
        ("loja a", "items_details", "d_10:00:00.json", 1, json.dumps(item_var)),
        ("loja a", "variations", "v_10:00:00.json", 0, json.dumps(var11)),
        ("loja a", "variations", "v_10:00:00.json", 1, json.dumps({**var11, "available_quantity": 99})),
    ]
    out = L.listing_details(landed(spark, rows), sellers)
    got = {(r.item_id, r.variation_id): r for r in out.rows.collect()}
    assert set(got) == {("MLB1", None), ("MLB2", 11)}
    one = got[("MLB1", None)]
    assert (one.seller_sku, one.stock, one.picture_url, one.fg_marketplace, one.fg_mshops, one.price) == (
        "007", 3, "u1", True, False, 10.0)
    var = got[("MLB2", 11)]
    assert (var.stock, var.seller_sku, var.inventory_id, var.item_name) == (5, "V11", "INV11", "Capa")
    assert [r.reason for r in out.rejects.collect()] == ["unmatched_variation"]


def test_promotions_and_fulfillment(spark, sellers):
    promos = [{"item_id": "MLB1", "id": "P1", "status": "started", "type": "DEAL", "name": "n", "finish_date": "x",
               "benefits": {"meli_percent": 5, "seller_percent": 10}, "offers": [{"start_date": "s0"}]},
              {"item_id": "MLB1", "id": "P2", "status": "started", "type": "DEAL", "name": "n"}]
    stock = {"inventory_id": "INV1", "total": 9, "available_quantity": 5, "not_available_quantity": 4,
             "not_available_detail": [{"status": "lost", "quantity": 1}, {"status": "lost", "quantity": 3},
                                      {"status": "notSupported", "quantity": 2}, {"status": "other", "quantity": 7}]}
    rows = [
        ("loja a", "promotions_marketplace", "p_10:00:00.json", 0, json.dumps(promos)),
        ("loja a", "promotions_marketplace", "p_10:00:00.json", 1, "[]"),
        ("loja a", "fullfilment", "s_10:00:00.json", 0, json.dumps(stock)),
    ]
    frame = landed(spark, rows)
    promo = L.promotions(frame, sellers)
    got = [(r.promotion_id, r.start_date, r.meli_percent, r.channel) for r in promo.rows.collect()]
    assert got == [("P1", "s0", 5.0, "Marketplace")]
    assert [r.reason for r in promo.rejects.collect()] == ["missing_keys"]
    full = L.fulfillment_stock(frame, sellers).rows.collect()
    assert [(r.transfer, r.lost, r.withdrawal, r.not_supported) for r in full] == [(0, 3, 0, 2)]


def test_scan_and_batches_round_trip(spark, sf_dir):
    table = read_table(spark, sf_dir, "landed_pages")
    batches = LD.number_batches(table, batch_size=7)
    assert batches.where(F.col("position") >= 7).count() == 0
    root = tempfile.mkdtemp(prefix="vitrine-landing-")
    write_landed_batches(batches, root)
    back = LD.read_landed_files(spark, root)
    key = ["store_name", "dataset", "landing_day"]
    want = table.groupBy(*key).agg(F.sort_array(F.collect_list(F.sha2("element", 256))).alias("h"))
    got = back.withColumn("element", F.to_json(F.expr("parse_json(element)"))).groupBy(*key).agg(
        F.sort_array(F.collect_list(F.sha2("element", 256))).alias("h"))
    canon = table.withColumn("element", F.to_json(F.expr("try_parse_json(element)"))).where(
        F.col("element").isNotNull()).groupBy(*key).agg(F.sort_array(F.collect_list(F.sha2("element", 256))).alias("h"))
    assert got.exceptAll(canon).count() == 0 and canon.exceptAll(got).count() == 0
    assert want.count() == got.count()


def test_incremental_load_replaces_and_marks(spark, sf_dir):
    landed_rows = read_table(spark, sf_dir, "landed_pages")
    sellers = read_table(spark, sf_dir, "seller_accounts")
    ledger = LG.rebuild_ledger(landed_rows, sellers)
    out = tempfile.mkdtemp(prefix="vitrine-load-")
    rows, marked = load_pending(landed_rows, sellers, ledger, "items_prices", out)
    table = read_slices(spark, os.path.join(out, "items_prices"))
    want = jobs.load_channel_prices(spark, sf_dir)
    assert_same_rows(spark_rows(table.select(want.columns))[1], spark_rows(want)[1], "loaded prices")
    assert LG.pending_slices(marked).where(F.col("table_name") == "items_prices").count() == 0
    assert marked.count() == ledger.count()
    # Reload one slice from nothing: that slice is cleared, the others stay.
    one = ledger.where(F.col("table_name") == "items_prices").orderBy("seller_id", "process_date").limit(1)
    only = ledger.join(one.select("seller_id", "process_date"), ["seller_id", "process_date"], "left_semi")
    load_pending(landed_rows.limit(0), sellers, only, "items_prices", out)
    r = one.first()
    after = read_slices(spark, os.path.join(out, "items_prices"))
    assert after.where((F.col("seller_id") == r.seller_id) & (F.col("correspondent_date") == r.process_date)).count() == 0
    kept = want.where(~((F.col("seller_id") == r.seller_id) & (F.col("correspondent_date") == r.process_date)))
    assert after.count() == kept.count()


def test_order_columns_hold_what_the_pages_say(spark, tables_dir):
    import json
    from datetime import datetime

    t = Tables(spark, tables_dir)
    stores = {r.store_name: r.seller_id for r in t.seller_accounts.collect()}
    want = {}
    for r in sorted(t.landed_pages.where("dataset = 'orders'").collect(), key=lambda r: (r.file_name, r.position)):
        page = json.loads(r.element)
        if r.store_name not in stores or not isinstance(page, dict) or "results" not in page:
            continue
        for order in page["results"] or []:
            if order.get("payments") and order["payments"][0].get("order_id") is not None:
                want[r.landing_day, stores[r.store_name], order["seller"]["id"], order["payments"][0]["order_id"]] = order
    rows = L.order_facts(t.landed_pages, t.seller_accounts).rows.collect()
    assert len(rows) == len(want) > 0

    def value(order, path, type_):
        for key in path.replace("[0]", ".0").split("."):
            order = (order[0] if order else None) if key == "0" else (order or {}).get(key)
        if order is None or type_ != "timestamp":
            return order
        return datetime.fromisoformat(order).timestamp()

    for r in rows:
        order = want[r.correspondent_date, r.landing_seller_id, r.seller_id, r.order_id]
        for name, type_, path in L.ORDER_FIELDS:
            got = r[name].timestamp() if type_ == "timestamp" and r[name] else r[name]
            assert got == value(order, path, type_), (name, order)
