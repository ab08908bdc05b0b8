"""Listing periods, cohorts, promotions, forecasts and competitor boards on made-up rows and stored tables."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from vitrine.functions.timecols import date_lit, sao_paulo_day
from vitrine.operators import forecast, listings
from vitrine.sources.tables import Tables

D = lambda n: dt.date(2024, 12, 1) + dt.timedelta(n)


def test_listing_periods_cover_every_snapshot(spark):
    rng, nan = random.Random(5), float("nan")
    rows = [(1, rng.choice("ab"), rng.choice([None, 1]), D(rng.randint(0, 15)), rng.choice([None, nan, 1.0, 2.0]), rng.choice([None, "x"]),
             rng.choice("yY"), dt.datetime(2024, 12, rng.randint(1, 3))) for _ in range(150)]
    frame = spark.createDataFrame(rows, "seller_id long, item_id string, variation_id long, correspondent_date date, price double, status string, "
                                        "item_name string, process_time timestamp")
    same = lambda v: "NaN" if v is not None and v != v else v
    order = lambda v: (v is not None, v != v, 0 if v != v else v) if not isinstance(v, str) else (True, False, v)
    counted = {}
    for s, i, v, day, price, status, name, loaded in rows:
        rank = (-loaded.timestamp(), order(price), order(status), order(name))
        own = rank, (same(price), status, name)
        counted[i, v, day] = min(counted.get((i, v, day), own), own, key=lambda x: x[0])
    want = []
    for listing in {k[:2] for k in counted}:
        periods = []
        for day in sorted(k[2] for k in counted if k[:2] == listing):
            shown = counted[*listing, day][1]
            if periods and periods[-1][1] == shown:
                periods[-1][2] += 1
            else:
                periods.append([day, shown, 1])
        ends = [p[0] - dt.timedelta(1) for p in periods[1:]] + [None]
        want += [(*listing, start, end, *shown, n) for (start, shown, n), end in zip(periods, ends)]
    got = [(r.item_id, r.variation_id, r.valid_from, r.valid_to, same(r.price), r.status, r.item_name, r.days_seen) for r in listings.listing_history(frame).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_overlapping_promotions_count_all_sales(spark):
    from vitrine.operators.promotions import promotion_uplift
    promotions = spark.createDataFrame([
        (1, "i", "p", "Marketplace", D(4), "2024-12-05T00:00:00", "2024-12-07"), (1, "i", "q", "Marketplace", D(4), "2024-12-06", None),
        (1, "i", "q", "Marketplace", D(3), "2024-12-01", "2024-12-01"), (1, "i", "r", "mshops", D(4), "soon", "2024-12-09"),
        (1, "i", None, "mshops", D(4), "2024-12-09", "2024-12-08")],
        "seller_id long, item_id string, promotion_id string, channel string, correspondent_date date, start_date string, finish_date string")
    sold = [(n, D(n), 2 if n == 5 else 1) for n in range(12)]
    blank = {"pack_id": None, "buyer_id": 1, "item_variation_id": None, "item_title": "t", "seller_sku": "s", "unit_price": 1.0, "total_amount": 1.0, "status": None}
    history = spark.createDataFrame([(n, day, q) for n, day, q in sold], "order_id long, day date, quantity long").select(
        "order_id", "quantity", F.to_timestamp(F.concat("day", F.lit(" 12:00:00"))).alias("date_created"), F.lit(1).alias("seller_id"), F.lit("i").alias("item_id"),
        F.lit("marketplace").alias("context_channel"), F.lit("approved").alias("payment_status"), F.current_timestamp().alias("process_time"),
        *[F.lit(v).alias(k) for k, v in blank.items()])
    got = {r.promotion_id: (r.days, r.units_during, r.units_before, r.uplift) for r in promotion_uplift(promotions, history, D(9)).collect()}
    assert got == {"p": (3, 4, 3, 4 / 3), "q": (5, 6, 5, 1.2)}


def test_forecast_of_a_short_history(spark, tables_dir):
    history = Tables(spark, tables_dir).order_history
    recent = history.where(sao_paulo_day("date_created") >= date_lit("2024-12-05"))
    assert forecast.sales_forecast(recent).where("forecast_7 < 0 OR forecast_21 < forecast_7").count() == 0
    assert forecast.sales_forecast(history.where("false")).count() == 0


#: Replies made up for the test, damaged on purpose: each with what it ranks two offers, or None if it is unusable.
REPLIES = {
    '[{"produto":"a","rank":2},{"produto":"b","rank":1}]': [2, 1],
    '```json\n[{"rank":2},{"rank":1}]\n```': [2, 1],
    'Here is the list you asked for: [{"rank":" 2 "},{"rank":"1"}]': [2, 1],
    '[{"produto":"a"},{"rank":1}]': [None, 1],
    '[{"rank":1},{"rank":1}]': [1, 1],
    '[{"rank":0},{"rank":"first"}]': [None, None],
    '[{"produto":"a","rank":2},{"prod': None,
    '[{"rank":1}]': None,
    "[]": None,
    "Sorry.": None,
    None: None,
}
