"""Seller-facing figures built from the loaded daily tables: net price, catalog gaps, rivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.timecols import date_lit


def item_net_price(prices: DataFrame, fees: DataFrame, shipping: DataFrame, as_of="2024-12-31") -> DataFrame:
    """Per price row of as_of: sale fee of the same item and channel, shipping cost, and what is left."""
    day = date_lit(as_of)
    today = prices.where(F.col("correspondent_date") == day).select(
        "seller_id", "item_id", F.regexp_replace("channel", "^channel_", "").alias("channel"), "price")
    fee = fees.where(F.col("correspondent_date") == day).select("seller_id", "item_id", "channel", "sale_fee_amount")
    ship = shipping.where(F.col("correspondent_date") == day).select("seller_id", "item_id", "shipping_cost")
    joined = today.join(fee, ["seller_id", "item_id", "channel"], "left").join(ship, ["seller_id", "item_id"], "left")
    net = F.col("price") - F.col("sale_fee_amount") - F.col("shipping_cost")
    return joined.select("seller_id", "item_id", "channel", "price", "sale_fee_amount", "shipping_cost", net.alias("net"))


def catalog_price_gap(positions: DataFrame) -> DataFrame:
    """Distance of each catalog listing's price from the winning price, and whether it wins."""
    return positions.select(
        "seller_id", "correspondent_date", "item_id", "catalog_product_id", "current_price", "price_to_win",
        (F.col("current_price") - F.col("price_to_win")).alias("gap"),
        F.coalesce(F.col("winner_item_id") == F.col("item_id"), F.lit(False)).alias("winning"),
        (F.col("current_price") - F.col("winner_price")).alias("winner_gap"),
    )


def catalog_offer_watch(offers: DataFrame) -> DataFrame:
    """Per (seller, day, catalog product): rival offers, rival sellers and the cheapest rival price."""
    rival = ~F.coalesce(F.col("competitor_seller_id") == F.col("seller_id"), F.lit(False))
    return offers.groupBy("seller_id", "correspondent_date", "catalog_product_id").agg(
        F.count(F.when(rival, F.lit(1))).alias("n_rival_offers"),
        F.countDistinct(F.when(rival, F.col("competitor_seller_id"))).alias("n_rival_sellers"),
        F.min(F.when(rival, F.col("price"))).alias("min_rival_price"),
    )
