"""Whether promotions sold more than the days before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.timecols import date_lit, sao_paulo_day
from vitrine.operators.orders import approved_orders

PROMOTION_KEY = ["seller_id", "item_id", "promotion_id", "channel"]


def _day(text: str):
    """The date that a text begins with, null if it begins with none."""
    return F.try_to_date(F.regexp_extract(text, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0), "yyyy-MM-dd")


def promotion_uplift(promotions: DataFrame, orders: DataFrame, as_of="2024-12-31") -> DataFrame:
    """Units of each promoted item during the promotion and in as many days before it, up to as_of.

    ``promotions`` are rows of the loaded promotions table; each promotion's newest row counts. Promotions
    meet the item's daily sums, one row per day with sales, so no range is written out day by day. Sales
    count for every promotion that covers them. Promotions without a start, or that start after their end, are left out.
    """
    day = date_lit(as_of)
    newest = promotions.where(F.col("correspondent_date") <= day).groupBy(*PROMOTION_KEY).agg(
        F.max_by(F.struct("start_date", "finish_date"), "correspondent_date").alias("p"))
    ranges = newest.select(*PROMOTION_KEY, _day("p.start_date").alias("start_day"),
                           F.least(F.coalesce(_day("p.finish_date"), day), day).alias("end_day")).where("start_day <= end_day")
    ranges = ranges.withColumn("days", F.date_diff("end_day", "start_day") + 1)
    sold = approved_orders(orders).groupBy("seller_id", "item_id", F.lower("context_channel").alias("sold_on"), sao_paulo_day("date_created").alias("day")).agg(
        F.sum("quantity").alias("units"))
    sold = sold.withColumnsRenamed({"seller_id": "_seller", "item_id": "_item"})
    within = ((F.col("seller_id") == F.col("_seller")) & (F.col("item_id") == F.col("_item")) & (F.lower("channel") == F.col("sold_on"))
              & (F.col("day") <= F.col("end_day")) & (F.col("day") >= F.date_sub("start_day", F.col("days"))))
    during = F.col("day") >= F.col("start_day")
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("units"))), F.lit(0))
    sums = ranges.join(sold, within, "left").groupBy(*PROMOTION_KEY, "start_day", "end_day", "days").agg(
        total(during).alias("units_during"), total(~during).alias("units_before"))
    return sums.withColumn("uplift", F.try_divide("units_during", "units_before"))
