"""Buyers: who comes back, by month of first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.timecols import date_lit, sao_paulo_day
from vitrine.operators.orders import approved_orders


def buyer_cohorts(orders: DataFrame, as_of="2024-12-31") -> DataFrame:
    """Per seller and month of first purchase: active buyers and revenue of each month since, up to as_of.

    Orders shrink to one row per buyer and month before buyers are compared, and a cohort's months come
    from a map of at most as many months, so months without orders need no join with a calendar.
    """
    day = sao_paulo_day("date_created")
    monthly = approved_orders(orders).where(day <= date_lit(as_of)).groupBy(
        "seller_id", "buyer_id", F.trunc(day, "month").alias("month")).agg(F.sum("total_amount").alias("revenue"))
    buyers = monthly.groupBy("seller_id", "buyer_id").agg(
        F.min("month").alias("cohort_month"), F.collect_list(F.struct("month", "revenue")).alias("months"))
    since = lambda month: F.months_between(month, F.col("cohort_month")).cast("int")
    active = buyers.select("seller_id", "cohort_month", F.explode("months").alias("m")).groupBy(
        "seller_id", "cohort_month", since(F.col("m.month")).alias("since")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("m.revenue").alias("revenue"))
    cohorts = active.groupBy("seller_id", "cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("since", F.struct("buyers", "revenue")))).alias("known"))
    grid = cohorts.select("*", F.explode(F.sequence(F.lit(0), since(F.trunc(date_lit(as_of), "month")))).alias("months_since"))
    found, size = F.try_element_at("known", F.col("months_since")), F.try_element_at("known", F.lit(0))["buyers"]
    n_active = F.coalesce(found["buyers"], F.lit(0))
    return grid.select("seller_id", "cohort_month", "months_since", size.alias("cohort_size"), n_active.alias("active_buyers"),
                       F.coalesce(found["revenue"], F.lit(0.0)).alias("revenue"), (n_active / size).alias("retention"))
