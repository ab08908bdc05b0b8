"""The daily listing table: today's active shop listings, their totals and titles merged by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.text import normalize_name
from vitrine.functions.timecols import date_lit

DEFAULT_AS_OF = "2024-12-31"
LISTING_KEY = ["item_id", "item_name", "seller_id", "url"]


def active_shop_rows(listings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows of as_of with status exactly 'active' and fg_mshops true; whole-row copies once."""
    day = listings.where((F.col("correspondent_date") == date_lit(as_of)) & (F.col("status") == "active")
                         & F.col("fg_mshops"))
    return day.distinct()


def active_listing_totals(listings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean price, total stock and total sold per (item_id, item_name, seller_id, url)."""
    return active_shop_rows(listings, as_of).groupBy(*LISTING_KEY).agg(
        F.avg("price").alias("price"),
        F.sum("stock").alias("stock"),
        F.sum("sold_quantity").alias("sold_quantity"),
    )


def weighted_price(listings: str):
    """sum(price * sold_quantity) / sum(sold_quantity) over listings with both present, null unless the divisor is positive.

    ``listings`` is a sorted array: added up in its order, the price has the same last digits in every run.
    """
    both = F.filter(listings, lambda x: x["price"].isNotNull() & x["sold_quantity"].isNotNull())
    num = F.aggregate(both, F.lit(0.0), lambda total, x: total + x["price"] * x["sold_quantity"])
    den = F.aggregate(both, F.lit(0).cast("bigint"), lambda total, x: total + x["sold_quantity"])
    return F.when(den > 0, num / den)


def name_rollup(totals: DataFrame) -> DataFrame:
    """One row per normalised title over all sellers, with its listings and a sales-weighted price."""
    named = totals.withColumn("processed_name", normalize_name("item_name"))
    grouped = named.groupBy("processed_name").agg(
        F.array_sort(F.collect_list(F.struct("item_id", "url", "price", "sold_quantity"))).alias("_listings"),
        F.count(F.lit(1)).alias("n_listings"),
        F.sum("stock").alias("total_stock"),
        F.sum("sold_quantity").alias("total_sold_quantity"),
    )
    return grouped.select(
        "processed_name",
        F.transform("_listings", lambda x: x["item_id"]).alias("item_ids"),
        F.transform("_listings", lambda x: x["url"]).alias("urls"),
        "n_listings", "total_stock", "total_sold_quantity", weighted_price("_listings").alias("price"),
    )


def distinct_key_tuples(listings: DataFrame) -> DataFrame:
    """Distinct (seller_id, item_id, listing_type, category_id) with no null member, for fee requests."""
    cols = ["seller_id", "item_id", "listing_type", "category_id"]
    return listings.select(*cols).dropna().distinct()


def listing_history(listings: DataFrame) -> DataFrame:
    """Periods in which a listing's price, status and title stayed the same.

    One snapshot counts per listing and day: the last loaded, then the one with the smallest price, status
    and title. Equal means equal values: null equals null and NaN equals NaN. Days without a snapshot don't
    end a period. All steps use one partitioning by listing, whose rows are bounded by the days in the table.
    """
    listing, shown = ["seller_id", "item_id", "variation_id"], ["price", "status", "item_name"]
    newest = F.coalesce(-F.unix_micros("process_time"), F.lit(2**63 - 1))
    daily = listings.repartition(*listing).groupBy(*listing, "correspondent_date").agg(F.min(F.struct(newest.alias("newest"), *shown)).alias("s"))
    by_day = Window.partitionBy(*listing).orderBy("correspondent_date")
    values = F.struct(*[F.col(f"s.{c}").alias(c) for c in shown])
    marked = daily.select(*listing, "correspondent_date", values.alias("s")).withColumn("before", F.lag("s").over(by_day))
    changed = (~F.col("s").eqNullSafe(F.col("before"))).cast("int")
    numbered = marked.withColumn("period", F.sum(changed).over(by_day))
    periods = numbered.groupBy(*listing, "period").agg(
        F.min("correspondent_date").alias("valid_from"), F.count(F.lit(1)).alias("days_seen"), F.first("s").alias("s"))
    following = F.lead("valid_from").over(Window.partitionBy(*listing).orderBy("valid_from"))
    return periods.select(*listing, "valid_from", F.date_sub(following, 1).alias("valid_to"), "s.item_name", "s.price", "s.status", "days_seen")
