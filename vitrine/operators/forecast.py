"""Units that each seller will sell of each SKU in the coming days, learned from the order history."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.timecols import date_lit, sao_paulo_day
from vitrine.operators.orders import SKU_SELLER, approved_orders

HORIZONS = (7, 21)
#: Days back over which past sales are summed.
PAST = (7, 21, 63)
#: Earlier days from which the model learns: this many, a week apart, the last of them the longest horizon before as_of.
LESSONS = 8
_FEATURES = [f"past_{n}" for n in PAST] + ["since"]


def _seen_from(orders: DataFrame, as_of) -> DataFrame:
    """One row per SKU and seller with sales before as_of, and per day looked back from: features and later sales.

    The days looked back from are as_of (back = 0) and the lessons. All are summed in one pass over the
    orders before as_of. Sums are taken as ln(1 + x); the later sales of as_of itself are not known.
    """
    back = F.date_diff(date_lit(as_of), sao_paulo_day("date_created"))
    sales = approved_orders(orders).where(F.col("seller_sku").isNotNull() & (back > 0)).select(*SKU_SELLER, "quantity", back.alias("back"))
    views = [0] + [max(HORIZONS) + 7 * k for k in range(LESSONS)]
    units = lambda first, last: F.log1p(F.coalesce(F.sum(F.when(F.col("back").between(first, last), F.greatest("quantity", F.lit(0)))), F.lit(0)))
    view = lambda at: F.struct(
        F.lit(at).alias("back"), *[units(at + 1, at + n).alias(f"past_{n}") for n in PAST],
        F.log1p(F.min(F.when(F.col("back") > at, F.col("back") - at))).alias("since"),
        *[(units(at - n + 1, at) if at else F.lit(None).cast("double")).alias(f"next_{n}") for n in HORIZONS])
    return sales.groupBy(*SKU_SELLER).agg(F.array(*map(view, views)).alias("views")).select(*SKU_SELLER, F.inline("views")).where("since IS NOT NULL")


def sales_forecast(orders: DataFrame, as_of="2024-12-11") -> DataFrame:
    """Units expected in the 7 and 21 days that start with as_of, for each SKU and seller with earlier sales.

    A linear model of log sales learns from earlier days how sales of the last 7, 21 and 63 days and the
    time since the last sale lead to later ones; it is fitted by Spark and leaves a few coefficients. Orders
    of as_of and later have no influence. While the history is too short for any lesson, past sales are repeated.
    """
    seen = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(_seen_from(orders, as_of))
    lessons, rows = seen.where("back > 0").cache(), seen.where("back = 0")
    learned = not lessons.isEmpty()
    for n in HORIZONS:
        if learned:
            model = LinearRegression(labelCol=f"next_{n}", predictionCol=f"log_{n}", regParam=1e-3, solver="normal").fit(lessons)
            rows = model.transform(rows)
        else:
            rows = rows.withColumn(f"log_{n}", F.col(f"past_{n}"))
    lessons.unpersist()
    soon = F.greatest(F.expm1("log_7"), F.lit(0.0))
    return rows.select(*SKU_SELLER, soon.alias("forecast_7"), F.greatest(F.expm1("log_21"), soon).alias("forecast_21"),
                       date_lit(as_of).alias("prediction_date"))
