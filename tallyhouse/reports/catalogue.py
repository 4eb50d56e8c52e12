"""Reports on the product catalogue and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.documents import or_unknown
from tallyhouse.functions.numbers import exact_mean, cast_or_fail
from tallyhouse.functions.time import utc_date
from tallyhouse.model import EVENTS, PRODUCTS
from tallyhouse.operators.skew import CountedFrame, salted_join
from tallyhouse.sources.published import read_table_rows, read_deduplicated_rows

PURCHASE_EVENT_TYPE = "purchase"


def product_category_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the product count and the minimum, maximum and exact mean price per category."""
    products = read_table_rows(spark, source, PRODUCTS)
    product_count = F.count("*")
    return products.groupBy("category").agg(
        product_count.alias("products_cnt"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        exact_mean(F.sum("price"), product_count).alias("avg_price"),
    )


def category_purchases_daily(spark: SparkSession, source: str) -> DataFrame:
    """Return purchases, buyers and list value per day and category.

    Requires raw scans for the event details. Purchases of unknown products count under ``unknown``
    with zero value. Only purchase events include their details in the deduplication shuffle.
    """
    purchase_details = F.struct("details.product_id", "details.user_id")
    purchase = F.when(F.col("event_type") == PURCHASE_EVENT_TYPE, purchase_details)
    events = read_deduplicated_rows(spark, source, EVENTS, purchase=purchase).filter(
        F.isnotnull("purchase")
    )
    event_date = utc_date("event_ts").alias("event_date")
    purchases = events.groupBy(
        event_date, "purchase.product_id", "purchase.user_id"
    ).count()

    products = read_table_rows(spark, source, PRODUCTS).select(
        "product_id", "category", "price"
    )
    priced_purchases = salted_join(
        CountedFrame.of(purchases, "purchases"), products, "product_id", "left"
    )
    list_value = F.sum(F.coalesce("price", F.lit(0)) * F.col("count"))
    return priced_purchases.groupBy(
        "event_date", or_unknown("category").alias("category")
    ).agg(
        F.sum("count").alias("purchases_cnt"),
        F.count_distinct("user_id").alias("buyers_cnt"),
        cast_or_fail(list_value, "decimal(22,2)").alias("list_value"),
    )
