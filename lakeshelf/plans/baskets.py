"""What shop clients order together, and what they order instead of a missing product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.plans.feed import reported_products
from lakeshelf.sources.tables import Tables


def bought_together(shop_orders: DataFrame) -> DataFrame:
    """Per pair of products that an order holds together: the orders with both, and ``lift``,
    how many times more often that is than if the two were ordered independently.

    Lines without a product don't count; a product counts once per order."""
    held = shop_orders.where("product_id is not null").select("order_id", "product_id").distinct()
    sold = held.groupBy("product_id").agg(F.count("*").cast("double").alias("n"))
    everything = held.agg(F.count_distinct("order_id")).scalar()
    other = held.withColumnRenamed("product_id", "other_product_id")
    pairs = (held.join(other, "order_id").where("product_id < other_product_id")
             .groupBy("product_id", "other_product_id").agg(F.count("*").alias("orders")))
    return (pairs.join(sold.withColumnRenamed("n", "n1"), "product_id")
            .join(sold.toDF("other_product_id", "n2"), "other_product_id")
            .select("product_id", "other_product_id", "orders",
                    (F.col("orders") * everything / (F.col("n1") * F.col("n2"))).alias("lift")))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return bought_together(Tables(spark, root).shop_orders)


def substitutes(stock_feed: DataFrame, shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Products of the same aisle that a product's buyers order while it is out of stock.

    ``orders`` counts the client days on which the product was out and a client who buys it
    on other days ordered the substitute. ``expected`` is what the substitute's usual share
    of the aisle would give; a ``ratio`` of the two well above 1 speaks for a substitute."""
    aisles = products.select("product_id", "aisle_id")
    lines = (shop_orders.where("order_date is not null").select("client_id", "order_date", "product_id").distinct()
             .join(aisles, "product_id"))
    out = (reported_products(stock_feed).select("product_id", F.col("ds").alias("order_date")).distinct()
           .join(aisles, "product_id").withColumnRenamed("product_id", "missing_id"))
    buyers = (lines.select("client_id", "aisle_id", F.col("product_id").alias("missing_id"), "order_date")
              .join(out, ["missing_id", "order_date"], "left_anti").select("client_id", "aisle_id", "missing_id").distinct())
    # A client buys few products of an aisle, while many of it can be out on one day.
    seen = (lines.join(buyers, ["client_id", "aisle_id"]).where("product_id <> missing_id")
            .join(out, ["missing_id", "aisle_id", "order_date"])
            .groupBy("aisle_id", "missing_id", "product_id").agg(F.count("*").alias("orders")))
    total = seen.groupBy("missing_id").agg(F.sum("orders").alias("all_orders"))
    usual = lines.groupBy("product_id").agg(F.count("*").alias("usual"))
    aisle = lines.groupBy("aisle_id").agg(F.count("*").alias("aisle_usual"))
    share = F.col("usual") / (F.col("aisle_usual") - F.col("missing_usual"))
    return (seen.join(total, "missing_id").join(usual, "product_id").join(aisle, "aisle_id")
            .join(usual.toDF("missing_id", "missing_usual"), "missing_id")
            .withColumn("expected", F.col("all_orders") * share)
            .select(F.col("missing_id").alias("product_id"), F.col("product_id").alias("substitute_id"), "orders",
                    "expected", (F.col("orders") / F.col("expected")).alias("ratio")))


def out_of_stock_substitutes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return substitutes(t.stock_feed, t.shop_orders, t.products)
