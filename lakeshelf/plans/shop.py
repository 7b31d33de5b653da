"""Shop order reports: department days, product demand ranks, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.operators.ranking import group_top_dense_ranks
from lakeshelf.sources.tables import Tables

ORDER_COLUMNS = ("order_id", "product_id", "client_id", "store_id", "quantity", "order_date", "created_at")


def department_days(shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, orders and units per order day and department (NULL department
    is its own group); lines without a day or a known product drop out."""
    lines = shop_orders.where(F.col("order_date").isNotNull()).select("order_id", "product_id", "order_date", "quantity")
    joined = lines.join(products.select("product_id", "department_id"), "product_id")
    return joined.groupBy("order_date", "department_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"))


def daily_orders_by_department(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return department_days(t.shop_orders, t.products)


DAILY_ORDERS_BY_DEPARTMENT_SQL = """
SELECT o.order_date, p.department_id, count(*) AS lines, count(DISTINCT o.order_id) AS orders,
       CAST(sum(o.quantity) AS BIGINT) AS quantity
FROM shop_orders o JOIN products p ON p.product_id = o.product_id
WHERE o.order_date IS NOT NULL GROUP BY 1, 2
"""


def department_top_products(shop_orders: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    per_product = shop_orders.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("quantity"))
    known = per_product.join(products.select("product_id", "department_id")
                             .where(F.col("department_id").isNotNull()), "product_id")
    top = group_top_dense_ranks(known, ["department_id"], "quantity", n)
    return top.select("department_id", "product_id", "quantity", "rank")


def product_demand_top_k(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return department_top_products(t.shop_orders, t.products)


PRODUCT_DEMAND_TOP_K_SQL = """
SELECT department_id, product_id, quantity, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT p.department_id, p.product_id, CAST(q.quantity AS BIGINT) AS quantity,
         dense_rank() OVER (PARTITION BY p.department_id ORDER BY q.quantity DESC) AS rnk
  FROM (SELECT product_id, sum(quantity) AS quantity FROM shop_orders GROUP BY 1) q
  JOIN products p ON p.product_id = q.product_id WHERE p.department_id IS NOT NULL)
WHERE rnk <= 10
"""


def duplicate_lines(shop_orders: DataFrame) -> DataFrame:
    """Groups of identical order lines (NULLs equal) with more than one copy."""
    return (shop_orders.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def order_line_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_lines(Tables(spark, root).shop_orders)


ORDER_LINE_DUPLICATES_SQL = """
SELECT order_id, product_id, client_id, store_id, quantity, order_date, created_at, count(*) AS copies
FROM shop_orders GROUP BY ALL HAVING count(*) > 1
"""


def department_quantity_percentiles(shop_orders: DataFrame, products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of units per line by department
    (rank error at most 1/accuracy)."""
    lines = shop_orders.select("product_id", "quantity").join(
        products.select("product_id", "department_id").where(F.col("department_id").isNotNull()), "product_id")
    q = F.percentile_approx("quantity", [0.5, 0.95], accuracy)
    return (lines.groupBy("department_id").agg(q.alias("q"))
            .select("department_id", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p95")))


def approx_order_quantity_percentiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return department_quantity_percentiles(t.shop_orders, t.products)
