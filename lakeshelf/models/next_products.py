"""What each shop client will order next.

A client's next order is guessed from its own orders and from everyone's. How much the
client's own count for is measured, not assumed: the orders before the cutoff are split in
time, and the split's later part tells which weight would have hit most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.sources.tables import Tables

CUTOFF = dt.datetime(2021, 12, 1)
# Lines that everyone's taste counts for beside a client's own.
COMMON_LINES = (1.0, 10.0, 100.0, 1000.0, 10000.0)
TEST_DAYS = 30


def rank_products(lines: DataFrame, common_lines: tuple[float, ...], k: int = 10) -> DataFrame:
    """``(common_lines, client_id, rank, product_id)``: each client's ``k`` likeliest products.

    A product's chance follows the client's lines for it and ``common_lines`` more, dealt
    like everyone's. No product outside a client's own and the ``k`` most ordered can be among
    its best, so only those are compared. Equal chances go by product. Lines without a
    client or product are no orders; clients without other lines still get the common list."""
    clients = lines.select("client_id").where("client_id is not null").distinct()
    own = lines.where("product_id is not null").groupBy("client_id", "product_id").agg(F.count("*").alias("own"))
    sold = own.groupBy("product_id").agg(F.sum("own").alias("sold"))
    everything = sold.agg(F.sum("sold")).scalar()
    top = sold.orderBy(F.desc("sold"), "product_id").limit(k).agg(F.collect_list("product_id")).scalar()
    listed = clients.select("client_id", F.explode(top).alias("product_id"), F.lit(0).cast("long").alias("own"))
    compared = (own.where("client_id is not null").unionByName(listed).groupBy("client_id", "product_id").agg(F.sum("own").alias("own"))
                .join(sold, "product_id").withColumn("common_lines", F.explode(F.array(*map(F.lit, common_lines)))))
    chance = F.col("own") + F.col("common_lines") * F.col("sold") / everything
    best = Window.partitionBy("common_lines", "client_id").orderBy(F.desc(chance), "product_id")
    return (compared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("common_lines", "client_id", "rank", "product_id"))


def best_common_lines(lines: DataFrame, cutoff: dt.datetime) -> float:
    """The weight that would have hit most in the last days before ``cutoff``."""
    start = F.lit(cutoff - dt.timedelta(TEST_DAYS)).cast("timestamp_ntz")
    later = lines.where(F.col("created_at") >= start).select("client_id", "product_id").distinct()
    hits = rank_products(lines.where(F.col("created_at") < start), COMMON_LINES).join(later, ["client_id", "product_id"], "left_semi")
    best = hits.groupBy("common_lines").count().orderBy(F.desc("count"), "common_lines").first()
    return best["common_lines"] if best else COMMON_LINES[0]


def next_products(shop_orders: DataFrame, cutoff: dt.datetime = CUTOFF, k: int = 10) -> DataFrame:
    """``(client_id, rank, product_id)`` for every client with a line before ``cutoff``."""
    lines = (shop_orders.select("client_id", "product_id", F.col("created_at").cast("timestamp_ntz").alias("created_at"))
             .where(F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz")))
    return rank_products(lines, (best_common_lines(lines, cutoff),), k).drop("common_lines")


def client_next_products(spark: SparkSession, root: str) -> DataFrame:
    return next_products(Tables(spark, root).shop_orders)
