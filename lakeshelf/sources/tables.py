"""Access to the lake's Parquet tables.

Every table lives at ``<root>/<name>.parquet``. Reads are lazy: Catalyst
prunes columns and pushes filters into the Parquet scan of whatever the
caller selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RENTAL_TABLES = ("category", "city", "film", "film_category", "actor",
                 "film_actor", "inventory", "renter", "rental")
SHOP_TABLES = ("products", "shop_orders")
FEED_TABLES = ("stock_feed",)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of the lake."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, root).rental`` reads ``rental.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
