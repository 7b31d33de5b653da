"""Rental tables kept in the lake: a wide table for analysts, and a current table that
takes in changed rows.

The current table is stored by ranges of its key. Each merge writes the ranges it touches,
whole, to a folder of its own; a range's current rows are those of the newest finished
folder that has it. A merge that broke off leaves a folder without Spark's success marker,
which is passed over, so it can be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshelf.session import new_run_folder
from lakeshelf.sinks.files import write_parquet
from lakeshelf.sinks.paths import matching_paths
from lakeshelf.sources.tables import Tables

KEYS_PER_RANGE = 1_000_000


def wide_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame,
                 category: DataFrame, renter: DataFrame, city: DataFrame) -> DataFrame:
    """One row per rental with its store, film, categories and the renter's city.

    Columns behind a broken link are NULL; ``categories`` is empty then."""
    names = (film_category.join(category.select("category_id", "name"), "category_id").groupBy("film_id")
             .agg(F.sort_array(F.collect_set("name")).alias("categories")))
    copies = (inventory.select("inventory_id", "store_id", "film_id")
              .join(film.select("film_id", "title", "rental_duration", "rental_rate"), "film_id", "left")
              .join(names, "film_id", "left"))
    homes = (renter.select("customer_id", F.col("address.city_id").alias("city_id"))
             .join(city.select("city_id", "city"), "city_id").drop("city_id"))
    return (rental.select("rental_id", "customer_id", "rental_date", "return_date", "inventory_id")
            .join(copies, "inventory_id", "left").join(homes, "customer_id", "left")
            .select("rental_id", "customer_id", "rental_date", "return_date", "store_id", "film_id", "title",
                    "rental_duration", "rental_rate",
                    F.coalesce("categories", F.array().cast("array<string>")).alias("categories"), "city"))


def rental_wide_table(spark: SparkSession, root: str) -> DataFrame:
    t, path = Tables(spark, root), f"{new_run_folder(spark, 'rentals')}/rental_wide"
    write_parquet(wide_rentals(t.rental, t.inventory, t.film, t.film_category, t.category, t.renter, t.city), path)
    return spark.read.parquet(path)


def merge_changes(spark: SparkSession, changes: DataFrame, table: str, key: str, newest: Sequence[str]) -> None:
    """Merge row versions into ``table``: per ``key``, the one with the greatest ``newest``
    columns stays, whichever order versions arrive in and however often."""
    changes = changes.withColumn("key_range", F.floor(F.coalesce(key, F.lit(0)) / KEYS_PER_RANGE))
    kept = _stored(spark, table, changes.schema).join(changes.select("key_range").distinct(), "key_range", "left_semi")
    rest = [c for c in changes.columns if c not in {key, "key_range", *newest}]
    latest = (changes.unionByName(kept.select(changes.columns)).groupBy("key_range", key)
              .agg(F.max(F.struct(*newest, *rest)).alias("row")).select("key_range", key, "row.*"))
    number = 1 + max((int(path.rsplit("=", 1)[1]) for path in matching_paths(spark, f"{table}/merge=*")), default=0)
    latest.hint("rebalance", "key_range").write.partitionBy("key_range").parquet(f"{table}/merge={number}")


def read_merged(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The current rows of a table kept by ``merge_changes``, with the columns of ``schema``."""
    return _stored(spark, table, StructType([*schema.fields]).add("key_range", "long")).select(schema.names)


def _stored(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    finished = [path.rsplit("/", 1)[0] for path in matching_paths(spark, f"{table}/merge=*/_SUCCESS")]
    if not finished:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields]).add("merge", "long")).option("basePath", table).parquet(*finished)
    newest = rows.groupBy("key_range").agg(F.max("merge").alias("merge"))
    return rows.join(newest, ["key_range", "merge"], "left_semi")
