"""Distinct renters for any range of days, from one small summary per store and day.

Distinct counts of single days can't be added up: a renter who came twice would count twice.
Their sketches can be merged. So each day's sketches are stored once, and every later question
reads them instead of the rentals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.session import new_run_folder
from lakeshelf.sinks.files import write_partitioned
from lakeshelf.sources.feed import in_range
from lakeshelf.sources.tables import Tables

# The sketches' size as a power of two: a standard error of about 1.3 %.
SKETCH_POWER = 13
SUMMARY_SCHEMA = "store_id bigint, renters binary, day date"


def store_daily_renters(rental: DataFrame, inventory: DataFrame, folder: str, start=None, end=None) -> None:
    """Store one sketch of the renters per store and day; the loaded days replace their own."""
    days = (rental.select("inventory_id", "customer_id", F.to_date("rental_date").alias("day")).where(in_range(F.col("day"), start, end))
            .join(inventory.select("inventory_id", "store_id"), "inventory_id")
            .groupBy("store_id", "day").agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_POWER)).alias("renters")))
    write_partitioned(days.select("store_id", "renters", "day"), folder, ["day"], "parquet")


def renters_in_ranges(spark: SparkSession, folder: str, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """``(store_id, first_day, last_day, renters)`` for each range (both days included) and each
    store with a rental in it, from the stored sketches alone.

    The days are first merged into the pieces between the ranges' ends, so a day is read once
    however many ranges hold it."""
    cuts = sorted({first for first, _ in ranges} | {last + dt.timedelta(1) for _, last in ranges})
    pieces = list(zip(cuts, cuts[1:]))
    wanted = spark.createDataFrame([(first, last, n) for first, last in ranges for n, (a, b) in enumerate(pieces)
                                    if first <= a and b <= last + dt.timedelta(1)], "first_day date, last_day date, piece int")
    days = spark.read.schema(SUMMARY_SCHEMA).parquet(folder).where(F.col("day").between(cuts[0], cuts[-1]))
    number = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("day"))) - 1
    merged = days.groupBy("store_id", number.alias("piece")).agg(F.hll_union_agg("renters").alias("renters"))
    return (merged.join(wanted, "piece").groupBy("store_id", "first_day", "last_day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("renters")).alias("renters")))


def month_ranges(year: int) -> list[tuple[dt.date, dt.date]]:
    """Every range of whole months within a year."""
    starts = [dt.date(year, m, 1) for m in range(1, 13)] + [dt.date(year + 1, 1, 1)]
    return [(starts[a], starts[b] - dt.timedelta(1)) for a in range(12) for b in range(a + 1, 13)]


def renter_counts_any_range(spark: SparkSession, root: str) -> DataFrame:
    t, folder = Tables(spark, root), new_run_folder(spark, "renters") + "/daily"
    store_daily_renters(t.rental, t.inventory, folder)
    return renters_in_ranges(spark, folder, month_ranges(2021))
