"""The daily order export, kept complete when orders are entered late.

Each nightly run exports again only the days for which lines were entered since the run
before, whole, and leaves all others alone. Several nights can be caught up at once; a day
is then written once. A log tells what each night added. The log is written last, and both
writes replace whole days, so a run that broke off is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.session import new_run_folder
from lakeshelf.sinks.files import write_partitioned
from lakeshelf.sources.tables import Tables

LOG_SCHEMA = "order_date date, new_lines bigint, lines bigint, run_day date"


def export_entered(spark: SparkSession, shop_orders: DataFrame, lake: str, first: dt.date, last: dt.date) -> None:
    """Export the days that got lines in the nights from ``first`` to ``last``, as known on ``last``.

    Lines without an ``order_date`` are never exported; repeated lines count every time."""
    known = (shop_orders.where("order_date is not null")
             .select("product_id", "order_date", F.to_date("created_at").alias("run_day")).where(F.col("run_day") <= F.lit(last)))
    entered = known.groupBy("order_date", "run_day").agg(F.count("*").alias("new_lines"))
    touched = entered.where(F.col("run_day") >= F.lit(first)).select("order_date").distinct()
    lines = known.join(touched, "order_date", "left_semi")
    write_partitioned(lines.select("product_id", "order_date", F.col("order_date").alias("ds")), f"{lake}/export/orders", ["ds"],
                      "json", ignoreNullFields="false")
    so_far = Window.partitionBy("order_date").orderBy("run_day")
    log = entered.withColumn("lines", F.sum("new_lines").over(so_far)).where(F.col("run_day") >= F.lit(first))
    write_partitioned(log.select("order_date", "new_lines", "lines", "run_day"), f"{lake}/export/orders_log", ["run_day"], "parquet")


def read_log(spark: SparkSession, lake: str) -> DataFrame:
    """Per night and day exported: the lines entered that night, and all that the day had then."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{lake}/export/orders_log").select("run_day", "order_date", "new_lines", "lines")


def orders_incremental_export(spark: SparkSession, root: str) -> DataFrame:
    """Catch up on all nights, a quarter of a year at a time, and return the log."""
    lake, shop_orders = new_run_folder(spark, "orders"), Tables(spark, root).shop_orders
    quarters = (shop_orders.groupBy(F.trunc("created_at", "quarter").alias("quarter"))
                .agg(F.to_date(F.min("created_at")).alias("first"), F.to_date(F.max("created_at")).alias("last")))
    for quarter in quarters.orderBy("quarter").collect():
        export_entered(spark, shop_orders, lake, quarter["first"], quarter["last"])
    return read_log(spark, lake)


ORDERS_INCREMENTAL_EXPORT_SQL = """
SELECT run_day, order_date, new_lines,
       CAST(sum(new_lines) OVER (PARTITION BY order_date ORDER BY run_day) AS BIGINT) AS lines
FROM (SELECT CAST(created_at AS DATE) AS run_day, order_date, count(*) AS new_lines
      FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1, 2)
"""
