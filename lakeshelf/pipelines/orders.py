"""Daily order exports: JSON Lines per day and a CSV archive in a calendar tree.

Both exports take the slice ``product_id, order_date`` of the order lines of
each day in a range, in one job, partitioned by day. Lines without an
``order_date`` are never exported; repeated lines are exported every time.
Days of the range that have no lines get no folder, and a rerun empties a
requested day that has lost its lines.

Layout under a lake root::

    export/orders/ds=YYYY-MM-DD/part-*.json
    bronze/orders/year=YYYY/month=YYYYMM/ds=YYYY-MM-DD/part-*.csv   (header product_id,order_date)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.calendar import year_month_number, year_number
from lakeshelf.session import new_run_folder
from lakeshelf.sinks.files import clear_partitions, write_partitioned
from lakeshelf.sources.feed import in_range
from lakeshelf.sources.tables import Tables

JSON_EXPORT_SCHEMA = "product_id bigint, order_date date, ds date"
CSV_ARCHIVE_SCHEMA = "product_id bigint, order_date date, year int, month int, ds date"


def _day(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(v)


def day_slice(shop_orders: DataFrame, start, end) -> DataFrame:
    """``product_id, order_date, ds`` of the lines dated within the range."""
    return (shop_orders.where(F.col("order_date").isNotNull() & in_range(F.col("order_date"), start, end))
            .select("product_id", "order_date", F.col("order_date").alias("ds")))


def _days(start, end):
    d, last = _day(start), _day(end)
    while d <= last:
        yield d
        d += dt.timedelta(days=1)


def _cleared_days(spark: SparkSession, lines: DataFrame, start, end) -> list[dt.date]:
    produced = {r["ds"] for r in lines.select("ds").distinct().collect()}
    return [d for d in _days(start, end) if d not in produced]


def export_json(spark: SparkSession, shop_orders: DataFrame, lake: str, start, end) -> None:
    """One JSON object per line with exactly the keys ``product_id`` and
    ``order_date`` (NULL written as null), one folder per day."""
    path = f"{lake}/export/orders"
    lines = day_slice(shop_orders, start, end).cache()
    write_partitioned(lines, path, ["ds"], "json", ignoreNullFields="false")
    clear_partitions(spark, path, [[("ds", d)] for d in _cleared_days(spark, lines, start, end)],
                     "product_id bigint, order_date date", "json")
    lines.unpersist()


def read_json_export(spark: SparkSession, lake: str, start=None, end=None) -> DataFrame:
    df = spark.read.schema(JSON_EXPORT_SCHEMA).json(f"{lake}/export/orders")
    return df.where(in_range(F.col("ds"), start, end)).select("ds", "product_id", "order_date")


def archive_csv(spark: SparkSession, shop_orders: DataFrame, lake: str, start, end) -> None:
    """CSV with header ``product_id,order_date`` under
    ``year=YYYY/month=YYYYMM/ds=YYYY-MM-DD``."""
    path = f"{lake}/bronze/orders"
    lines = day_slice(shop_orders, start, end).withColumns(
        {"year": year_number("ds"), "month": year_month_number("ds")}).cache()
    write_partitioned(lines.select("product_id", "order_date", "year", "month", "ds"), path,
                      ["year", "month", "ds"], "csv", header="true")
    specs = [[("year", d.year), ("month", d.year * 100 + d.month), ("ds", d)]
             for d in _cleared_days(spark, lines, start, end)]
    clear_partitions(spark, path, specs, "product_id bigint, order_date date", "csv", header="true")
    lines.unpersist()


def read_csv_archive(spark: SparkSession, lake: str, start=None, end=None) -> DataFrame:
    df = spark.read.option("header", "true").schema(CSV_ARCHIVE_SCHEMA).csv(f"{lake}/bronze/orders")
    return df.where(in_range(F.col("ds"), start, end)).select("year", "month", "ds", "product_id", "order_date")


def backfill_report(spark: SparkSession, exported: DataFrame, start, end) -> DataFrame:
    """Exported lines per day of the range, zeros included."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(_day(start)), F.lit(_day(end)))).alias("ds"))
    counts = exported.groupBy("ds").agg(F.count(F.lit(1)).alias("rows"))
    return days.join(counts, "ds", "left").select("ds", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


# ---------------------------------------------------------------- runners over a lake root

def orders_json_export(spark: SparkSession, root: str, start="2021-02-10", end="2021-02-15") -> DataFrame:
    lake = new_run_folder(spark, "orders")
    export_json(spark, Tables(spark, root).shop_orders, lake, start, end)
    return read_json_export(spark, lake, start, end)


def orders_csv_archive(spark: SparkSession, root: str, start="2021-01-01", end="2021-02-28") -> DataFrame:
    lake = new_run_folder(spark, "orders")
    archive_csv(spark, Tables(spark, root).shop_orders, lake, start, end)
    return read_csv_archive(spark, lake, start, end)


def orders_backfill_range(spark: SparkSession, root: str, start="2021-01-01", end="2021-12-31") -> DataFrame:
    lake = new_run_folder(spark, "orders")
    export_json(spark, Tables(spark, root).shop_orders, lake, start, end)
    return backfill_report(spark, read_json_export(spark, lake, start, end), start, end)


ORDERS_JSON_EXPORT_SQL = """
SELECT order_date AS ds, product_id, order_date FROM shop_orders
WHERE order_date BETWEEN DATE '2021-02-10' AND DATE '2021-02-15'
"""

ORDERS_CSV_ARCHIVE_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS month,
       order_date AS ds, product_id, order_date FROM shop_orders
WHERE order_date BETWEEN DATE '2021-01-01' AND DATE '2021-02-28'
"""

ORDERS_BACKFILL_RANGE_SQL = """
SELECT CAST(d.ds AS DATE) AS ds, count(o.order_date) AS rows
FROM generate_series(DATE '2021-01-01', DATE '2021-12-31', INTERVAL 1 DAY) AS d(ds)
LEFT JOIN shop_orders o ON o.order_date = CAST(d.ds AS DATE) GROUP BY 1
"""
