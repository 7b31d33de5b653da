"""Shop database snapshots: whole tables to dated CSV (bronze), then one day's
snapshots to current-state Parquet (silver).

A snapshot is the table as it is when the job runs, labelled with the run
date ``ds``; rerunning a date replaces only that date's folder. Silver holds
the promoted date's content, wholly replaced, without a ``ds`` column.

The CSV options keep text faithful (NULL vs empty, quotes, line breaks,
padding, leading zeros) and silver reads the snapshot back with the source
table's schema, so types survive the round trip.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeshelf.session import new_run_folder
from lakeshelf.sinks.files import write_csv_snapshot, write_parquet
from lakeshelf.sources.files import dated_path, read_csv
from lakeshelf.sources.tables import Tables

DEFAULT_DAY = "2021-10-01"


@dataclass(frozen=True)
class TableSpec:
    """How one table is promoted: columns to drop and the schema to read with."""
    name: str
    drop: Sequence[str] = ()
    schema: StructType | None = None


def snapshot_to_bronze(spark: SparkSession, tables: Mapping[str, DataFrame], lake: str,
                       ds: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Write each table whole to ``bronze/<table>/ds=<ds>`` and report
    the rows written per table."""
    written = []
    for name, df in tables.items():
        rows = write_csv_snapshot(df, dated_path(f"{lake}/bronze", name, ds))
        written.append((name, dt.date.fromisoformat(str(ds)), rows))
    return spark.createDataFrame(written, "table_name string, ds date, rows bigint")


def snapshot_to_silver(spark: SparkSession, specs: Sequence[TableSpec], lake: str,
                       ds: str | dt.date = DEFAULT_DAY) -> None:
    """Promote the ``ds`` snapshot of each table to ``silver/<table>``."""
    for spec in specs:
        df = read_csv(spark, dated_path(f"{lake}/bronze", spec.name, ds), spec.schema)
        if spec.drop:
            df = df.drop(*spec.drop)
        write_parquet(df, f"{lake}/silver/{spec.name}")


def read_silver_table(spark: SparkSession, lake: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{lake}/silver/{name}")


# ---------------------------------------------------------------- runners over a lake root

SHOP_TABLES = ("products", "shop_orders")


def shop_snapshot_to_bronze(spark: SparkSession, root: str, ds: str = DEFAULT_DAY,
                            tables: Sequence[str] = SHOP_TABLES) -> DataFrame:
    lake = new_run_folder(spark, "shop")
    t = Tables(spark, root)
    return snapshot_to_bronze(spark, {name: t.get(name) for name in tables}, lake, ds)


def shop_snapshot_to_silver(spark: SparkSession, root: str, ds: str = DEFAULT_DAY) -> DataFrame:
    lake = new_run_folder(spark, "shop")
    t = Tables(spark, root)
    sources = {name: t.get(name) for name in SHOP_TABLES}
    snapshot_to_bronze(spark, sources, lake, ds)
    specs = [TableSpec("products", drop=("department_id",), schema=sources["products"].schema),
             TableSpec("shop_orders", schema=sources["shop_orders"].schema)]
    snapshot_to_silver(spark, specs, lake, ds)
    return read_silver_table(spark, lake, "products")


SHOP_SNAPSHOT_TO_BRONZE_SQL = """
SELECT 'products' AS table_name, DATE '2021-10-01' AS ds, count(*) AS rows FROM products
UNION ALL
SELECT 'shop_orders', DATE '2021-10-01', count(*) FROM shop_orders
"""

SHOP_SNAPSHOT_TO_SILVER_SQL = """
SELECT product_id, product_name, sku, aisle_id, price, last_update FROM products
"""
