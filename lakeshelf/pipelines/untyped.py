"""Promotion of landed files to Parquet without declared types: types come from the values.

Reading a file's values twice costs a pass, but new fields and changed types need no change
of the job. Where a type must not depend on the day's values, use the typed jobs instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshelf.pipelines.snapshots import DEFAULT_DAY, SHOP_TABLES, snapshot_to_bronze
from lakeshelf.session import new_run_folder
from lakeshelf.sinks.files import write_parquet, write_partitioned
from lakeshelf.sources.feed import effective_responses, elements, is_object, plain_json
from lakeshelf.sources.files import dated_path, read_csv
from lakeshelf.sources.inferred import json_fields, json_types, text_types, with_json_types, with_text_types
from lakeshelf.sources.tables import Tables


def promote_csv(spark: SparkSession, lake: str, name: str, ds: str, drop: tuple[str, ...] = ()) -> list[tuple[str, str, str, int]]:
    """Replace ``silver/<name>`` with the day's snapshot; returns table, column, type and filled values."""
    text = read_csv(spark, dated_path(f"{lake}/bronze", name, ds)).drop(*drop)
    types = text_types(text)
    write_parquet(with_text_types(text, types), f"{lake}/silver/{name}")
    return [(name, *found) for found in types]


def shop_snapshot_inferred_types(spark: SparkSession, root: str, ds: str = DEFAULT_DAY) -> DataFrame:
    lake, tables = new_run_folder(spark, "shop"), Tables(spark, root)
    snapshot_to_bronze(spark, {name: tables.get(name) for name in SHOP_TABLES}, lake, ds)
    found = promote_csv(spark, lake, "products", ds, drop=("department_id",)) + promote_csv(spark, lake, "shop_orders", ds)
    return spark.createDataFrame(found, "table_name string, column_name string, column_type string, filled bigint")


def promote_feed(spark: SparkSession, stock_feed: DataFrame, lake: str) -> DataFrame:
    """Land the feed's objects whole by day, and write one history with a column for every
    field that any of them has. Returns each field's type and filled values.

    Field names are gathered to build the columns, so a feed is expected to have no more
    of them than a table can have columns. Names that differ only in case stay apart;
    reading such a history needs ``spark.sql.caseSensitive``."""
    landed, objects = f"{lake}/bronze/out_of_stock_whole", elements(effective_responses(stock_feed)).where(is_object("el"))
    write_partitioned(objects.select(plain_json("el").alias("value"), "ds"), landed, ["ds"], "text")
    fields = json_fields(spark.read.schema("value string").text(landed))
    types = [tuple(row) for row in json_types(fields).collect()]
    if types:
        exact = spark.conf.get("spark.sql.caseSensitive")
        spark.conf.set("spark.sql.caseSensitive", "true")
        try:
            write_parquet(with_json_types(fields, [found[:2] for found in types]), f"{lake}/silver/out_of_stock_whole")
        finally:
            spark.conf.set("spark.sql.caseSensitive", exact)
    return spark.createDataFrame(types, "field string, field_type string, filled bigint")


def feed_inferred_types(spark: SparkSession, root: str) -> DataFrame:
    return promote_feed(spark, Tables(spark, root).stock_feed, new_run_folder(spark, "feed"))
