"""Orders matched with out-of-stock reports as both arrive.

Clients should hear within a day that something they ordered is out of stock. Order lines
and reports are joined as streams. Each side waits in the join's state for the other, and is
forgotten once nothing that could match it can still arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.calendar import utc_instant
from lakeshelf.sources.feed import product_lists
from lakeshelf.streaming.sinks import read_batches, write_batch

FEED_SCHEMA = "fetch_id bigint, source string, ds string, fetched_at timestamp_ntz, status int, body string"
MATCH_SCHEMA = ("order_id bigint, product_id bigint, client_id bigint, created_at timestamp_ntz, fetch_id bigint, source string, "
                "fetched_at timestamp_ntz")


def start_stock_matches(lines: DataFrame, responses: DataFrame, out: str, checkpoint: str, lateness: str = "1 hour"):
    """Write one row per order line and report that names its product, for the day on which the
    line was entered, within 24 hours after that. Rows more than ``lateness`` behind the latest
    of their stream may be left out. Stops when all landed rows are read."""
    ordered = (lines.where("product_id is not null")
               .select("order_id", "product_id", "client_id", "created_at", F.to_date("created_at").alias("day"),
                       utc_instant("created_at").alias("entered")).withWatermark("entered", lateness))
    reported = (product_lists(responses)
                .select("fetch_id", "source", "fetched_at", F.col("ds").alias("reported_day"), utc_instant("fetched_at").alias("fetched"),
                        F.explode("products").alias("reported_product")).withWatermark("fetched", lateness))
    matches = ordered.join(reported, F.expr(
        "product_id = reported_product and day = reported_day and fetched >= entered and fetched <= entered + interval 24 hours"))
    return (matches.select("order_id", "product_id", "client_id", "created_at", "fetch_id", "source", "fetched_at")
            .writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, out, batch_id))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stock_matches(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, MATCH_SCHEMA).drop("batch_id")
