"""What the warehouses had reported at any moment, refetches and late fetches included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.sources.feed import product_lists
from lakeshelf.sources.tables import Tables


def status_at_order(shop_orders: DataFrame, stock_feed: DataFrame) -> DataFrame:
    """Each order line with what had last been reported of its product when it was entered.

    At any moment a source's current report is the one for the latest day among those fetched
    by then, that moment included. ``sources_out`` counts the sources whose current report
    names the product, ``reported_ds`` is the latest day of those reports.

    A report is current for a stretch of time, which is cut at midnights: lines and stretches
    then meet by product and day, so a product in great demand is spread over its days."""
    order = ("ds", "fetched_at", "fetch_id")
    so_far = Window.partitionBy("source").orderBy("fetched_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    changes = Window.partitionBy("source").orderBy("fetched_at")
    reports = product_lists(stock_feed)
    current = (reports.select("source", "fetched_at", F.max(F.struct(*order)).over(so_far).alias("current")).distinct()
               .withColumn("until", F.lead("fetched_at").over(changes))
               .select("source", "current.ds", "current.fetch_id", F.col("fetched_at").alias("since"), "until"))
    lines = shop_orders.select("order_id", "product_id", "quantity", "created_at")
    moments = lines.where("product_id is not null").select("product_id", "created_at").distinct()
    last = moments.agg(F.max("created_at")).first()[0] or dt.datetime(1970, 1, 1)
    days = F.explode(F.sequence(F.to_date("since"), F.to_date(F.least(F.coalesce("until", F.lit(last)), F.lit(last)))))
    out = (current.where(F.col("since") <= F.lit(last)).join(reports.select("fetch_id", "products"), "fetch_id")
           .select("source", "ds", "since", "until", "products", days.alias("day"))
           .select("source", "ds", "since", "until", "day", F.explode("products").alias("product_id")))
    found = (moments.withColumn("day", F.to_date("created_at")).join(out, ["product_id", "day"])
             .where("since <= created_at and (until is null or created_at < until)")
             .groupBy("product_id", "created_at").agg(F.count(F.lit(1)).alias("sources_out"), F.max("ds").alias("reported_ds")))
    return lines.join(found, ["product_id", "created_at"], "left").select(
        "order_id", "product_id", "quantity", "created_at", F.coalesce("sources_out", F.lit(0)).alias("sources_out"), "reported_ds")


def stock_status_at_order(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return status_at_order(t.shop_orders, t.stock_feed)


def correction_history(stock_feed: DataFrame) -> DataFrame:
    """The stretches of time in which each source was known to report a product for a day.

    Each response replaces what was known about its source and day. ``known_from`` and
    ``known_to`` are the fetches that brought the product in and took it out again;
    ``added_later`` tells stretches that an earlier response had not announced."""
    fetches = Window.partitionBy("source", "ds").orderBy("fetched_at")
    known = (product_lists(stock_feed).groupBy("source", "ds", "fetched_at")
             .agg(F.max_by("products", "fetch_id").alias("products"))
             .withColumn("before", F.lag("products").over(fetches)))
    none = F.array().cast("array<bigint>")
    before = F.coalesce("before", none)
    changes = known.select("source", "ds", "fetched_at", F.col("before").isNotNull().alias("added_later"), F.explode(F.concat(
        F.transform(F.array_except("products", before), lambda p: F.struct(p.alias("product_id"), F.lit(True).alias("begins"))),
        F.transform(F.array_except(before, "products"), lambda p: F.struct(p.alias("product_id"), F.lit(False).alias("begins"))),
    )).alias("change"))
    stretch = Window.partitionBy("source", "ds", "product_id").orderBy("fetched_at")
    return (changes.select("source", "ds", "change.*", "fetched_at", "added_later")
            .withColumn("known_to", F.lead("fetched_at").over(stretch)).where("begins")
            .select("source", "ds", "product_id", F.col("fetched_at").alias("known_from"), "known_to", "added_later"))


def feed_correction_history(spark: SparkSession, root: str) -> DataFrame:
    return correction_history(Tables(spark, root).stock_feed)


_REPORTS_SQL = """
lists AS (
  SELECT fetch_id, source, CAST(ds AS DATE) AS ds, fetched_at, json_extract(body, '$[*]') AS els
  FROM stock_feed WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
named AS (
  SELECT DISTINCT fetch_id, source, ds, fetched_at, TRY_CAST(p AS BIGINT) AS product_id
  FROM (SELECT *, json_extract_string(unnest(els), '$.product_id') AS p FROM lists)
  WHERE regexp_full_match(p, '-?[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL)
"""

STOCK_STATUS_AT_ORDER_SQL = f"""
WITH {_REPORTS_SQL},
moments AS (SELECT DISTINCT created_at FROM shop_orders),
current AS (
  SELECT m.created_at, l.source, arg_max(l.fetch_id, (l.ds, l.fetched_at, l.fetch_id)) AS fetch_id
  FROM moments m JOIN lists l ON l.fetched_at <= m.created_at GROUP BY ALL),
found AS (
  SELECT c.created_at, n.product_id, count(*) AS sources_out, max(n.ds) AS reported_ds
  FROM current c JOIN named n USING (fetch_id) GROUP BY ALL)
SELECT order_id, o.product_id, quantity, o.created_at, coalesce(sources_out, 0) AS sources_out, reported_ds
FROM shop_orders o LEFT JOIN found f ON f.product_id = o.product_id AND f.created_at = o.created_at
"""

FEED_CORRECTION_HISTORY_SQL = f"""
WITH {_REPORTS_SQL},
counted AS (
  SELECT *, row_number() OVER (PARTITION BY source, ds ORDER BY fetched_at) AS n
  FROM (SELECT * FROM lists QUALIFY row_number() OVER (PARTITION BY source, ds, fetched_at ORDER BY fetch_id DESC) = 1)),
held AS (SELECT c.source, c.ds, c.n, c.fetched_at, product_id FROM counted c JOIN named USING (fetch_id)),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY source, ds, product_id ORDER BY n) AS run FROM held),
stretches AS (
  SELECT source, ds, product_id, min(n) AS first_n, max(n) AS last_n, min(fetched_at) AS known_from FROM runs
  GROUP BY source, ds, product_id, run)
SELECT s.source, s.ds, product_id, known_from, c.fetched_at AS known_to, first_n > 1 AS added_later
FROM stretches s LEFT JOIN counted c ON c.source = s.source AND c.ds = s.ds AND c.n = s.last_n + 1
"""
