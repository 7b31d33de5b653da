"""Out-of-stock feed ingestion: raw archive, bronze JSON Lines, silver Parquet.

Layout under a lake root::

    raw/out_of_stock/source=…/ds=…/             the effective response's body as one document
    raw/out_of_stock_fetches/source=…/ds=…/     which fetch each document came from
    bronze/out_of_stock/ds=…/source=…/          one JSON object per record, fields as text
    bronze/out_of_stock_quarantine/ds=…/source=…/   bodies that are not JSON arrays
    silver/out_of_stock/ds=…/                   typed records (fixed schema)
    silver/out_of_stock_quarantine/ds=…/        failing records with a reason

Every load covers a range of days in one job. Writes replace only the days
(and sources) they load, so a rerun, or a restart after a failure, ends in the
state of one full run. ``rerun="append"`` reproduces the historical append
behaviour instead, where each rerun adds another copy of the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.sinks.files import clear_partitions, write_partitioned
from lakeshelf.sinks.paths import path_exists
from lakeshelf.sources.feed import (BRONZE_SCHEMA, FEED_RECORDS_SQL_CTE, SILVER_SCHEMA, bad_bodies, bronze_records,
                                    effective_responses, in_range, record_problems, typed_records,
                                    with_items)
from lakeshelf.sources.tables import Tables
from lakeshelf.session import checkpoint_root, new_run_folder

FEED = "out_of_stock"
FETCHES_SCHEMA = "fetch_id bigint, has_body boolean, source string, ds date"
BRONZE_FILE_SCHEMA = "fetch_id bigint, date string, product_id string, store_id string, ds date, source string"
QUARANTINE_BODY_SCHEMA = "fetch_id bigint, body string, ds date, source string"
QUARANTINE_SCHEMA = "fetch_id bigint, source string, position int, reason string, ds date"


class MissingResponseError(RuntimeError):
    """A requested source-day has no status-200 response."""


def zone(lake: str, name: str, dataset: str = FEED) -> str:
    return f"{lake.rstrip('/')}/{name}/{dataset}"


def missing_pairs(stock_feed: DataFrame, start, end) -> DataFrame:
    """``(source, ds)`` pairs of the range without a status-200 response, for
    every source seen in the feed. Days are generated per source, not joined."""
    start = start or stock_feed.agg(F.min(F.to_date("ds"))).first()[0]
    end = end or stock_feed.agg(F.max(F.to_date("ds"))).first()[0]
    grid = stock_feed.select("source").distinct().select(
        "source", F.explode(F.sequence(F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end))))).alias("ds"))
    ok = stock_feed.where(F.col("status") == 200).select("source", F.to_date("ds").alias("ds"))
    return grid.join(ok, ["source", "ds"], "left_anti")


def _check_missing(stock_feed, start, end, on_missing: str) -> None:
    if on_missing == "skip":
        return
    if on_missing != "fail":
        raise ValueError(f"on_missing must be 'fail' or 'skip', not {on_missing!r}")
    missing = missing_pairs(stock_feed, start, end)
    if not missing.isEmpty():
        first = missing.orderBy("ds", "source").first()
        raise MissingResponseError(f"no status-200 response for source {first['source']} on {first['ds']}")


def _empty_pairs(spark: SparkSession, loaded: DataFrame, produced: DataFrame) -> list[list[tuple[str, object]]]:
    """Partition specs of loaded pairs that produced no rows (bounded by the
    pairs of the requested range)."""
    rows = loaded.select("ds", "source").join(produced.select("ds", "source").distinct(), ["ds", "source"],
                                              "left_anti").collect()
    return [[("ds", r["ds"]), ("source", r["source"])] for r in rows]


# ---------------------------------------------------------------- raw archive

def archive_raw(spark: SparkSession, stock_feed: DataFrame, lake: str, start=None, end=None,
                on_missing: str = "skip") -> None:
    """Store each effective response body, unparsed, under its source and day."""
    _check_missing(stock_feed, start, end, on_missing)
    responses = effective_responses(stock_feed, start, end).cache()
    pairs = responses.count()
    write_partitioned(responses.select(F.coalesce("body", F.lit("")).alias("value"), "source", "ds"), zone(lake, "raw"),
                      ["source", "ds"], "text", small_folders=pairs)
    write_partitioned(responses.select("fetch_id", F.col("body").isNotNull().alias("has_body"), "source", "ds"),
                      zone(lake, "raw", FEED + "_fetches"), ["source", "ds"], "parquet", small_folders=pairs)
    responses.unpersist()


def read_raw(spark: SparkSession, lake: str) -> DataFrame:
    """``(source, ds, fetch_id, body)`` of the archived responses."""
    # The writer ends a document with a line break of its own.
    documents = (spark.read.schema("value string, source string, ds date").text(zone(lake, "raw"), wholetext=True)
                 .select("source", "ds", F.expr("left(value, char_length(value) - 1)").alias("body")))
    fetches = spark.read.schema(FETCHES_SCHEMA).parquet(zone(lake, "raw", FEED + "_fetches"))
    return documents.join(fetches, ["source", "ds"]).select("source", "ds", "fetch_id", F.when(F.col("has_body"), F.col("body")).alias("body"))


# ---------------------------------------------------------------- bronze

def load_to_bronze(spark: SparkSession, stock_feed: DataFrame, lake: str, start=None, end=None,
                   on_missing: str = "skip", rerun: str = "replace") -> None:
    """Land the records of each effective response as JSON Lines.

    Bodies that are not JSON arrays go to the bronze quarantine with their
    ``fetch_id``. With ``rerun="replace"`` a loaded pair replaces its folder;
    with ``"append"`` its records are added to what is there."""
    _check_missing(stock_feed, start, end, on_missing)
    existed = path_exists(spark, zone(lake, "bronze"))
    responses = effective_responses(stock_feed, start, end).cache()
    records, pairs = bronze_records(responses), responses.count()
    mode = "append" if rerun == "append" else "overwrite"
    write_partitioned(records.select("fetch_id", "date", "product_id", "store_id", "ds", "source"),
                      zone(lake, "bronze"), ["ds", "source"], "json", mode=mode, small_folders=pairs, ignoreNullFields="false")
    quarantine, bad = zone(lake, "bronze", FEED + "_quarantine"), bad_bodies(responses)
    if mode == "overwrite" and path_exists(spark, quarantine):
        kept = spark.read.schema("fetch_id bigint, body string, ds date, source string").json(quarantine).select("ds", "source").distinct()
        healed = (kept.join(responses.select("ds", "source"), ["ds", "source"], "left_semi")
                  .join(bad.select("ds", "source"), ["ds", "source"], "left_anti").collect())
        clear_partitions(spark, quarantine, [[("ds", r["ds"]), ("source", r["source"])] for r in healed],
                         "fetch_id bigint, body string", "json")
    write_partitioned(bad.select("fetch_id", "body", "ds", "source"), quarantine, ["ds", "source"], "json", mode=mode,
                      small_folders=pairs, ignoreNullFields="false")
    if rerun != "append" and existed:
        cleared = _empty_pairs(spark, responses, records)
        clear_partitions(spark, zone(lake, "bronze"), cleared, BRONZE_FILE_SCHEMA.replace(", ds date, source string", ""),
                         "json")
    responses.unpersist()


def read_bronze(spark: SparkSession, lake: str) -> DataFrame:
    return spark.read.schema(BRONZE_FILE_SCHEMA).json(zone(lake, "bronze")).select(
        *[c.strip().split(" ")[0] for c in BRONZE_SCHEMA.split(",")])


# ---------------------------------------------------------------- silver

def load_to_silver(spark: SparkSession, lake: str, start=None, end=None, rerun: str = "replace") -> None:
    """Promote the range's bronze records to the typed silver history.

    Each day is cast to the fixed silver schema whatever fields it carried.
    ``rerun="replace"`` replaces the loaded days; ``"append"`` adds the days'
    whole bronze content again, as the historical job did."""
    existed = path_exists(spark, zone(lake, "silver"))
    bronze = read_bronze(spark, lake).where(in_range(F.col("ds"), start, end))
    silver = typed_records(bronze)
    mode = "append" if rerun == "append" else "overwrite"
    write_partitioned(silver.select("fetch_id", "source", "date", "product_id", "store_id", "ds"),
                      zone(lake, "silver"), ["ds"], "parquet", mode=mode)
    if rerun != "append" and existed:
        # Days of the range whose bronze became empty keep no silver rows.
        stale = (read_silver(spark, lake).where(in_range(F.col("ds"), start, end)).select("ds").distinct()
                 .join(bronze.select("ds").distinct(), "ds", "left_anti").collect())
        clear_partitions(spark, zone(lake, "silver"), [[("ds", r["ds"])] for r in stale],
                         "fetch_id bigint, source string, date date, product_id bigint, store_id bigint", "parquet")


def read_silver(spark: SparkSession, lake: str) -> DataFrame:
    if not path_exists(spark, zone(lake, "silver")):
        return spark.createDataFrame([], SILVER_SCHEMA)
    return spark.read.schema(SILVER_SCHEMA).parquet(zone(lake, "silver")).select(
        *[c.strip().split(" ")[0] for c in SILVER_SCHEMA.split(",")])


def write_quarantine(spark: SparkSession, stock_feed: DataFrame, lake: str, start=None, end=None) -> None:
    """Write failing bodies and records beside silver, partitioned by day. Days of the
    range without failures keep none from an earlier load."""
    problems = record_problems(effective_responses(stock_feed, start, end))
    healed = (read_quarantine(spark, lake).where(in_range(F.col("ds"), start, end)).select("ds").distinct()
              .join(problems.select("ds").distinct(), "ds", "left_anti").collect())
    clear_partitions(spark, zone(lake, "silver", FEED + "_quarantine"), [[("ds", r["ds"])] for r in healed],
                     "fetch_id bigint, source string, position int, reason string", "parquet")
    write_partitioned(problems.select("fetch_id", "source", "position", "reason", "ds"),
                      zone(lake, "silver", FEED + "_quarantine"), ["ds"], "parquet")


def read_quarantine(spark: SparkSession, lake: str) -> DataFrame:
    path = zone(lake, "silver", FEED + "_quarantine")
    if not path_exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA).select("fetch_id", "source", "ds", "position", "reason")
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select("fetch_id", "source", "ds", "position", "reason")


# ---------------------------------------------------------------- historical append reruns

def replay_append_reruns(spark: SparkSession, stock_feed: DataFrame, lake: str, start=None, end=None) -> None:
    """Replay every status-200 fetch of each source-day as one run of the
    historical append-mode jobs.

    For a pair with fetches r1..rk (by ``fetched_at``, then ``fetch_id``),
    run i appends ri's records to the pair's bronze and then appends the
    pair's whole bronze to silver. Runs of the same index across all pairs
    are replayed together, one distributed pass per index."""
    checkpoint_root(spark)
    ok = (stock_feed.where(F.col("status") == 200).withColumn("ds", F.to_date("ds"))
          .where(in_range(F.col("ds"), start, end)))
    runs = ok.withColumn("run", F.row_number().over(
        Window.partitionBy("source", "ds").orderBy("fetched_at", "fetch_id"))).select(
        "fetch_id", "source", "ds", "body", "run")
    runs = runs.checkpoint(eager=True)
    max_run = runs.agg(F.max("run")).first()[0] or 0
    bronze_path = zone(lake, "bronze")
    for i in range(1, max_run + 1):
        batch = runs.where(F.col("run") == i)
        write_partitioned(bronze_records(batch.drop("run")).select(
            "fetch_id", "date", "product_id", "store_id", "ds", "source"),
            bronze_path, ["ds", "source"], "json", mode="append", small_folders=batch.count(), ignoreNullFields="false")
        pairs = batch.select("source", "ds")
        day_bronze = read_bronze(spark, lake).join(pairs, ["source", "ds"], "left_semi")
        write_partitioned(typed_records(day_bronze).select("fetch_id", "source", "date", "product_id",
                                                            "store_id", "ds"),
                          zone(lake, "silver"), ["ds"], "parquet", mode="append")


# ---------------------------------------------------------------- backfill

def backfill(spark: SparkSession, stock_feed: DataFrame, lake: str, start, end,
             on_missing: str = "skip") -> DataFrame:
    """Load every day of ``[start, end]`` to bronze and silver (one job per
    step over the whole range) and report each source-day's outcome:
    ``loaded`` / ``empty`` / ``invalid`` / ``missing`` and the silver rows."""
    load_to_bronze(spark, stock_feed, lake, start, end, on_missing=on_missing)
    load_to_silver(spark, lake, start, end)
    grid = stock_feed.select("source").distinct().select(
        "source", F.explode(F.sequence(F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end))))).alias("ds"))
    outcome = with_items(effective_responses(stock_feed, start, end)).select(
        "source", "ds",
        F.when(F.col("items").isNull(), "invalid")
         .when(F.size("items") == 0, "empty")
         .otherwise("loaded").alias("status"))
    rows = (read_silver(spark, lake).where(in_range(F.col("ds"), start, end))
            .groupBy("source", "ds").agg(F.count(F.lit(1)).alias("rows")))
    return (grid.join(outcome, ["source", "ds"], "left").join(rows, ["source", "ds"], "left")
            .select("source", "ds", F.coalesce("status", F.lit("missing")).alias("status"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


# ---------------------------------------------------------------- runners over a lake root

def feed_raw_archive(spark: SparkSession, root: str, start=None, end=None, on_missing: str = "skip") -> DataFrame:
    lake = new_run_folder(spark, "feed")
    archive_raw(spark, Tables(spark, root).stock_feed, lake, start, end, on_missing)
    return read_raw(spark, lake).select("source", "ds", "fetch_id", "body")


def feed_to_bronze(spark: SparkSession, root: str, start=None, end=None, on_missing: str = "skip") -> DataFrame:
    lake = new_run_folder(spark, "feed")
    load_to_bronze(spark, Tables(spark, root).stock_feed, lake, start, end, on_missing)
    return read_bronze(spark, lake)


def feed_to_silver(spark: SparkSession, root: str, start=None, end=None, on_missing: str = "skip") -> DataFrame:
    lake = new_run_folder(spark, "feed")
    load_to_bronze(spark, Tables(spark, root).stock_feed, lake, start, end, on_missing)
    load_to_silver(spark, lake, start, end)
    return read_silver(spark, lake)


def feed_record_quarantine(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    lake = new_run_folder(spark, "feed")
    feed = Tables(spark, root).stock_feed
    load_to_bronze(spark, feed, lake, start, end)
    load_to_silver(spark, lake, start, end)
    write_quarantine(spark, feed, lake, start, end)
    return read_quarantine(spark, lake)


def feed_append_reruns(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    lake = new_run_folder(spark, "feed")
    replay_append_reruns(spark, Tables(spark, root).stock_feed, lake, start, end)
    return read_silver(spark, lake)


def feed_backfill_range(spark: SparkSession, root: str, start: str | dt.date = "2021-01-01",
                        end: str | dt.date = "2021-12-31", on_missing: str = "skip") -> DataFrame:
    lake = new_run_folder(spark, "feed")
    return backfill(spark, Tables(spark, root).stock_feed, lake, start, end, on_missing)


# ---------------------------------------------------------------- reference SQL (DuckDB)

FEED_RAW_ARCHIVE_SQL = f"WITH {FEED_RECORDS_SQL_CTE} SELECT source, ds, fetch_id, body FROM eff"
FEED_TO_BRONZE_SQL = f"WITH {FEED_RECORDS_SQL_CTE} SELECT fetch_id, source, ds, date, product_id, store_id FROM bronze"
FEED_TO_SILVER_SQL = f"WITH {FEED_RECORDS_SQL_CTE} SELECT fetch_id, source, ds, date, product_id, store_id FROM silver"

FEED_APPEND_RERUNS_SQL = """
WITH runs AS (
  SELECT fetch_id, source, CAST(ds AS DATE) AS ds, body,
         row_number() OVER (PARTITION BY source, ds ORDER BY fetched_at, fetch_id) AS i,
         count(*) OVER (PARTITION BY source, ds) AS k
  FROM stock_feed WHERE status = 200),
arr AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_array FROM runs),
els AS (SELECT fetch_id, source, ds, i, k, e.el
        FROM arr, unnest(CASE WHEN is_array THEN json_extract(body, '$[*]') END) AS e(el) WHERE is_array),
bronze AS (SELECT fetch_id, source, ds, i, k, json_extract_string(el, '$.date') AS date,
                  json_extract_string(el, '$.product_id') AS product_id,
                  json_extract_string(el, '$.store_id') AS store_id FROM els)
SELECT fetch_id, source, ds,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
       CASE WHEN regexp_full_match(product_id, '-?[0-9]+') THEN TRY_CAST(product_id AS BIGINT) END AS product_id,
       CASE WHEN regexp_full_match(store_id, '-?[0-9]+') THEN TRY_CAST(store_id AS BIGINT) END AS store_id
FROM bronze, generate_series(1, k - i + 1)
"""

FEED_BACKFILL_RANGE_SQL = f"""
WITH {FEED_RECORDS_SQL_CTE},
grid AS (SELECT s.source, CAST(d.ds AS DATE) AS ds FROM (SELECT DISTINCT source FROM stock_feed) s,
         generate_series(DATE '2021-01-01', DATE '2021-12-31', INTERVAL 1 DAY) AS d(ds)),
outcome AS (SELECT source, ds, CASE WHEN NOT is_array THEN 'invalid'
                                    WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'loaded' END AS status
            FROM arr),
n AS (SELECT source, ds, count(*) AS rows FROM silver GROUP BY 1, 2)
SELECT g.source, g.ds, coalesce(o.status, 'missing') AS status, coalesce(n.rows, 0) AS rows
FROM grid g LEFT JOIN outcome o USING (source, ds) LEFT JOIN n USING (source, ds)
"""
