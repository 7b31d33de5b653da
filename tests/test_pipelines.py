"""Rerun, append, failure and layout behaviour of the ingestion jobs, on
small invented inputs written to fresh folders."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeshelf.pipelines import feed as feed_jobs
from lakeshelf.pipelines import orders as order_jobs
from lakeshelf.pipelines import snapshots

T0 = dt.datetime(2021, 6, 1, 2, 0)
FEED_SCHEMA = "fetch_id bigint, source string, ds string, fetched_at timestamp_ntz, status int, body string"


def _body(day, *ids):
    return "[" + ",".join(f'{{"date":"{day}","product_id":{i}}}' for i in ids) + "]"


# Made-up feed responses for three days of one source.
BASE = [
    (1, "wh-1", "2021-06-01", T0, 200, _body("2021-06-01", 1, 2)),
    (2, "wh-1", "2021-06-02", T0, 200, _body("2021-06-02", 3)),
    (3, "wh-1", "2021-06-03", T0, 500, None),
]


@pytest.fixture()
def lake():
    return tempfile.mkdtemp(prefix="lake-")


def _silver(spark, lake):
    return sorted((r.ds.isoformat(), r.product_id) for r in feed_jobs.read_silver(spark, lake).collect())


def test_feed_rerun_replaces_only_its_days(spark, lake):
    feed = spark.createDataFrame(BASE, FEED_SCHEMA)
    feed_jobs.load_to_bronze(spark, feed, lake)
    feed_jobs.load_to_silver(spark, lake)
    assert _silver(spark, lake) == [("2021-06-01", 1), ("2021-06-01", 2), ("2021-06-02", 3)]
    refetch = BASE + [(4, "wh-1", "2021-06-02", T0 + dt.timedelta(days=1), 200, _body("2021-06-02", 9, 9))]
    feed = spark.createDataFrame(refetch, FEED_SCHEMA)
    feed_jobs.load_to_bronze(spark, feed, lake, "2021-06-02", "2021-06-02")
    feed_jobs.load_to_silver(spark, lake, "2021-06-02", "2021-06-02")
    assert _silver(spark, lake) == [("2021-06-01", 1), ("2021-06-01", 2), ("2021-06-02", 9), ("2021-06-02", 9)]
    # a newer empty response empties the day
    emptied = refetch + [(5, "wh-1", "2021-06-02", T0 + dt.timedelta(days=2), 200, "[]")]
    feed = spark.createDataFrame(emptied, FEED_SCHEMA)
    feed_jobs.load_to_bronze(spark, feed, lake, "2021-06-02", "2021-06-02")
    feed_jobs.load_to_silver(spark, lake, "2021-06-02", "2021-06-02")
    assert _silver(spark, lake) == [("2021-06-01", 1), ("2021-06-01", 2)]


def test_feed_missing_day_fails_unless_skipped(spark, lake):
    feed = spark.createDataFrame(BASE, FEED_SCHEMA)
    with pytest.raises(feed_jobs.MissingResponseError):
        feed_jobs.load_to_bronze(spark, feed, lake, "2021-06-01", "2021-06-03", on_missing="fail")
    feed_jobs.load_to_bronze(spark, feed, lake, "2021-06-01", "2021-06-02", on_missing="fail")


def test_append_replay_repeats_earlier_runs(spark, lake):
    rows = [(1, "wh-1", "2021-06-01", T0, 200, _body("2021-06-01", 1)),
            (2, "wh-1", "2021-06-01", T0 + dt.timedelta(hours=1), 200, _body("2021-06-01", 2)),
            (3, "wh-1", "2021-06-01", T0 + dt.timedelta(hours=2), 200, _body("2021-06-01", 3))]
    feed_jobs.replay_append_reruns(spark, spark.createDataFrame(rows, FEED_SCHEMA), lake)
    counts = {r.product_id: r["count"] for r in feed_jobs.read_silver(spark, lake).groupBy("product_id").count().collect()}
    assert counts == {1: 3, 2: 2, 3: 1}


def test_backfill_reports_every_source_day(spark, lake):
    rows = BASE + [(4, "wh-2", "2021-06-01", T0, 200, "[]"), (5, "wh-2", "2021-06-02", T0, 200, "[{")]
    report = feed_jobs.backfill(spark, spark.createDataFrame(rows, FEED_SCHEMA), lake, "2021-06-01", "2021-06-03")
    got = sorted((r.source, r.ds.isoformat(), r.status, r.rows) for r in report.collect())
    assert got == [("wh-1", "2021-06-01", "loaded", 2), ("wh-1", "2021-06-02", "loaded", 1),
                   ("wh-1", "2021-06-03", "missing", 0), ("wh-2", "2021-06-01", "empty", 0),
                   ("wh-2", "2021-06-02", "invalid", 0), ("wh-2", "2021-06-03", "missing", 0)]


ORDER_SCHEMA = ("order_id bigint, product_id bigint, client_id bigint, store_id bigint, quantity int, "
                "order_date date, created_at timestamp_ntz")


def _orders(spark, rows):
    return spark.createDataFrame([(i, p, 1, 1, 1, d, T0) for i, (p, d) in enumerate(rows)], ORDER_SCHEMA)


def test_order_export_layout_and_rerun(spark, lake):
    d1, d2, d3 = dt.date(2021, 2, 10), dt.date(2021, 2, 11), dt.date(2021, 2, 12)
    orders = _orders(spark, [(1, d1), (None, d1), (2, d2), (2, d2), (5, None)])
    order_jobs.export_json(spark, orders, lake, d1, d3)
    days = sorted(d for d in os.listdir(f"{lake}/export/orders") if d.startswith("ds="))
    assert days == ["ds=2021-02-10", "ds=2021-02-11"]
    lines = open(next(os.path.join(f"{lake}/export/orders/ds=2021-02-10", f)
                      for f in os.listdir(f"{lake}/export/orders/ds=2021-02-10") if f.endswith(".json"))).read()
    assert sorted(lines.split()) == ['{"product_id":1,"order_date":"2021-02-10"}',
                                     '{"product_id":null,"order_date":"2021-02-10"}']
    # rerun of day 2 only, after its lines moved away: day 2 is emptied, day 1 stays
    order_jobs.export_json(spark, _orders(spark, [(1, d1)]), lake, d2, d2)
    got = sorted(((r.ds.isoformat(), r.product_id) for r in order_jobs.read_json_export(spark, lake).collect()),
                 key=lambda t: (t[0], t[1] is None, t[1] or 0))
    assert got == [("2021-02-10", 1), ("2021-02-10", None)]


def test_csv_archive_tree(spark, lake):
    orders = _orders(spark, [(1, dt.date(2021, 1, 31)), (None, dt.date(2021, 2, 1))])
    order_jobs.archive_csv(spark, orders, lake, "2021-01-01", "2021-02-28")
    assert os.path.isdir(f"{lake}/bronze/orders/year=2021/month=202101/ds=2021-01-31")
    got = sorted(((r.year, r.month, r.product_id) for r in order_jobs.read_csv_archive(spark, lake).collect()),
                 key=lambda t: (t[1], t[2] is None))
    assert got == [(2021, 202101, 1), (2021, 202102, None)]


def test_snapshot_keeps_other_days_and_text(spark, lake):
    # Made-up product names with the characters CSV tends to lose.
    rows = [(1, 'a, "quoted"\nname ', "000123", None), (2, "", "000001", 5), (3, None, "100000", 6)]
    df = spark.createDataFrame(rows, "product_id bigint, product_name string, sku string, department_id bigint")
    snapshots.snapshot_to_bronze(spark, {"products": df}, lake, "2021-10-01")
    snapshots.snapshot_to_bronze(spark, {"products": df.limit(1)}, lake, "2021-10-02")
    snapshots.snapshot_to_silver(spark, [snapshots.TableSpec("products", drop=("department_id",), schema=df.schema)],
                                 lake, "2021-10-01")
    silver = snapshots.read_silver_table(spark, lake, "products")
    assert silver.columns == ["product_id", "product_name", "sku"]
    assert sorted(tuple(r) for r in silver.collect() if r.product_id != 3) == [
        (1, 'a, "quoted"\nname ', "000123"), (2, "", "000001")]
    assert silver.where(F.col("product_id") == 3).first().product_name is None
    assert os.path.isdir(f"{lake}/bronze/products/ds=2021-10-02")
