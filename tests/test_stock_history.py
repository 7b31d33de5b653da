"""What warehouses had reported, on small invented feeds with written-out answers."""

from lakeshelf.plans import stock_history

FEED = "fetch_id long, source string, ds string, fetched_at string, status int, body string"


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED).selectExpr("* except (fetched_at)", "cast(fetched_at as timestamp_ntz) as fetched_at")


def body(*products):
    return str([{"product_id": p} for p in products]).replace("'", '"')


def text_rows(df):
    return sorted(tuple(None if v is None else str(v) for v in r) for r in df.collect())


def test_status_at_order(spark):
    responses = feed(spark, [
        (1, "a", "2021-01-01", "2021-01-02 10:00:00", 200, body(7, 8)),
        (2, "a", "2021-01-02", "2021-01-03 10:00:00", 200, body(8)),
        (3, "a", "2021-01-01", "2021-01-04 10:00:00", 200, body(7)),  # a late refetch of an older day changes nothing
        (4, "b", "2021-01-01", "2021-01-02 12:00:00", 200, body(7)),
        (5, "b", "2021-01-02", "2021-01-05 00:00:00", 500, None),
        (6, "b", "2021-01-03", "2021-01-06 00:00:00", 200, "[]")])
    moments = ["2021-01-02 09:59:59", "2021-01-02 10:00:00", "2021-01-02 12:00:00", "2021-01-03 10:00:00", "2021-01-05 00:00:00",
               "2021-01-06 00:00:00"]
    orders = spark.createDataFrame([(n, 7, 1, m) for n, m in enumerate(moments)] + [(9, None, 1, moments[2]), (3, 7, 1, moments[3])],
                                   "order_id long, product_id long, quantity int, created_at string") \
        .withColumn("created_at", stock_history.F.col("created_at").cast("timestamp_ntz"))
    found = stock_history.status_at_order(orders, responses).select("order_id", "sources_out", "reported_ds")
    assert text_rows(found) == [("0", "0", None), ("1", "1", "2021-01-01"), ("2", "2", "2021-01-01"), ("3", "1", "2021-01-01"),
                                ("3", "1", "2021-01-01"), ("4", "1", "2021-01-01"), ("5", "0", None), ("9", "0", None)]
    assert stock_history.status_at_order(orders.limit(0), responses).count() == 0
    assert {r["sources_out"] for r in stock_history.status_at_order(orders, responses.limit(0)).collect()} == {0}


def test_correction_history(spark):
    found = stock_history.correction_history(feed(spark, [
        (1, "a", "2021-01-01", "2021-01-02 01:00:00", 200, body(1, 2)),
        (2, "a", "2021-01-01", "2021-01-02 02:00:00", 200, body(2, 1, 1)),
        (3, "a", "2021-01-01", "2021-01-02 03:00:00", 200, "[broken"),
        (4, "a", "2021-01-01", "2021-01-02 04:00:00", 200, body(1)),
        (5, "a", "2021-01-01", "2021-01-02 04:00:00", 200, body(2, 3)),  # of two at one moment the last fetch counts
        (6, "a", "2021-01-01", "2021-01-02 05:00:00", 200, body(1, 3))]))
    assert [(r[2], r[3][11:13], r[4] and r[4][11:13], r[5]) for r in text_rows(found)] == [
        ("1", "01", "04", "False"), ("1", "05", None, "True"), ("2", "01", "05", "False"), ("3", "04", None, "True")]
