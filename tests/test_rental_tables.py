"""The wide and the merged rental table, and types found from values."""

import datetime as dt

from lakeshelf.pipelines.rentals import merge_changes, read_merged, wide_rentals
from lakeshelf.pipelines.untyped import promote_feed
from lakeshelf.sources.inferred import text_types


def merged(spark, table, schema):
    return sorted(tuple(r) for r in read_merged(spark, table, schema).collect())


def test_merge_in_any_order_and_after_a_break(spark, tmp_path):
    table = str(tmp_path / "current")
    changes = lambda *rows: spark.createDataFrame(rows, "id long, at int, value string")
    schema = changes((1, 1, "a")).schema
    merge_changes(spark, changes((1, 5, "new"), (2_000_000, 1, "far")), table, "id", ["at"])
    merge_changes(spark, changes((1, 3, "old"), (2, 1, "b")), table, "id", ["at"])
    expected = [(1, 5, "new"), (2, 1, "b"), (2_000_000, 1, "far")]
    assert merged(spark, table, schema) == expected
    # A merge that broke off leaves rows without the success marker.
    merge_changes(spark, changes((2, 9, "half")), table, "id", ["at"])
    (tmp_path / "current" / "merge=3" / "_SUCCESS").unlink()
    assert merged(spark, table, schema) == expected
    merge_changes(spark, changes((2, 9, "whole")), table, "id", ["at"])
    merge_changes(spark, spark.createDataFrame([], schema), table, "id", ["at"])
    assert merged(spark, table, schema) == [(1, 5, "new"), (2, 9, "whole"), (2_000_000, 1, "far")]


def test_wide_rentals_keep_every_rental(spark):
    day = dt.datetime(2021, 1, 1)
    make = spark.createDataFrame
    wide = wide_rentals(
        make([(1, 1, day, None, 1), (2, 9, day, day, 2), (3, None, day, None, 9)],
             "rental_id long, customer_id long, rental_date timestamp_ntz, return_date timestamp_ntz, inventory_id long"),
        make([(1, 4, 1), (2, 5, 8)], "inventory_id long, store_id long, film_id long"),
        make([(1, "T", 3, None)], "film_id long, title string, rental_duration int, rental_rate decimal(4,2)"),
        make([(1, 1), (1, 2), (1, 3), (1, 9), (8, 1)], "film_id long, category_id long"),
        make([(1, "b"), (2, "B"), (3, "b")], "category_id long, name string"),
        make([(1, (7,))], "customer_id long, address struct<city_id: long>"), make([(7, "X")], "city_id long, city string"))
    assert [tuple(r) for r in wide.orderBy("rental_id").collect()] == [
        (1, 1, day, None, 4, 1, "T", 3, None, ["B", "b"], "X"), (2, 9, day, day, 5, 8, None, None, None, ["b"], None),
        (3, None, day, None, None, None, None, None, None, [], None)]


def test_text_types(spark):
    table = spark.createDataFrame([
        ("007", "1", "2021-01-01", "2021-01-01 10:00:00.5", "TRUE", "1", None, "2021-02-30", "9223372036854775808"),
        ("-2", "1.5", "2021-01-02", "2021-01-01T10:00:00", "false", "", None, "2021-02-01", "1"),
        (None,) * 9], ", ".join(f"`c.{i}` string" for i in range(9)))
    assert [found[1:] for found in text_types(table)] == [
        ("bigint", 2), ("double", 2), ("date", 2), ("timestamp", 2), ("boolean", 2), ("string", 2), ("string", 0), ("string", 2),
        ("double", 2)]


def test_feed_fields(spark, tmp_path):
    body = '[{"a":1,"A":"x","n":null,"m":1},{"a":2.0,"o":{"k":1},"l":[1],"m":"1","b":true}, 5, {}]'
    feed = spark.createDataFrame([(1, "s", "2021-01-01", "2021-01-02", 200, body), (2, "s", "2021-01-02", "2021-01-02", 200, '[{"z z":3}]')],
                                 "fetch_id long, source string, ds string, fetched_at string, status int, body string")
    found = {tuple(r) for r in promote_feed(spark, feed, str(tmp_path)).collect()}
    assert found == {("a", "double", 2), ("A", "string", 1), ("n", "string", 0), ("m", "string", 2), ("o", "struct", 1),
                     ("l", "array", 1), ("b", "boolean", 1), ("z z", "bigint", 1)}
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        history = spark.read.parquet(f"{tmp_path}/silver/out_of_stock_whole")
        assert {(r["a"], r["A"], r["m"], r["z z"]) for r in history.collect()} == {
            (1.0, "x", "1", None), (2.0, None, "1", None), (None, None, None, None), (None, None, None, 3)}
    finally:
        spark.conf.unset("spark.sql.caseSensitive")


def test_feed_without_records(spark, tmp_path):
    feed = spark.createDataFrame([], "fetch_id long, source string, ds string, fetched_at string, status int, body string")
    assert promote_feed(spark, feed, str(tmp_path)).count() == 0
