"""Awkward feed responses, invented for the test."""

import datetime as dt

import pytest

from lakeshelf.pipelines import feed as jobs
from lakeshelf.sinks.files import write_csv_snapshot
from lakeshelf.sources import feed
from lakeshelf.sources.files import read_csv

DAY = dt.date(2021, 3, 1)


def responses(spark, *bodies):
    return spark.createDataFrame([(i, "wh-1", DAY, b) for i, b in enumerate(bodies)], "fetch_id long, source string, ds date, body string")


@pytest.mark.parametrize("body", ['[{"product_id":1}] tail', '[{"product_id":1}][', '{"product_id":1}', "", "null", None, '[{"product_id":1},'])
def test_bodies_that_are_not_one_array_are_bad(spark, body):
    found = responses(spark, body)
    assert feed.bronze_records(found).count() == 0
    assert [r["reason"] for r in feed.record_problems(found).collect()] == ["bad_body"]


def test_records_keep_numbers_and_repeated_keys(spark):
    found = responses(spark, '[{"product_id":7.0,"date":"2021-03-01"},{"product_id":1,"product_id":2,"date":"2021-03-01"}]')
    bronze = feed.bronze_records(found)
    assert [r["product_id"] for r in bronze.collect()] == ["7.0", "2"]
    assert [r["product_id"] for r in feed.typed_records(bronze).collect()] == [None, 2]
    assert [(r["position"], r["reason"]) for r in feed.record_problems(found).collect()] == [(0, "bad_product")]


def raw(spark, *rows):
    return spark.createDataFrame([(i, "wh-1", "2021-03-01", dt.datetime(2021, 3, 2, i), 200, b) for i, b in enumerate(rows)],
                                 "fetch_id long, source string, ds string, fetched_at timestamp_ntz, status int, body string")


def test_a_range_without_records_and_a_body_mended_later(spark, tmp_path):
    lake = str(tmp_path)
    for fetched in (raw(spark, "[broken"), raw(spark, "[broken", "[]")):
        jobs.load_to_bronze(spark, fetched, lake)
        jobs.load_to_silver(spark, lake)
        jobs.write_quarantine(spark, fetched, lake)
        assert jobs.read_silver(spark, lake).count() == 0
        assert jobs.read_quarantine(spark, lake).count() == (1 if fetched.count() == 1 else 0)


def test_values_keep_their_type_and_digits(spark):
    found = responses(spark, r'''[ {"product_id": 1.50, "date": "a\"5\"", "store_id": 1e2}, "{\"product_id\":1}", 7, {"product_id": "7"},
                                   {"product_id": -0, "store_id": {"a": [1.0, "b 2"]}}, null ]''')
    assert [tuple(r)[3:] for r in feed.bronze_records(found).collect()] == [
        ('a"5"', "1.50", "1e2"), (None, None, None), (None, None, None), (None, "7", None), (None, "-0", '{"a":[1.0,"b 2"]}'),
        (None, None, None)]
    assert [(r["position"], r["reason"]) for r in feed.record_problems(found).collect()] == [
        (0, "bad_product"), (1, "not_object"), (2, "not_object"), (3, "bad_product"), (4, "no_date"), (5, "not_object")]
    assert {r["field"] for r in feed.record_fields(found).collect()} == {"product_id", "date", "store_id"}


@pytest.mark.parametrize("body", ["[01]", "[1 2]", "[{1:2}]", "['a']", "[NaN]", '["a]', "[1.]", "[+1]"])
def test_marks_mend_no_invalid_body(spark, body):
    assert feed.with_items(responses(spark, body)).first()["items"] is None


def test_archived_bodies_are_plain_documents(spark, tmp_path):
    bodies = ['[\n {"a": 1}\n]\n', "", '{"quoted": "\\"x\\""}', None]
    fetched = spark.createDataFrame([(i, f"wh-{i}", "2021-03-01", dt.datetime(2021, 3, 2), 200, b) for i, b in enumerate(bodies)],
                                    "fetch_id long, source string, ds string, fetched_at timestamp_ntz, status int, body string")
    jobs.archive_raw(spark, fetched, str(tmp_path))
    jobs.archive_raw(spark, fetched.where("fetch_id < 2"), str(tmp_path))
    assert {r["fetch_id"]: r["body"] for r in jobs.read_raw(spark, str(tmp_path)).collect()}.items() >= {0: bodies[0], 1: bodies[1]}.items()
    document = next(tmp_path.glob("raw/out_of_stock/source=wh-2/ds=2021-03-01/*.txt"))
    assert document.read_text() == bodies[2] + "\n"


def test_snapshots_keep_the_text_of_a_null_mark(spark, tmp_path):
    texts = ["\\N", None, "", "\\", "\\\\N", 'a,"b"\nc', " x "]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, `a.b` string")
    write_csv_snapshot(rows, f"{tmp_path}/day")
    assert [tuple(r) for r in read_csv(spark, f"{tmp_path}/day", rows.schema).orderBy("id").collect()] == list(enumerate(texts))


def test_many_small_responses_are_archived_by_several_tasks(spark, tmp_path):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(120)]
    fetched = spark.createDataFrame([(i, "w", day, dt.datetime(2021, 6, 1), 200, f"[{i}]") for i, day in enumerate(days)],
                                    "fetch_id long, source string, ds date, fetched_at timestamp, status int, body string")
    jobs.archive_raw(spark, fetched, str(tmp_path))
    for folder, ending in (("out_of_stock", "txt"), ("out_of_stock_fetches", "parquet")):
        files = [file.name for file in (tmp_path / "raw" / folder).glob(f"*/*/*.{ending}")]
        assert len(files) == 120
        assert len({name.split("-")[1] for name in files}) == 3
    assert {(r["ds"], r["fetch_id"], r["body"]) for r in jobs.read_raw(spark, str(tmp_path)).collect()} == {(day, i, f"[{i}]") for i, day in enumerate(days)}
