"""Reports on small invented tables, with written-out answers."""

import datetime as dt

import pytest

from lakeshelf.plans import engagement


def test_rental_gaps(spark):
    stamps = [(1, "2021-01-01 23:00:00"), (1, "2021-01-02 01:00:00"), (1, "2021-01-02 09:00:00"), (1, "2021-01-12 09:00:00"),
              (1, "2021-01-12 08:00:00"), (2, "2021-01-05 00:00:00")]
    rental = spark.createDataFrame(stamps, "customer_id long, at string").selectExpr("customer_id", "cast(at as timestamp_ntz) as rental_date")
    # Gaps of renter 1: 1, 0, 10, 0.
    assert [tuple(r) for r in engagement.rental_gaps(rental).collect()] == [(1, 4, 0, 0.5, 2.75, 10, 10)]


@pytest.fixture(scope="module")
def stock_feed(spark):
    at = dt.datetime
    rows = [(1, "a", "2021-01-01", at(2021, 1, 2, 3), 500, None), (2, "a", "2021-01-01", at(2021, 1, 2, 6), 200, '[{"product_id":5},{"product_id":"x"}]'),
            (3, "a", "2021-01-02", at(2021, 1, 3, 2), 200, "[]"), (4, "b", "2021-01-01", at(2021, 1, 2), 200, "[oops"),
            (5, "c", "2020-01-01", at(2021, 1, 2), 200, "[]")]
    return spark.createDataFrame(rows, "fetch_id long, source string, ds string, fetched_at timestamp_ntz, status int, body string")
