"""Forecasts of late returns and shortages against plain baselines."""

import datetime as dt
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshelf.models import operations
from lakeshelf.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def test_late_return_chances_beat_the_average(tables):
    as_of = dt.datetime(2021, 9, 15)
    cases = operations.rental_cases(tables.rental, tables.inventory, tables.film, tables.renter).cache()
    scored = operations.late_return_scores(cases, as_of).join(cases.select("rental_id", "due", "late"), "rental_id").where("late is not null")
    rows = scored.select("p_late", "late", (F.col("due") < F.lit(as_of)).alias("past_due")).collect()
    assert {r["p_late"] for r in rows if r["past_due"]} == {1.0}
    chance, late = np.array([(r["p_late"], r["late"]) for r in rows if not r["past_due"]]).T
    usual = cases.where(F.col("return_date") <= F.lit(as_of)).agg(F.avg("late")).first()[0]
    assert len(late) > 50
    assert np.mean((chance - late) ** 2) < 0.9 * np.mean((usual - late) ** 2)


def test_out_of_stock_forecast_ranks_better_than_chance(tables):
    grid = operations.product_days(tables.stock_feed, tables.shop_orders, tables.products)
    forecast, quality = operations.out_of_stock_next_day(grid)
    assert quality > 0.6
    rows = forecast.collect()
    assert len(rows) == tables.products.count()
    predicted = [r["p_out"] for r in rows if r["predicted_out"]]
    assert 0 < len(predicted) < len(rows) / 5
    assert min(predicted) > max(r["p_out"] for r in rows if not r["predicted_out"])


def largest_part(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_late_returns_are_learned_in_small_parts(tables, monkeypatch):
    monkeypatch.setattr(operations, "TASK_ROWS", 1000)
    parts, stages = [], operations.stages_until_due
    monkeypatch.setattr(operations, "stages_until_due", lambda returned: parts.append(largest_part(returned)) or stages(returned))
    cases = operations.rental_cases(tables.rental, tables.inventory, tables.film, tables.renter)
    operations.late_return_scores(cases, dt.datetime(2021, 9, 15))
    assert parts[0] < 1200


def test_product_days_lie_in_small_parts_with_days_out_in_a_row(spark, monkeypatch):
    monkeypatch.setattr(operations, "TASK_ROWS", 50)
    out = {1: (1, 2, 4, 5), 2: (3,)}
    feed = [(d, "w", dt.date(2021, 1, d), dt.datetime(2021, 1, d, 9), 200, json.dumps([{"product_id": p} for p in out if d in out[p]])) for d in range(1, 6)]
    grid = operations.product_days(
        spark.createDataFrame(feed, "fetch_id long, source string, ds date, fetched_at timestamp, status int, body string"),
        spark.createDataFrame([], "product_id long, order_date date, quantity int"),
        spark.createDataFrame([(p, 1.0) for p in range(1, 201)], "product_id long, price double")).cache()
    streaks = {p: [r["streak"] for r in grid.where(F.col("product_id") == p).orderBy("ds").collect()] for p in out}
    assert streaks == {1: [0, 1, 0, 1, 2], 2: [0, 0, 1, 0, 0]}
    assert grid.count() == 1000 and largest_part(grid) < 150
