"""Result order, preview properties and the physical plans of key reports."""

import os

import pytest
from pyspark.sql import functions as F

from lakeshelf.plans import catalogue, shop


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_films_per_category_largest_first(spark, root):
    counts = [r.film_cnt for r in catalogue.films_per_category(spark, root).collect()]
    assert counts == sorted(counts, reverse=True)


def test_actor_names_sorted_descending(spark, root):
    names = [r.actor_name for r in catalogue.actor_rental_duration(spark, root).collect()]
    assert names == sorted(names, reverse=True) and len(names) <= 10


def test_anti_join_planned_for_missing_copies(spark, root):
    assert "LeftAnti" in _plan(catalogue.films_not_in_inventory(spark, root))


def test_group_top_ranks_use_window_group_limit(spark, root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "WindowGroupLimit" in _plan(shop.product_demand_top_k(spark, root))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_category_filter_pushed_to_scan(spark, root):
    df = catalogue.top_actors_in_category(spark, root)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,Children)" in plan
