"""Reports on copies and baskets, on small invented tables with written-out answers."""

from lakeshelf.plans import baskets, copies

INVENTORY = "inventory_id long, film_id long, store_id long"


def rentals(spark, rows):
    return spark.createDataFrame(rows, "inventory_id long, a string, b string").selectExpr(
        "inventory_id", "cast(a as timestamp_ntz) as rental_date", "cast(b as timestamp_ntz) as return_date")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_times_exhausted(spark):
    inventory = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (3, 2, 1), (4, 3, 1)], INVENTORY)
    rental = rentals(spark, [
        (1, "2021-01-01 00:00:00", "2021-01-01 10:00:00"), (1, "2021-01-01 02:00:00", "2021-01-01 04:00:00"),
        (1, "2021-01-01 10:00:00", "2021-01-01 12:00:00"),
        (2, "2021-01-01 08:00:00", "2021-01-01 11:00:00"), (2, "2021-01-01 11:30:00", "2021-01-01 09:00:00"),
        (3, "2020-12-31 00:00:00", "2021-01-01 01:00:00"), (3, "2021-02-01 00:00:00", None),
        (3, "2021-02-01 06:00:00", "2021-02-01 07:00:00"), (3, "2021-12-31 22:00:00", None),
        (9, "2021-01-01 00:00:00", None)])
    # Film 1: both copies out from 8 to 11. Film 2: 1 hour, 7 hours in one stretch, 2 hours up to the end.
    assert rows(copies.times_exhausted(inventory, rental)) == [(1, 1, 2, 1, 3.0), (2, 1, 1, 3, 10.0), (3, 1, 1, 0, 0.0)]


def test_copy_moves(spark):
    # Film 1: stores 1, 2, 3 hold 4, 1, 0 copies more than they need or lack; film 2 has no rentals.
    inventory = spark.createDataFrame([(i, 1, 1) for i in range(4)] + [(4, 1, 2), (5, 1, 3), (6, 2, 1), (7, 2, 2)], INVENTORY)
    day = ("2021-01-01 00:00:00", None)
    rental = rentals(spark, [(0, *day)] + [(4, *day)] * 3 + [(5, *day)] * 2 + [(99, *day)])
    # Six copies, six rentals: the stores should hold 1, 3 and 2.
    assert rows(copies.copy_moves(inventory, rental)) == [(1, 1, 2, 2), (1, 1, 3, 1)]


def test_left_over_copies_go_to_the_store_that_has_them(spark):
    inventory = spark.createDataFrame([(1, 1, 1), (2, 1, 2), (3, 1, 2)], INVENTORY)
    rental = rentals(spark, [(1, "2021-01-01 00:00:00", None), (2, "2021-01-01 00:00:00", None)])
    # Both fair shares are 1.5 copies.
    assert rows(copies.copy_moves(inventory, rental)) == []


def test_bought_together(spark):
    lines = spark.createDataFrame([(1, 5), (1, 5), (1, 7), (1, None), (2, 5), (2, 7), (3, 5), (4, 8), (5, None)],
                                  "order_id long, product_id long")
    # Four orders hold a product; 5 is in three of them, 7 in two.
    assert rows(baskets.bought_together(lines)) == [(5, 7, 2, 2 * 4 / 6)]


def test_substitutes(spark):
    feed = spark.createDataFrame([(1, "a", "2021-01-02", "2021-01-03 00:00:00", 200, '[{"product_id":1}]')],
                                 "fetch_id long, source string, ds string, fetched_at string, status int, body string")
    products = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 2)], "product_id long, aisle_id long")
    orders = spark.createDataFrame(
        [(1, "2021-01-01", 1), (1, "2021-01-02", 2), (1, "2021-01-02", 4), (2, "2021-01-02", 3), (3, "2021-01-01", 3)],
        "client_id long, day string, product_id long").selectExpr("client_id", "cast(day as date) as order_date", "product_id")
    # Only client 1 buys product 1. Product 2 has one of the three other lines of the aisle.
    assert rows(baskets.substitutes(feed, orders, products)) == [(1, 2, 1, 1 / 3, 3.0)]
