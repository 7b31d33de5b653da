"""The film search index, snapshot histories, late orders and next products, on small invented tables."""

import datetime as dt
import os

import pytest

from lakeshelf.models.next_products import CUTOFF, next_products
from lakeshelf.pipelines.film_search import search, word_weights, write_index
from lakeshelf.pipelines.history import load_snapshot, read_history
from lakeshelf.pipelines.order_increments import export_entered, read_log
from lakeshelf.pipelines.orders import read_json_export
from lakeshelf.sources.tables import read_table


def test_film_search(spark, tmp_path):
    path = str(tmp_path / "words")
    films = spark.createDataFrame([(1, "The SHIP", "a ship, the Été"), (2, "Ships", None), (3, "ship", "x " * 5000), (4, "!", "")],
                                  "film_id long, title string, description string")
    write_index(films, path)
    found = {(r["word"], r["film_id"]): r["occurrences"] for r in spark.read.parquet(path).collect()}
    assert found == {("the", 1): 2, ("ship", 1): 2, ("a", 1): 1, ("été", 1): 1, ("ships", 2): 1, ("ship", 3): 1, ("x", 3): 5000}
    assert [r["film_id"] for r in search(spark, path, "Ship?").collect()] == [1, 3]
    assert [r["film_id"] for r in search(spark, path, "ship ÉTÉ ships", 2).collect()] == [1, 2]
    assert search(spark, path, "...").count() == search(spark, path, "ete").count() == 0
    assert word_weights(films.limit(0)).count() == 0


def day(n):
    return dt.date(2021, 5, n)


def test_snapshot_history(spark, tmp_path):
    folder = str(tmp_path)
    snapshot = lambda *rows: spark.createDataFrame(rows, "id long, value string")
    schema = snapshot((1, "")).schema
    history = lambda: sorted((tuple(r) for r in read_history(spark, folder, schema).collect()), key=str)
    assert history() == []
    load_snapshot(spark, snapshot((1, "a"), (2, None), (3, "c"), (3, "c")), folder, day(1))
    load_snapshot(spark, snapshot((1, "b"), (2, None)), folder, day(2))
    after_two = [(1, "a", day(1), day(1)), (1, "b", day(2), None), (2, None, day(1), None), (3, "c", day(1), day(1))]
    assert history() == after_two
    load_snapshot(spark, snapshot((9, "again")), folder, day(2))
    assert history() == after_two
    with pytest.raises(ValueError):
        load_snapshot(spark, snapshot((1, "a")), folder, dt.date(2021, 4, 30))
    # A load that breaks off leaves no success marker.
    load_snapshot(spark, snapshot((7, "half")), folder, day(3))
    (tmp_path / "history" / f"ds={day(3)}" / "_SUCCESS").unlink()
    assert history() == after_two
    load_snapshot(spark, snapshot((1, "a"), (3, "c")), folder, day(3))
    assert history() == [(1, "a", day(1), day(1)), (1, "a", day(3), None), (1, "b", day(2), day(2)), (2, None, day(1), day(2)),
                         (3, "c", day(1), day(1)), (3, "c", day(3), None)]


def test_late_lines_replace_only_their_days(spark, tmp_path):
    lake = str(tmp_path)
    entered = lambda product, ordered, created: (product, ordered and day(ordered), dt.datetime(2021, 5, created, 23, 59))
    orders = spark.createDataFrame([entered(1, 1, 1), entered(1, 1, 1), entered(2, 2, 2), entered(3, None, 2), entered(None, 1, 3), entered(4, 9, 3)],
                                   "product_id long, order_date date, created_at timestamp_ntz")
    exported = lambda: sorted(((r["ds"].day, r["product_id"]) for r in read_json_export(spark, lake).collect()), key=str)
    export_entered(spark, orders, lake, day(1), day(2))
    assert exported() == [(1, 1), (1, 1), (2, 2)]
    untouched = sorted(os.listdir(tmp_path / "export" / "orders" / f"ds={day(2)}"))
    for _ in range(2):  # a repeated run changes nothing
        export_entered(spark, orders, lake, day(3), day(3))
        assert exported() == [(1, 1), (1, 1), (1, None), (2, 2), (9, 4)]
        assert sorted(tuple(r) for r in read_log(spark, lake).collect()) == [
            (day(1), day(1), 2, 2), (day(2), day(2), 1, 1), (day(3), day(1), 1, 3), (day(3), day(9), 1, 1)]
    assert sorted(os.listdir(tmp_path / "export" / "orders" / f"ds={day(2)}")) == untouched


def test_next_products_follow_habits(spark):
    # Clients 0 to 9 buy their own product over and over, and all buy product 100 once.
    lines = [(c, p, dt.datetime(2021, m, 3)) for c in range(10) for m in range(6, 12) for p in [c] * 3 + [100] * (m == 7)]
    late, nothing = [(77, 5, dt.datetime(2021, 12, 2))], [(50, None, dt.datetime(2021, 11, 2)), (None, 3, dt.datetime(2021, 11, 2))]
    orders = spark.createDataFrame(lines + late + nothing, "client_id long, product_id long, created_at timestamp_ntz")
    rows = next_products(orders).toPandas()
    assert set(rows.client_id) == {*range(10), 50}
    assert all(rows[(rows.client_id == c) & (rows["rank"] == 1)].product_id.item() == c for c in range(10))
    assert (rows.groupby("client_id").product_id.nunique() == 10).all() and (rows.groupby("client_id")["rank"].max() == 10).all()
    assert next_products(orders.limit(0)).count() == 0


def test_next_products_hit_as_often_as_plain_lists(spark, data_root):
    orders = read_table(spark, f"{data_root}/sf0.01", "shop_orders").toPandas()
    before, after = orders[orders.created_at < CUTOFF], orders[orders.created_at >= CUTOFF]
    bought = set(zip(after.client_id, after.product_id))
    common = before.product_id.value_counts().index[:10]
    own = before.groupby("client_id").product_id.apply(lambda p: list(p.value_counts().index[:10]))
    plain = [sum((c, p) in bought for c in own.index for p in common), sum((c, p) in bought for c, ps in own.items() for p in ps)]
    found = next_products(read_table(spark, f"{data_root}/sf0.01", "shop_orders")).collect()
    assert sum((r["client_id"], r["product_id"]) in bought for r in found) >= 0.95 * max(plain)
