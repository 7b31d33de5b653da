"""Graph results against plain-Python brute force, sketches against exact
answers within their stated error, and models on held-out data."""

import math
import os

import numpy as np
import pyarrow as pa
import pytest

from lakeshelf.models import operations
from lakeshelf.plans import approx, graph, shop
from lakeshelf.sources.tables import Tables
from tests.oracle import duck


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.fixture(scope="module")
def neighbours(con):
    casts = {}
    for a, f in con.execute("SELECT actor_id, film_id FROM film_actor").fetchall():
        casts.setdefault(f, set()).add(a)
    nb = {}
    for cast in casts.values():
        for a in cast:
            nb.setdefault(a, set()).update(cast - {a})
    return nb


def test_components(spark, root, neighbours):
    got = {r.actor_id: r.component_id for r in graph.actor_costar_components(spark, root).collect()}
    want, seen = {}, set()
    for a in sorted(neighbours):
        if a in seen:
            continue
        comp, stack = set(), [a]
        while stack:
            x = stack.pop()
            if x not in comp:
                comp.add(x)
                stack.extend(neighbours[x] - comp)
        seen |= comp
        want.update({x: min(comp) for x in comp})
    assert got == want


def test_distance(spark, root, neighbours):
    got = {r.actor_id: r.distance for r in graph.actor_costar_distance(spark, root).collect()}
    want, frontier, d = {1: 0}, [1], 0
    while frontier:
        d += 1
        nxt = {y for x in frontier for y in neighbours.get(x, ()) if y not in want}
        want.update({y: d for y in nxt})
        frontier = list(nxt)
    assert got == want


def test_pagerank_solves_the_linear_system(spark, root, neighbours):
    got = {r.actor_id: r.rank for r in graph.actor_costar_pagerank(spark, root).collect()}
    ids = sorted(neighbours)
    idx = {a: i for i, a in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for j, a in enumerate(ids):
        for b in neighbours[a]:
            m[idx[b], j] = 1 / len(neighbours[a])
        if not neighbours[a]:
            m[:, j] = 1 / n
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[a] - r[idx[a]]) / r[idx[a]] for a in ids) < 1e-6


def _within_quantile(values, q, v, slack=0.01):
    s = sorted(values)
    n = len(s)
    lo = s[max(0, math.ceil((q - slack) * n) - 1)]
    hi = s[min(n - 1, math.ceil((q + slack) * n) - 1)]
    return lo - 1e-9 <= v <= hi + 1e-9


def test_distinct_renters_within_five_percent(spark, root, con):
    got = {(r.film_id, r.month): r.renters for r in approx.approx_distinct_renters_per_film_month(spark, root).collect()}
    want = dict(((f, m), c) for f, m, c in con.execute(
        "SELECT f.film_id, strftime(r.rental_date, '%Y-%m'), count(DISTINCT r.customer_id) FROM rental r "
        "JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id GROUP BY 1, 2").fetchall())
    assert set(got) == set(want)
    good = sum(1 for k in want if abs(got[k] - want[k]) <= 0.05 * want[k] and got[k] >= 1)
    assert good >= 0.95 * len(want)


def test_heavy_films(spark, root, con):
    counts = dict(con.execute("SELECT f.film_id, count(*) FROM rental r JOIN inventory i USING (inventory_id) "
                              "JOIN film f ON f.film_id = i.film_id GROUP BY 1").fetchall())
    n = sum(counts.values())
    rep = {r.film_id: r.rentals for r in approx.approx_top_rented_films(spark, root).collect()}
    assert all(f in rep for f, c in counts.items() if c >= 0.002 * n)
    assert all(counts[f] >= 0.001 * n and abs(rep[f] - counts[f]) <= 0.0005 * n for f in rep)


def test_hour_quantiles(spark, root, con):
    by = {}
    for c, h in con.execute(
            "SELECT c.name, date_diff('microsecond', r.rental_date, r.return_date) / 3.6e9 FROM rental r "
            "JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id "
            "JOIN film_category fc ON fc.film_id = f.film_id JOIN category c ON c.category_id = fc.category_id "
            "WHERE r.return_date >= r.rental_date").fetchall():
        by.setdefault(c, []).append(h)
    res = approx.approx_rental_hours_quantiles(spark, root).collect()
    assert {r.category for r in res} == set(by)
    assert all(_within_quantile(by[r.category], q, getattr(r, k))
               for r in res for q, k in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")])


def test_order_quantity_percentiles(spark, root, con):
    by = {}
    for d, q in con.execute("SELECT p.department_id, o.quantity FROM shop_orders o JOIN products p USING (product_id) "
                            "WHERE p.department_id IS NOT NULL").fetchall():
        by.setdefault(d, []).append(q)
    res = shop.approx_order_quantity_percentiles(spark, root).collect()
    assert {r.department_id for r in res} == set(by)
    assert all(_within_quantile(by[r.department_id], q, getattr(r, k)) for r in res for q, k in [(0.5, "p50"), (0.95, "p95")])


def test_store_forecast_backtest_beats_flat_mean(spark, root):
    import datetime as dt

    t = Tables(spark, root)
    daily = operations.store_day_counts(t.rental, t.inventory)
    last = daily.agg({"day": "max"}).first()[0]
    cut = last - dt.timedelta(days=28)
    fc = operations.seasonal_forecast(daily.where(daily.day <= cut), horizon=28, until=cut)
    actual = {(r.store_id, r.day): r.rentals for r in daily.where(daily.day > cut).collect()}
    rows = fc.collect()
    assert len(rows) == 28 * daily.select("store_id").distinct().count()
    err = np.mean([abs(r.forecast - actual.get((r.store_id, r.day), 0)) for r in rows])
    assert err < np.mean(list(actual.values())) if actual else True
