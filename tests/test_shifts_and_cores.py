"""Change points and core numbers against a search through all answers."""

import datetime as dt
import random
from itertools import combinations

import numpy as np

from lakeshelf.operators.graph import edges_to_recount
from lakeshelf.plans import graph, shifts


def cheapest_split(values, shortest, penalty):
    """The best of all ways to split the values."""
    best = None
    for parts in range(len(values) // shortest):
        for cuts in combinations(range(1, len(values)), parts):
            edges = [0, *cuts, len(values)]
            if min(np.diff(edges)) >= shortest:
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * parts
                key = round(cost, 6), parts, edges[:-1]
                best = min(best or key, key)
    return best[2]


def test_splits_are_the_cheapest_of_all():
    draw = np.random.default_rng(4)
    for _ in range(60):
        values = draw.integers(0, 3, 12) + np.repeat(draw.integers(0, 6, 3), 4).astype(float)
        penalty = float(draw.choice([0.0, 1.5, 8.0]))
        assert shifts.split_points(values, 3, penalty) == cheapest_split(values, 3, penalty)
    assert shifts.split_points(np.zeros(9), 3, 0.0) == [0]


def test_a_store_whose_demand_doubles(spark):
    first = dt.date(2021, 1, 1)
    rows = [(store, str(first + dt.timedelta(day))) for store in (1, 2) for day in range(84) for _ in range(2 if store == 1 and day >= 42 else 1)]
    rental = spark.createDataFrame(rows, "inventory_id long, day string").selectExpr("inventory_id", "cast(day as timestamp_ntz) as rental_date")
    inventory = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "inventory_id long, store_id long")
    found = shifts.demand_shifts(rental, inventory, first, first + dt.timedelta(83)).collect()
    assert sorted((r["store_id"], (r["start_day"] - first).days, (r["end_day"] - first).days, r["daily_rentals"]) for r in found) == [
        (10, 0, 41, 1.0), (10, 42, 83, 2.0), (20, 0, 83, 1.0)]


def test_core_numbers_match_peeling(spark):
    draw = random.Random(6)
    links = {(draw.randrange(25), draw.randrange(14)) for _ in range(60)} | {(99, 99)}
    near = {a: {b for b, g in links for c, f in links if c == a and f == g and b != a} for a, _ in links}
    expected, core, left = {}, 0, {a: set(b) for a, b in near.items()}
    while left:
        actor = min(left, key=lambda a: len(left[a]))
        core = max(core, len(left[actor]))
        expected[actor] = core
        for other in left.pop(actor):
            left[other].discard(actor)
    found = graph.costar_core_numbers(spark.createDataFrame(sorted(links) * 2, "actor_id long, film_id long"))
    assert {r["actor_id"]: r["core"] for r in found.collect()} == expected


def test_only_nodes_that_lost_support_count_their_neighbours_again(spark):
    edges = spark.createDataFrame([(a, b) for x, y in ((1, 2), (2, 3), (3, 4), (2, 5)) for a, b in ((x, y), (y, x))], "src long, dst long")
    claims = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 1), (5, 3)], "id long, core long")
    fallen = spark.createDataFrame([(2, 1, 2)], "dst long, now long, before long")
    for broadcast in (True, False):
        # 1 still has the support of 2, and 5 never had it.
        assert [(r["src"], r["dst"]) for r in edges_to_recount(edges, claims, fallen, broadcast).orderBy("dst").collect()] == [(3, 2), (3, 4)]


def test_core_numbers_of_a_long_chain_behind_a_circle(spark):
    films = [(a, 0) for a in range(5)] + [(a, f) for f in range(4, 30) for a in (f, f + 1)]
    found = graph.costar_core_numbers(spark.createDataFrame(films, "actor_id long, film_id long"))
    assert {r["actor_id"]: r["core"] for r in found.collect()} == {a: 4 if a < 5 else 1 for a in range(31)}
