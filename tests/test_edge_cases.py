"""Small invented inputs for the corner cases of shared building blocks,
checked against brute force written in plain Python."""

import datetime as dt
import random

import pandas as pd
import pytest

from lakeshelf.functions.names import display_name, normalised_email
from lakeshelf.operators.scan import running_max_before
from lakeshelf.sources.feed import bronze_records, effective_responses, record_problems, typed_records

T0 = dt.datetime(2021, 3, 1)


def test_display_names(spark):
    df = spark.createDataFrame([("A", "B"), (None, "B"), ("A", None), (None, None), (" a ", "b ")],
                               "first_name string, last_name string")
    loose = [r[0] for r in df.select(display_name("first_name", "last_name")).collect()]
    strict = [r[0] for r in df.select(display_name("first_name", "last_name", strict=True)).collect()]
    assert loose == ["A B", " B", "A ", " ", " a  b "]
    assert strict == ["A B", None, None, None, " a  b "]


def test_email_normal_form(spark):
    df = spark.createDataFrame([("  Ann@X.org\t",), ("ann@x.org",), ("ÅSA@x.org ",), (None,)], "email string")
    assert [r[0] for r in df.select(normalised_email("email")).collect()] == \
        ["ann@x.org", "ann@x.org", "åsa@x.org", None]


def _brute_overlaps(rows, as_of):
    periods = {}
    for rid, inv, s, r in rows:
        if r is not None and r < s:
            continue
        periods.setdefault(inv, []).append((rid, s, r if r is not None else as_of))
    out = {}
    for inv, ps in periods.items():
        pairs = sum(1 for i in range(len(ps)) for j in range(i + 1, len(ps))
                    if ps[i][1] < ps[j][2] and ps[j][1] < ps[i][2])
        if pairs:
            out[inv] = (len(ps), pairs)
    return out


def test_running_max_before(spark):
    rng = random.Random(5)
    vals = [(i, T0 + dt.timedelta(minutes=rng.randint(0, 10_000))) for i in range(1, 3001)]
    rng.shuffle(vals)
    df = spark.createDataFrame(vals, "rental_id bigint, rental_date timestamp_ntz")
    carry = T0 + dt.timedelta(minutes=500)
    got = {r.rental_id: r.max_before for r in
           running_max_before(df, "rental_id", "rental_date", initial=carry, num_partitions=7).collect()}
    best, want = carry, {}
    for i, v in sorted(vals):
        want[i] = best
        best = max(best, v)
    assert got == want


# Made-up API responses: a valid body, a refetch, a cut-off body, an object
# body, odd elements and values.
FEED_ROWS = [
    (1, "wh-1", "2021-05-01", T0, 200, '[{"date":"2021-05-01","product_id":7},{"date":"2021-05-01","product_id":7}]'),
    (2, "wh-1", "2021-05-01", T0 + dt.timedelta(hours=1), 200,
     '[{"date":"2021-05-01","product_id":"8"},{"product_id":null},3,{"date":"2021-04-30","product_id":9,"store_id":4}]'),
    (3, "wh-1", "2021-05-02", T0, 200, '[{"date":"2021-05-02","product_id":1'),
    (4, "wh-2", "2021-05-01", T0, 200, '{"message":"oops"}'),
    (5, "wh-2", "2021-05-02", T0, 404, '{"message":"none"}'),
    (6, "wh-2", "2021-05-03", T0, 200, '[]'),
    (7, "wh-2", "2021-05-04", T0, 200, '[{"date":"2021-13-40","product_id":1.5},{"date":5,"product_id":2}]'),
]
FEED_SCHEMA = "fetch_id bigint, source string, ds string, fetched_at timestamp_ntz, status int, body string"


def test_feed_records_and_problems(spark):
    feed = spark.createDataFrame(FEED_ROWS, FEED_SCHEMA)
    eff = effective_responses(feed)
    assert sorted(r.fetch_id for r in eff.collect()) == [2, 3, 4, 6, 7]
    def key(row):
        return tuple("" if v is None else str(v) for v in row)

    bronze = sorted((tuple(r) for r in bronze_records(eff).drop("ds").collect()), key=key)
    assert bronze == sorted([
        (2, "wh-1", "2021-05-01", "8", None), (2, "wh-1", None, None, None), (2, "wh-1", None, None, None),
        (2, "wh-1", "2021-04-30", "9", "4"), (7, "wh-2", "2021-13-40", "1.5", None), (7, "wh-2", "5", "2", None)], key=key)
    silver = {(r.fetch_id, r.product_id, r.date) for r in typed_records(bronze_records(eff)).collect()}
    assert (2, 8, dt.date(2021, 5, 1)) in silver and (7, None, None) in silver
    problems = sorted((r.fetch_id, r.position if r.position is not None else -1, r.reason)
                      for r in record_problems(eff).collect())
    assert problems == [(2, 0, "bad_product"), (2, 1, "no_product"), (2, 2, "not_object"),
                        (2, 3, "date_mismatch"), (3, -1, "bad_body"), (4, -1, "bad_body"),
                        (7, 0, "bad_product"), (7, 1, "bad_date")]


def test_effective_response_tie_goes_to_greater_fetch_id(spark):
    rows = [(1, "wh", "2021-01-01", T0, 200, "[]"), (2, "wh", "2021-01-01", T0, 200, '[{"product_id":1}]')]
    eff = effective_responses(spark.createDataFrame(rows, FEED_SCHEMA))
    assert [r.fetch_id for r in eff.collect()] == [2]


def test_pandas_available():
    assert pd.Timestamp(T0) == T0


def test_cast_similarity_matches_a_comparison_of_all_films(spark):
    from lakeshelf.plans.graph import cast_similarity

    rng = random.Random(9)
    # Made-up casts: actor 1 and 2 appear in most films, the rest rarely.
    links = {(f, a) for f in range(1, 60) for a in ([1] if rng.random() < 0.7 else []) +
             ([2] if rng.random() < 0.5 else []) + [rng.randint(3, 40) for _ in range(rng.randint(0, 4))]}
    df = spark.createDataFrame(sorted(links), "film_id bigint, actor_id bigint")
    casts = {}
    for f, a in links:
        casts.setdefault(f, set()).add(a)
    want = []
    for f, ca in casts.items():
        scored = sorted(((-len(ca & cb) / len(ca | cb), g) for g, cb in casts.items() if g != f and ca & cb))
        want += [(f, g, -j, r + 1) for r, (j, g) in enumerate(scored[:5])]
    want = sorted((f, g, round(j, 9), r) for f, g, j, r in want)
    for k in (1, 3, 5):
        got = sorted((r.film_id, r.similar_film_id, round(r.jaccard, 9), r.rank)
                     for r in cast_similarity(df, k).collect())
        assert got == [row for row in want if row[3] <= k], k


@pytest.mark.parametrize("stars", [31, 32])
def test_casts_of_many_popular_actors(spark, stars):
    from lakeshelf.plans.graph import cast_similarity

    # Made-up casts: 70 films with the same stars, five of them with one more actor each.
    links = [(f, a) for f in range(1, 71) for a in range(stars)] + [(f, 100 + f) for f in range(1, 6)]
    got = {(r.film_id, r["rank"]): (r.similar_film_id, r.jaccard)
           for r in cast_similarity(spark.createDataFrame(links, "film_id bigint, actor_id bigint")).collect()}
    assert len(got) == 350
    assert [got[70, r] for r in range(1, 6)] == [(f, 1.0) for f in range(6, 11)]
    assert [got[7, r] for r in range(1, 6)] == [(f, 1.0) for f in (6, 8, 9, 10, 11)]
    assert [got[1, r] for r in range(1, 6)] == [(f, stars / (stars + 1)) for f in range(6, 11)]


def test_components_on_a_long_chain(spark):
    from lakeshelf.operators.graph import bipartite_components

    # Made-up chain: node i and i+1 share hub i, numbered so labels travel far.
    order = list(range(200, 0, -1))
    links = [(order[i], i) for i in range(len(order))] + [(order[i + 1], i) for i in range(len(order) - 1)]
    links += [(1000, 5000), (1001, 5000), (1002, 5001)]
    df = spark.createDataFrame(links, "n bigint, h bigint")
    got = {r.n: r.component for r in bipartite_components(df, "n", "h").collect()}
    want = {i: 1 for i in range(1, 201)}
    want.update({1000: 1000, 1001: 1000, 1002: 1002})
    assert got == want


def test_hub_pagerank_solves_the_linear_system(spark):
    import numpy as np

    from lakeshelf.operators.graph import hub_pagerank

    rng = random.Random(2)
    # Made-up hubs: mostly small, a few with 25 members, one lone node.
    links = {(rng.randint(1, 60), h) for h in range(40) for _ in range(rng.choice([1, 2, 3, 4, 25]))}
    links.add((99, 1000))
    df = spark.createDataFrame(sorted(links), "n bigint, h bigint")
    hubs = {}
    for n, h in links:
        hubs.setdefault(h, set()).add(n)
    ids = sorted({n for n, _ in links})
    idx = {a: i for i, a in enumerate(ids)}
    nb = {a: set() for a in ids}
    for members in hubs.values():
        for a in members:
            nb[a] |= members - {a}
    m = np.zeros((len(ids), len(ids)))
    for a in ids:
        for b in nb[a]:
            m[idx[b], idx[a]] = 1 / len(nb[a])
        if not nb[a]:
            m[:, idx[a]] = 1 / len(ids)
    want = np.linalg.solve(np.eye(len(ids)) - 0.85 * m, np.full(len(ids), 0.15 / len(ids)))
    got = {r.n: r.rank for r in hub_pagerank(df, "n", "h").collect()}
    assert max(abs(got[a] - want[idx[a]]) / want[idx[a]] for a in ids) < 1e-6
