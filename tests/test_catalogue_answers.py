"""The catalogue and segment reports on small invented tables, with written-out answers."""

import pytest

from lakeshelf.plans import catalogue


@pytest.fixture(scope="module")
def store(spark):
    """Two categories share the name Drama, two actors the name ANN LEE; film 9 and category 8 don't exist."""
    make = spark.createDataFrame
    return {
        "category": make([(1, "Drama"), (2, "Drama"), (3, "Children"), (4, "Archive")], "category_id long, name string"),
        "film": make([(1, "Alpha", 3, "1.00"), (2, "beta", 5, "2.00"), (3, "apple", None, "4.00"), (4, "Gamma", 7, None)],
                     "film_id long, title string, rental_duration int, rental_rate string")
        .selectExpr("film_id", "title", "rental_duration", "cast(rental_rate as decimal(4,2)) as rental_rate"),
        "film_category": make([(1, 1), (2, 2), (3, 3), (1, 3), (4, 3), (9, 3), (2, 8)], "film_id long, category_id long"),
        "actor": make([(1, "ANN", "LEE"), (2, "ANN", "LEE"), (3, "BO", None), (4, "CY", "ROE")],
                      "actor_id long, first_name string, last_name string"),
        "film_actor": make([(1, 1), (2, 1), (2, 3), (3, 3), (4, 4), (4, 9), (7, 1)], "actor_id long, film_id long"),
        "inventory": make([(10, 1, 1), (11, 2, 1), (12, 3, 2)], "inventory_id long, film_id long, store_id long"),
        "city": make([(1, "Aix-Sud"), (2, "Bonn"), (3, "Bonn")], "city_id long, city string"),
        "renter": make([(1, 1, 1), (2, 2, 0), (3, 3, 1), (4, None, 0), (5, 2, None)], "customer_id long, city_id long, active int")
        .selectExpr("customer_id", "active", "named_struct('city_id', city_id) as address"),
        "rental": make([(1, 11, 1), (2, 10, 2), (3, 10, 3), (4, 11, 4)], "rental_id long, inventory_id long, customer_id long"),
    }


def rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_films_per_category_merges_namesakes(store):
    counted = catalogue.count_films_per_category(store["category"], store["film_category"], store["film"])
    assert rows(counted) == [(3, "Children"), (2, "Drama")]
    links = catalogue.count_films_per_category(store["category"], store["film_category"])
    assert rows(links) == [(4, "Children"), (2, "Drama")]


def test_costs_leave_out_unknown_factors(store):
    costs = catalogue.category_costs(store["category"], store["film_category"], store["film"]).toPandas()
    named = {row[0]: float(row[1]) for row in costs.itertuples(index=False)} if isinstance(costs.iloc[0, 0], str) \
        else {row[1]: float(row[0]) for row in costs.itertuples(index=False)}
    assert named == {"Drama": 13.0, "Children": 3.0}


def test_titles_without_copies(store):
    assert rows(catalogue.titles_without_copies(store["film"], store["inventory"])) == [("Gamma",)]


def test_top_actors_count_distinct_films_of_a_name(store):
    arguments = [store[t] for t in ("category", "film_category", "film", "film_actor", "actor")]
    # ANN LEE: films 1 and 3 in Children; BO: film 3; CY ROE: film 4.
    assert sorted(rows(catalogue.actors_in_category(*arguments, n=1))) == [("ANN LEE",)]
    assert len(rows(catalogue.actors_in_category(*arguments, n=2))) == 3
    assert (None,) in rows(catalogue.actors_in_category(*arguments, n=2, strict_names=True))
