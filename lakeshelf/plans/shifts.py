"""Days on which a store's demand changed lastingly."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.sources.tables import Tables

FIRST_DAY, LAST_DAY = dt.date(2021, 1, 1), dt.date(2021, 12, 31)


def split_points(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where to begin stretches of at least ``shortest`` values, so that squared differences from
    each stretch's mean, plus ``penalty`` for each stretch after the first, are least in total.
    Equal totals go to the fewest stretches and then to the earliest beginnings."""
    n = len(values)
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values, values ** 2))
    slack = 1e-9 * (squares[-1] + penalty)
    best: list[tuple[float, list[int]] | None] = [None] * (n + 1)  # of the first i values
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        before = np.array([0.0 if i == 0 else best[i][0] + penalty if best[i] else np.inf for i in start])
        total = before + spread
        equal = np.flatnonzero(total <= total.min() + slack)
        best[end] = min(((float(total[i]), (best[i][1] if i else []) + [int(i)]) for i in equal), key=lambda x: (len(x[1]), x[1]))
    return best[n][1] if n >= shortest else [0]


def demand_shifts(rental: DataFrame, inventory: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY,
                  shortest: int = 14) -> DataFrame:
    """Stretches of days with steady demand per store, and its rentals per day in each.

    The usual differences between days of the week are taken out first. A new stretch must
    explain more than chance would: it has to lower the squared differences by twice the
    variance times the logarithm of the number of days. Rentals are counted by store and day in
    Spark; a task then holds one store's days."""
    day = F.to_date("rental_date")
    by_copy = rental.where(day.between(F.lit(first_day), F.lit(last_day))).groupBy("inventory_id", day.alias("day")).count()
    counts = by_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id").groupBy("store_id", "day").agg(F.sum("count").alias("n"))
    days = pd.date_range(first_day, last_day)

    def stretches(found: pd.DataFrame) -> pd.DataFrame:
        n = pd.Series(found["n"].to_numpy(), pd.to_datetime(found["day"])).reindex(days, fill_value=0)
        values = (n - n.groupby(days.dayofweek).transform("mean")).to_numpy()
        starts = split_points(values, shortest, 2 * values.var() * np.log(len(values)))
        ends = [*starts[1:], len(days)]
        return pd.DataFrame({"store_id": found["store_id"].iloc[0], "start_day": [days[i].date() for i in starts],
                             "end_day": [days[i - 1].date() for i in ends],
                             "daily_rentals": [float(n.iloc[a:b].mean()) for a, b in zip(starts, ends)]})

    return counts.groupBy("store_id").applyInPandas(stretches, "store_id long, start_day date, end_day date, daily_rentals double")


def store_demand_shifts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return demand_shifts(t.rental, t.inventory)
