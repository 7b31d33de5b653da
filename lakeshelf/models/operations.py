"""Operational models: late-return risk, out-of-stock forecast, store demand.

Each model learns from history already in the tables and scores the cases
still open: rentals not yet returned, tomorrow's out-of-stock reports, and
the next four weeks of store rentals.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.calendar import iso_weekday
from lakeshelf.operators.joins import copies_with_film
from lakeshelf.plans.feed import reported_products
from lakeshelf.session import checkpoint_root
from lakeshelf.sources.tables import Tables

# Rentals, or days of products, that one task learns from.
TASK_ROWS = 500_000


def dealt_out(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, in as many parts as keep each one small. Spark judges
    parts by their compressed size, which says little about the room that features take."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))
    return df.repartition(tasks, *columns)


# ---------------------------------------------------------------- late returns

LATE_NUMERIC = ("rental_rate", "length", "renter_rentals", "renter_days", "renter_active")
LATE_GROUPS = ("stage", "rating", "store")


def rental_cases(rental: DataFrame, inventory: DataFrame, film: DataFrame, renter: DataFrame) -> DataFrame:
    """Rentals of existing films with a nominal duration, with what was known when the copy went
    out, the due date and, for returned rentals, ``late`` (returned after the due date).
    Returns before the rental are left out."""
    films = film.where(F.col("rental_duration").isNotNull()).select(
        "film_id", "rental_duration", F.col("rental_rate").cast("double").alias("rental_rate"), "length", "rating")
    copies = copies_with_film(inventory, films, ["rental_duration", "rental_rate", "length", "rating"])
    renter_rentals = rental.groupBy("customer_id").agg(F.count(F.lit(1)).alias("renter_rentals"))
    people = renter.select("customer_id", "create_date", (F.col("active") == 1).cast("double").alias("renter_active"))
    r = (rental.where("return_date is null or return_date >= rental_date")
         .select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date")
         .join(renter_rentals, "customer_id").join(people, "customer_id", "left").join(copies, "inventory_id"))
    due = F.timestamp_add("DAY", F.col("rental_duration"), F.col("rental_date"))
    return r.withColumns({
        "rental_rate": F.coalesce("rental_rate", F.lit(0.0)),
        "length": F.coalesce("length", F.lit(0)),
        "rating": F.coalesce("rating", F.lit("unknown")),
        "renter_days": F.coalesce(F.datediff("rental_date", "create_date"), F.lit(0)),
        "renter_active": F.coalesce("renter_active", F.lit(0.0)),
        "store": F.col("store_id").cast("string"), "due": due,
        "late": F.when(F.col("return_date").isNotNull(), (F.col("return_date") > due).cast("double"))})


def _stage(days_out: Column | str) -> Column:
    """The rental's duration and the whole days that it has lasted: one group for each pair."""
    return F.concat_ws("/", "rental_duration", days_out).alias("stage")


def stages_until_due(returned: DataFrame) -> DataFrame:
    """One row per returned rental and day before it was due on which the copy was still out."""
    days = F.timestamp_diff("DAY", "rental_date", "return_date").cast("int")
    return returned.withColumn("days_out", F.explode(F.sequence(F.lit(0), F.least(days, F.col("rental_duration") - 1)))) \
        .select("*", _stage("days_out"))


def late_pipeline() -> Pipeline:
    indexed, coded = ([f"{g}_{kind}" for g in LATE_GROUPS] for kind in ("i", "v"))
    return Pipeline(stages=[
        StringIndexer(inputCols=list(LATE_GROUPS), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=coded, handleInvalid="keep"),
        VectorAssembler(inputCols=list(LATE_NUMERIC), outputCol="num", handleInvalid="keep"),
        StandardScaler(inputCol="num", outputCol="num_s"),
        VectorAssembler(inputCols=["num_s", *coded], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="late", maxIter=100, regParam=0.001),
    ])


def late_return_scores(cases: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The chance that each rental still out at ``as_of`` comes back late.

    The longer a copy has been out, the likelier it will be late, so the model learns from every
    day of the rentals returned by then. Rentals past their due date are late for certain."""
    moment = F.lit(as_of)
    known = F.coalesce(F.col("return_date") <= moment, F.lit(False))
    returned = cases.where(known).select("rental_date", "return_date", "rental_duration", "late", *LATE_NUMERIC, "rating", "store")
    returned = dealt_out(returned, returned.count()).persist()
    model = late_pipeline().fit(stages_until_due(returned))
    returned.unpersist()
    out = (cases.where(~known & (F.col("rental_date") <= moment))
           .withColumn("late", F.lit(0.0))
           .select("*", _stage(F.least(F.timestamp_diff("DAY", "rental_date", moment).cast("int"), F.col("rental_duration") - 1))))
    chance = F.when(F.col("due") < moment, 1.0).otherwise(vector_to_array("probability")[1])
    return model.transform(out).select("rental_id", "customer_id", "film_id", "rental_date", chance.alias("p_late"))


def late_return_risk(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    now = t.rental.agg(F.greatest(F.max("rental_date"), F.max("return_date"))).first()[0]
    return late_return_scores(rental_cases(t.rental, t.inventory, t.film, t.renter), now or dt.datetime(1970, 1, 1))


# ---------------------------------------------------------------- out-of-stock forecast

OOS_FEATURES = ("out_today", "out_last7", "out_share", "streak", "units_last7", "price")


def product_days(stock_feed: DataFrame, shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (product, day) from the first to the last reported day,
    with recent out-of-stock history, recent demand, and the label
    ``out_next`` (reported on the following day; NULL on the last day)."""
    out = reported_products(stock_feed).select("product_id", "ds").distinct().withColumn("out", F.lit(1))
    span = out.agg(F.min("ds").alias("lo"), F.max("ds").alias("hi")).first()
    if span["lo"] is None:
        return None
    days = products.select("product_id", F.col("price").cast("double").alias("price")).select(
        "product_id", "price", F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"])))
        .alias("ds"))
    rows = products.count() * ((span["hi"] - span["lo"]).days + 1)
    units = (shop_orders.where(F.col("order_date").isNotNull()).groupBy("product_id", F.col("order_date").alias("ds"))
             .agg(F.sum("quantity").alias("units")))
    grid = (dealt_out(days, rows, "product_id", "ds").join(out, ["product_id", "ds"], "left")
            .join(units, ["product_id", "ds"], "left").fillna(0, subset=["out", "units"]))
    w = Window.partitionBy("product_id").orderBy("ds")
    last7, so_far = w.rowsBetween(-6, 0), w.rowsBetween(Window.unboundedPreceding, 0)
    grid = dealt_out(grid, rows, "product_id").withColumns({
        "out_today": F.col("out").cast("double"),
        "out_last7": F.sum("out").over(last7).cast("double"),
        # How often the product has been out so far, drawn towards never while few days are known.
        "out_share": F.log((F.sum("out").over(so_far) + 0.5) / (F.count(F.lit(1)).over(so_far) + 30)),
        "units_last7": F.sum("units").over(last7).cast("double"),
        "day": F.row_number().over(w),
        "out_next": F.lead("out").over(w).cast("double")})
    # Days out in a row up to today: rows since the last day not out, or else since the first day.
    last_in = F.coalesce(F.max(F.when(F.col("out") == 0, F.col("day"))).over(so_far), F.lit(1))
    return grid.withColumn("streak", (F.col("day") - last_in).cast("double")).drop("day")


def oos_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(OOS_FEATURES), outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="out_next", maxIter=100, regParam=0.01),
    ])


def ranking_quality(scored: DataFrame, label: str, score: str) -> float:
    """How often a case with label 1 scores higher than one with label 0; 0.5 is chance."""
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=score).evaluate(scored)


def out_of_stock_next_day(grid: DataFrame, holdout_days: int = 28) -> tuple[DataFrame, float]:
    """Forecast the day after the last report from the last day's features.

    Few products are out on a given day, so a fixed chance can't tell them: as many products
    are predicted as were out on an average day of the last ``holdout_days``, the likeliest
    ones, ties included. Returns ``(forecast, quality)``, with the ranking quality on those
    days of a model trained on the days before. Without days of both kinds it is NaN."""
    checkpoint_root(grid.sparkSession)
    grid = grid.checkpoint()
    labelled = grid.where(F.col("out_next").isNotNull())
    last, products = labelled.agg(F.max("ds"), F.count_distinct("product_id")).first()
    recent = F.col("ds") > F.lit(last - dt.timedelta(days=holdout_days))
    chance = vector_to_array("probability")[1].alias("p_out")
    held = labelled.where(recent)
    share, days_before = held.agg(F.avg("out_next")).first()[0], labelled.where(~recent)
    quality = float("nan")
    if 0 < share < 1 and not days_before.isEmpty():
        quality = ranking_quality(oos_pipeline().fit(days_before).transform(held).select("out_next", chance), "out_next", "p_out")
    today = grid.where(F.col("out_next").isNull()).withColumn("out_next", F.lit(0.0))
    forecast = oos_pipeline().fit(labelled).transform(today).select("product_id", F.date_add("ds", 1).alias("forecast_ds"), chance).checkpoint()
    expected = round(share * products)
    least = forecast.orderBy(F.desc("p_out")).limit(expected).agg(F.min("p_out")).first()[0] if expected else None
    predicted = F.coalesce(F.col("p_out") >= F.lit(least).cast("double"), F.lit(False)).cast("int")
    return forecast.withColumn("predicted_out", predicted), quality


def out_of_stock_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    forecast, _ = out_of_stock_next_day(product_days(t.stock_feed, t.shop_orders, t.products))
    return forecast


# ---------------------------------------------------------------- store demand

WEEKLY_DECAY = 0.85


def store_day_counts(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    return (rental.select("inventory_id", F.to_date("rental_date").alias("day"))
            .join(inventory.select("inventory_id", "store_id"), "inventory_id")
            .groupBy("store_id", "day").agg(F.count(F.lit(1)).alias("rentals")))


def seasonal_forecast(daily: DataFrame, horizon: int = 28, until: dt.date | None = None) -> DataFrame:
    """Forecast each store's daily rentals for the ``horizon`` days after
    ``until`` (default: the last day seen) as the mean of the same weekday
    over all days since the first one seen, days without rentals counting as 0. Each
    week back weighs ``WEEKLY_DECAY`` times as much as the week after it."""
    first, latest = daily.agg(F.min("day"), F.max("day")).first()
    last = until or latest
    stores = daily.select("store_id").distinct()
    history = (stores.select("store_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
               .join(daily, ["store_id", "day"], "left").fillna(0, subset=["rentals"]))
    weight = F.pow(F.lit(WEEKLY_DECAY), F.floor(F.datediff(F.lit(last), "day") / 7))
    profile = history.groupBy("store_id", F.weekday("day").alias("wd")).agg(
        (F.sum(F.col("rentals") * weight) / F.sum(weight)).alias("forecast"))
    future = stores.select("store_id", F.explode(F.sequence(F.lit(last + dt.timedelta(days=1)),
                                                            F.lit(last + dt.timedelta(days=horizon)))).alias("day"))
    return (future.withColumn("wd", F.weekday("day")).join(profile, ["store_id", "wd"], "left")
            .select("store_id", "day", F.coalesce("forecast", F.lit(0.0)).alias("forecast")))


def store_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return seasonal_forecast(store_day_counts(t.rental, t.inventory))
