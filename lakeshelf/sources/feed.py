"""The out-of-stock feed: choosing each day's effective response and turning
response bodies into records.

One row of the raw feed is one API response: ``(fetch_id, source, ds,
fetched_at, status, body)``. For every ``(source, ds)`` the *effective*
response is the status-200 response fetched last (ties: greatest
``fetch_id``). A 200 body is a JSON array of records such as
``{"date": "2021-01-02", "product_id": 797}``.

Bodies are cut into the JSON texts of their elements JVM-side, whatever their
size. Invalid JSON, text after the array included, gives NULL instead of failing
the job. Before that, every string in the body gets a leading ``s`` and every number
is put in quotes. So a number keeps its digits as written, and text is never taken
for a number or an object.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshelf.functions.calendar import parse_iso_date

RECORD_FIELDS = ("date", "product_id", "store_id")

BRONZE_SCHEMA = "fetch_id bigint, source string, ds date, date string, product_id string, store_id string"
SILVER_SCHEMA = "fetch_id bigint, source string, ds date, date date, product_id bigint, store_id bigint"


def _day(value: str | dt.date | None):
    if value is None:
        return None
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def in_range(ds: Column, start=None, end=None) -> Column:
    """``start <= ds <= end`` on a date column; open ends are unbounded."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ds >= F.lit(_day(start)))
    if end is not None:
        cond = cond & (ds <= F.lit(_day(end)))
    return cond


def effective_responses(stock_feed: DataFrame, start=None, end=None) -> DataFrame:
    """The latest status-200 response per ``(source, ds)`` in the day range.

    Columns: ``fetch_id, source, ds (date), body``. Chosen with ``max_by``,
    an aggregate combined map-side, so a source with many refetches is never
    gathered in one place."""
    ok = (stock_feed.where(F.col("status") == 200)
          .withColumn("ds", F.to_date("ds"))
          .where(in_range(F.col("ds"), start, end)))
    latest = ok.groupBy("source", "ds").agg(
        F.max_by(F.struct("fetch_id", "body"), F.struct("fetched_at", "fetch_id")).alias("r"))
    return latest.select(F.col("r.fetch_id").alias("fetch_id"), "source", "ds", F.col("r.body").alias("body"))


# A JSON string from quote to quote, and a number that is no field name.
STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)(?!\s*:)"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def marked_json(body: Column | str) -> Column:
    """JSON whose strings start with ``s`` and whose numbers are strings of their digits."""
    strings = F.regexp_replace(body, STRING, '"s$1"')
    return F.regexp_replace(strings, STRING.replace("(", "(s", 1) + "|" + NUMBER, '"$1$2"')


def plain_json(marked: Column | str) -> Column:
    """The JSON that ``marked_json`` was given."""
    string = STRING[1:-1]
    return F.regexp_replace(marked, f'(")s{string}(")|"([^"]*+)"', "$1$2$3$4")


def _plain_text(value: Column) -> Column:
    """A marked field as text: a string's content, a number's digits, other values as JSON."""
    return (F.when(value.startswith("s"), F.substr(value, F.lit(2)))
            .when(value.startswith("{") | value.startswith("["), plain_json(value)).otherwise(value))


def with_items(responses: DataFrame) -> DataFrame:
    """Add ``items``: the marked JSON of each element, NULL when the body isn't one JSON array."""
    # Only a body that is a single value, with nothing after it, fills a list of one.
    listed = F.from_json(F.concat(F.lit("["), marked_json("body"), F.lit("]")), "array<array<string>>", STRICT_JSON)
    return responses.withColumn("items", F.when(F.size(listed) == 1, F.get(listed, F.lit(0))))


def elements(responses: DataFrame) -> DataFrame:
    """One row per array element of valid bodies: ``position`` (0-based), ``el`` (its marked
    JSON, NULL for null), ``record``, its known fields as text, and ``numeric``, whether its
    product is a number. Where an object repeats a key, the last one counts."""
    fields = F.from_json("el", ", ".join(f"s{name} string" for name in RECORD_FIELDS))
    return (with_items(responses).select("fetch_id", "source", "ds", F.posexplode("items").alias("position", "el"))
            .withColumn("fields", fields)
            .select("fetch_id", "source", "ds", "position", "el", F.col("fields.sproduct_id").rlike("^[-0-9]").alias("numeric"),
                    F.struct(*(_plain_text(F.col(f"fields.s{name}")).alias(name) for name in RECORD_FIELDS)).alias("record")))


def is_object(el: str) -> Column:
    return F.coalesce(F.col(el).startswith("{"), F.lit(False))


def bronze_records(responses: DataFrame) -> DataFrame:
    """Records of effective responses as text fields (``BRONZE_SCHEMA``).

    Invalid bodies and ``[]`` give no rows; repeated elements all stay."""
    return elements(responses).select("fetch_id", "source", "ds", *(F.col(f"record.{f}").alias(f) for f in RECORD_FIELDS))


def integer_text(text: str | Column) -> Column:
    """Text holding an optionally signed integer within 64 bits, as bigint."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def typed_records(bronze: DataFrame) -> DataFrame:
    """Bronze text records cast to ``SILVER_SCHEMA``; bad values become NULL,
    no record is dropped."""
    return bronze.select("fetch_id", "source", "ds",
                         parse_iso_date("date").alias("date"),
                         integer_text("product_id").alias("product_id"),
                         integer_text("store_id").alias("store_id"))


def product_lists(stock_feed: DataFrame) -> DataFrame:
    """``(fetch_id, source, ds, fetched_at, products)`` of every good response that is one JSON
    array, refetches included: the distinct products that it names, none for ``[]``."""
    good = with_items(stock_feed.where(F.col("status") == 200).withColumn("ds", F.to_date("ds"))).where("items is not null")
    named = F.transform("items", lambda el: integer_text(_plain_text(F.from_json(el, "sproduct_id string")["sproduct_id"])))
    return good.select("fetch_id", "source", "ds", "fetched_at",
                       F.array_distinct(F.filter(named, lambda p: p.isNotNull())).alias("products"))


def silver_records(stock_feed: DataFrame, start=None, end=None) -> DataFrame:
    """The silver history as the feed pipeline leaves it, computed directly
    from the raw feed (effective responses only)."""
    return typed_records(bronze_records(effective_responses(stock_feed, start, end)))


def bad_bodies(responses: DataFrame) -> DataFrame:
    """Effective responses whose body is not a JSON array."""
    return with_items(responses).where("items is null").select("fetch_id", "source", "ds", "body")


def record_problems(responses: DataFrame) -> DataFrame:
    """Validation failures: one row per bad body (NULL position, reason
    ``bad_body``) and one per failing element with its first reason among
    ``not_object, no_product, bad_product, no_date, bad_date, date_mismatch``."""
    bodies = (with_items(responses).where("items is null")
              .select("fetch_id", "source", "ds", F.lit(None).cast("int").alias("position"),
                      F.lit("bad_body").alias("reason")))
    els = elements(responses)
    product, date = F.col("record.product_id"), F.col("record.date")
    parsed_date = parse_iso_date(date)
    reason = (F.when(~is_object("el"), "not_object")
              .when(product.isNull(), "no_product")
              .when(~(F.col("numeric") & product.rlike("^-?[0-9]+$")), "bad_product")
              .when(date.isNull(), "no_date")
              .when(parsed_date.isNull(), "bad_date")
              .when(parsed_date != F.col("ds"), "date_mismatch"))
    failing = (els.select("fetch_id", "source", "ds", F.col("position").cast("int").alias("position"),
                          reason.alias("reason"))
               .where(F.col("reason").isNotNull()))
    return bodies.unionByName(failing)


def record_fields(responses: DataFrame) -> DataFrame:
    """``(fetch_id, source, ds, field)`` for each top-level key of each object
    element, null-valued keys included."""
    return elements(responses).where(is_object("el")).select(
        "fetch_id", "source", "ds", F.explode(F.array_distinct(F.json_object_keys("el"))).alias("key")).select(
        "fetch_id", "source", "ds", F.substr("key", F.lit(2)).alias("field"))


# Reference SQL (DuckDB dialect) for the same steps, used to check the jobs:
# effective responses, bronze text records and typed silver records.
FEED_RECORDS_SQL_CTE = """
eff AS (
  SELECT fetch_id, source, CAST(ds AS DATE) AS ds, body FROM (
    SELECT *, row_number() OVER (PARTITION BY source, ds ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM stock_feed WHERE status = 200) WHERE rn = 1),
arr AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_array FROM eff),
els AS (
  SELECT fetch_id, source, ds, CAST(e.pos - 1 AS INTEGER) AS position, e.el
  FROM arr, unnest(CASE WHEN is_array THEN json_extract(body, '$[*]') END) WITH ORDINALITY AS e(el, pos)
  WHERE is_array),
bronze AS (
  SELECT fetch_id, source, ds, json_extract_string(el, '$.date') AS date,
         json_extract_string(el, '$.product_id') AS product_id,
         json_extract_string(el, '$.store_id') AS store_id FROM els),
silver AS (
  SELECT fetch_id, source, ds,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN regexp_full_match(product_id, '-?[0-9]+') THEN TRY_CAST(product_id AS BIGINT) END AS product_id,
         CASE WHEN regexp_full_match(store_id, '-?[0-9]+') THEN TRY_CAST(store_id AS BIGINT) END AS store_id
  FROM bronze)
"""
