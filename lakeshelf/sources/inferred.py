"""Types found from the values alone, for landed files that come without a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshelf.functions.calendar import parse_iso_date

# The Spark type in which each found type is stored.
STORED_AS = {"bigint": "bigint", "double": "double", "date": "date", "timestamp": "timestamp_ntz",
             "boolean": "boolean", "string": "string", "struct": "variant", "array": "variant"}


def _fits(text: Column) -> dict[str, Column]:
    """Whether a text can be read as each type, narrowest type first."""
    return {
        "bigint": text.rlike(r"^[+-]?[0-9]+\z") & text.try_cast("bigint").isNotNull(),
        "double": text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
        "date": parse_iso_date(text).isNotNull() & (F.length(text) == 10),
        "timestamp": text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9:.]+\z") & text.try_cast("timestamp_ntz").isNotNull(),
        "boolean": text.rlike(r"^(?i:true|false)\z"),
    }


def text_types(df: DataFrame) -> list[tuple[str, str, int]]:
    """``(column, type, values that aren't NULL)`` for each text column, found in one pass."""
    columns = {name: F.col("`" + name.replace("`", "``") + "`") for name in df.columns}
    counts = df.agg(*(F.struct(F.count(c).alias("filled"), *(F.count_if(ok).alias(t) for t, ok in _fits(c).items()))
                      for c in columns.values())).first()
    return [(name, next((t for t in _fits(columns[name]) if 0 < found["filled"] == found[t]), "string"), found["filled"])
            for name, found in zip(columns, counts)]


def with_text_types(df: DataFrame, types: list[tuple[str, str, int]]) -> DataFrame:
    return df.select(*(F.col("`" + name.replace("`", "``") + "`").cast(STORED_AS[kind]).alias(name) for name, kind, _ in types))


def json_fields(lines: DataFrame) -> DataFrame:
    """JSON objects, one text per row in ``value``, as a map from field name to value."""
    return lines.select(F.from_json("value", "map<string,variant>").alias("fields"))


def json_types(fields: DataFrame) -> DataFrame:
    """``(field, field_type, filled)`` for each name in the maps of ``json_fields``.

    Whole and other numbers together are doubles; any other mixture is text."""
    values = fields.select(F.explode("fields").alias("field", "value"))
    found = F.when(~F.is_variant_null("value"), F.schema_of_variant("value"))
    kind = (F.when(found == "BIGINT", "bigint").when(found.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "double")
            .when(found == "BOOLEAN", "boolean").when(found.startswith("OBJECT"), "struct")
            .when(found.startswith("ARRAY"), "array").when(found.isNotNull(), "string"))
    kinds = values.select("field", kind.alias("kind")).groupBy("field").agg(
        F.sort_array(F.collect_set("kind")).alias("kinds"), F.count("kind").alias("filled"))
    return kinds.select("field", F.when(F.size("kinds") == 1, F.get("kinds", F.lit(0)))
                        .when(F.col("kinds") == F.array(F.lit("bigint"), F.lit("double")), "double")
                        .otherwise("string").alias("field_type"), "filled")


def with_json_types(fields: DataFrame, types: list[tuple[str, str]]) -> DataFrame:
    """One column per field. Objects and arrays stay variants."""
    def column(name: str, kind: str) -> Column:
        value = F.col("fields")[name]
        return value if STORED_AS[kind] == "variant" else F.try_variant_get(value, "$", STORED_AS[kind])
    return fields.select(*(column(name, kind).alias(name) for name, kind in types))
