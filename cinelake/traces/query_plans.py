"""Parse and analyze the JSON query plans that the model generates before writing SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.tables import FILM_TABLES, Lake
from cinelake.traces.stages import PLAN, stage_events

# Parse fields as variants, since parsing them as strings would also accept numbers and objects.
PLAN_SCHEMA = (
    "struct<tables: variant, join_paths: variant, conditions: variant, _seal: variant>"
)

# Spark's parser accepts this non-standard JSON syntax by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def planned_tables(message: Column) -> Column:
    """Return the distinct table names in a plan, or null if the message is not a valid plan.

    A valid plan is a single JSON object with no surrounding content. Its `tables` field is an array
    of strings, and its `join_paths` and `conditions` fields are strings.
    """
    # Spark ignores content after the first JSON value. To detect it, wrap the message in an array
    # followed by a hash sentinel that the message cannot forge. The sentinel parses as the second
    # element only if the message is exactly one complete JSON value.
    sentinel = F.xxhash64(message).cast("string")
    wrapped_json = F.concat(
        F.lit("["), message, F.lit(', {"_seal": '), sentinel, F.lit("}]")
    )
    parsed = F.from_json(wrapped_json, f"array<{PLAN_SCHEMA}>", STRICT_JSON)

    def extract_tables_if_valid(elements: Column) -> Column:
        plan = F.get(elements, 0)
        trailer = F.get(elements, 1)
        tables = plan["tables"].try_cast("array<variant>")
        is_valid = (
            (trailer["_seal"].cast("string") == sentinel)
            & _is_string(plan["join_paths"])
            & _is_string(plan["conditions"])
            & F.forall(tables, _is_string)
        )
        return F.when(is_valid, F.array_distinct(tables.cast("array<string>")))

    # Bind the parsed value to a lambda variable so the optimizer does not re-parse it per use.
    return F.transform(F.array(parsed), extract_tables_if_valid)[0]


def _is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def plan_table_usage(
    spark: SparkSession, lake: Lake, *, known_tables: Sequence[str] = FILM_TABLES
) -> DataFrame:
    """Count the valid plans that reference each table, and flag whether it is a known table."""
    table_name = F.explode(planned_tables(F.col("message"))).alias("table_name")
    return (
        stage_events(spark, lake, PLAN)
        .select("event_id", table_name)
        .groupBy("table_name")
        .agg(F.count_distinct("event_id").alias("plans"))
        .withColumn("known", F.col("table_name").isin(*known_tables))
    )
