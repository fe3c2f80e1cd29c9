"""Exact comparison of query results as multisets of rows.

Row order and column names are ignored; column order and duplicates matter. Null equals only null.
Values compare exactly within a type family regardless of width, but integers, floats, decimals and
strings never equal one another. Two empty results match regardless of schema.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    CalendarIntervalType,
    CharType,
    DataType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VarcharType,
    VariantType,
    YearMonthIntervalType,
)

from cinelake.plans.tasks import small_tasks
from cinelake.sources.tables import create_small_frame

DIFFERENCES_SCHEMA = (
    "candidate string, only_pred bigint, only_gold bigint, is_match boolean"
)

# The widest type in each type family, to which the others can be cast losslessly.
WIDEST_TYPES = (
    (IntegralType, LongType()),
    ((FloatType, DoubleType), DoubleType()),
    ((StringType, CharType, VarcharType), StringType()),
    (DayTimeIntervalType, DayTimeIntervalType()),
    (YearMonthIntervalType, YearMonthIntervalType()),
)


class CountedResult(NamedTuple):
    """A pre-aggregated result whose last column holds each row's occurrence count."""

    rows: DataFrame


Result = DataFrame | CountedResult


def compare_results(gold: Result, candidates: Mapping[str, Result]) -> DataFrame:
    """Return one row per named candidate, with `only_pred`, `only_gold` and `is_match`.

    `only_pred` counts the candidate's extra rows relative to the gold result, and `only_gold` its
    missing rows. All results are counted in one aggregation, so the gold result is computed and
    shuffled once regardless of the number of candidates. The aggregation runs eagerly, with a task
    size that is independent of the result sizes.
    """
    differences = build_comparison(gold, candidates)
    with small_tasks(differences):
        rows = [row.asDict() for row in differences.collect()]
    return create_small_frame(differences.sparkSession, rows, DIFFERENCES_SCHEMA)


def build_comparison(gold: Result, candidates: Mapping[str, Result]) -> DataFrame:
    """Build the output of `compare_results` as a lazy DataFrame for use in a larger query."""
    row_counts = count_row_occurrences(gold, *candidates.values())

    def count_extra_rows(side: int, other_side: int) -> Column:
        extra_count = F.greatest(
            F.col(f"times_{side}") - F.col(f"times_{other_side}"), F.lit(0)
        )
        return F.coalesce(F.sum(extra_count), F.lit(0))

    differences = [
        F.struct(
            F.lit(name).alias("candidate"),
            count_extra_rows(i, 0).alias("only_pred"),
            count_extra_rows(0, i).alias("only_gold"),
        )
        for i, name in enumerate(candidates, start=1)
    ]
    return (
        row_counts.agg(F.array(*differences).alias("differences"))
        .select(F.inline("differences"))
        .withColumn("is_match", (F.col("only_pred") == 0) & (F.col("only_gold") == 0))
    )


def count_row_occurrences(*results: Result) -> DataFrame:
    """Count each distinct row's occurrences per result, in columns `times_0`, `times_1`, ...

    Rows whose types are incompatible with the first result's schema are counted as one group.
    """
    normalized = [_normalize_for_comparison(result) for result in results]
    schema = normalized[0].schema[:-1]
    combined = functools.reduce(
        DataFrame.union,
        [
            _align_to_schema(df, schema).withColumn("side", F.lit(i))
            for i, df in enumerate(normalized)
        ],
    )
    count_exprs = [
        F.sum(F.when(F.col("side") == i, F.col("copies")).otherwise(0)).alias(
            f"times_{i}"
        )
        for i in range(len(normalized))
    ]
    return (
        combined.groupBy("fits", *schema.names)
        .agg(*count_exprs)
        .drop("fits", *schema.names)
    )


def compute_column_digests(df: DataFrame) -> list[Row]:
    """Compute two hash sums per column in a single pass.

    Columns with the same multiset of values have the same `values` digest, even across results.
    Columns of one result that are equal in every row also have the same `placement` digest.
    """
    normalized = _normalize_for_comparison(df).drop("copies")
    hashes = [
        F.xxhash64(name, F.col(name).cast("string")) for name in normalized.columns
    ]
    row_hash = F.xxhash64(*hashes)

    def sum_hashes(hash_col: Column) -> Column:
        return F.sum(hash_col.cast("decimal(38, 0)"))

    def build_digests(name: str, value_hash: Column) -> Column:
        typed_hash = F.xxhash64(
            value_hash, F.when(F.col(name).isNotNull(), F.typeof(name))
        )
        placement_hash = F.xxhash64(typed_hash, row_hash)
        return F.struct(
            sum_hashes(typed_hash).alias("values"),
            sum_hashes(placement_hash).alias("placement"),
        )

    return list(
        normalized.agg(*map(build_digests, normalized.columns, hashes)).collect()[0]
    )


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two complete results contain the same multiset of rows."""
    with small_tasks(left, right):
        return build_comparison(left, {"other": right}).collect()[0].is_match


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename the columns to `c0`, `c1`, ..., since a query may return duplicate column names."""
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])


def _normalize_for_comparison(result: Result) -> DataFrame:
    """Cast each column to its widest type and append the occurrence count as `copies`."""
    counted = (
        result.rows
        if isinstance(result, CountedResult)
        else result.select("*", F.lit(1))
    )
    renamed = rename_by_position(counted)
    *fields, count_field = renamed.schema
    return renamed.select(
        *[
            _widen_type(F.col(field.name), field.dataType).alias(field.name)
            for field in fields
        ],
        F.col(count_field.name).cast("long").alias("copies"),
    )


def _widen_type(value: Column, data_type: DataType) -> Column:
    """Convert a value to a groupable representation whose type identifies its type family."""
    for family, widest in WIDEST_TYPES:
        if isinstance(data_type, family):
            return value.cast(widest)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _widen_type(element, data_type.elementType)
        )
    if isinstance(data_type, DecimalType):
        # No single decimal type can represent all others, so split into integer and fractional parts.
        whole = F.floor(value).cast("decimal(38, 0)")
        fraction = (value % 1).cast("decimal(38, 38)")
        return _parts(value, whole=whole, fraction=fraction)
    if isinstance(data_type, StructType):
        fields = [
            StructField(f"f{i}", field.dataType) for i, field in enumerate(data_type)
        ]
        renamed = value.cast(StructType(fields))
        return _parts(
            value, **{f.name: _widen_type(renamed[f.name], f.dataType) for f in fields}
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _parts(
            value,
            entries=F.sort_array(
                _widen_type(F.map_entries(value), ArrayType(entry_type))
            ),
        )
    if isinstance(data_type, VariantType):
        return _parts(value, json=F.to_json(value))
    if isinstance(data_type, CalendarIntervalType):
        return _parts(value, interval=value.cast("string"))
    return value


def _parts(value: Column, **fields: Column) -> Column:
    return F.when(
        value.isNotNull(),
        F.struct(*[field.alias(name) for name, field in fields.items()]),
    )


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align rows to the gold result's schema.

    Incompatible rows can never match, so they are nulled out and flagged. This lets them be
    counted without shuffling each one.
    """
    source_types = dict(df.dtypes[:-1])
    is_compatible, columns = F.lit(len(source_types) == len(schema)), {}
    for field in schema:
        if source_types.get(field.name) == field.dataType.simpleString():
            columns[field.name] = F.col(field.name)
            continue
        columns[field.name] = F.lit(None).cast(field.dataType)
        if field.name in source_types:
            is_compatible &= F.col(field.name).isNull()
    aligned_columns = [
        F.when(is_compatible, column).alias(name) for name, column in columns.items()
    ]
    return df.select(is_compatible.alias("fits"), *aligned_columns, "copies")
