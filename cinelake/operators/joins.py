"""Joins for two cases that a plain shuffle join handles badly: data skew and selective lookups."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.plans.size import fits_broadcast, shuffle_partitions

SALTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
SALTS_PER_PARTITION = 4

# Fraction of rows sampled to detect hot keys. It affects partitioning only, never the result.
SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 2_000

# Maximum number of ids that a lookup pushes down as a scan filter.
MAX_PUSHED_IDS = 5_000


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `rows`, whose join keys may be skewed, to a DataFrame with few rows per key.

    Adaptive query execution cannot split a skewed partition when the other side comes directly
    from an aggregation, which is the usual case here. Hot keys are therefore salted, and their
    matching rows in `lookup_df` are replicated for each salt. Other keys are not replicated. If
    either side is small enough to broadcast, skew is not an issue and a plain join is returned.

    Detecting hot keys takes one pass over the key columns of `rows`, so it should be a scan or a
    materialized table rather than an expensive computation.
    """
    if how not in SALTED_JOIN_TYPES:
        raise ValueError(
            f"A {how} join cannot be salted; use one of {SALTED_JOIN_TYPES}"
        )
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(rows) or fits_broadcast(lookup_df):
        return rows.join(lookup_df, keys, how)
    hot_hashes = hot_key_hashes(rows, *keys)
    if not hot_hashes:
        return rows.join(lookup_df, keys, how)

    num_salts = SALTS_PER_PARTITION * shuffle_partitions(rows)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    # The partition id spreads duplicate rows and, unlike a random number, is stable across retries.
    hashable_columns = [
        name for name, data_type in rows.dtypes if "map<" not in data_type
    ]
    salt = F.pmod(F.hash(*hashable_columns, F.spark_partition_id()), F.lit(num_salts))
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    salted = rows.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated = lookup_df.withColumn("_salt", F.explode(all_salts))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


@functools.lru_cache(maxsize=8)
def hot_key_hashes(rows: DataFrame, *keys: str) -> list[int]:
    """Return the `xxhash64` of each key that would fill half a shuffle partition on its own.

    There are at most twice as many hot keys as partitions, regardless of table size. The result is
    cached, so a loop can join the same DataFrame repeatedly without sampling it again.
    """
    return hot_key_hashes_from_sample(
        rows.select(*keys).sample(fraction=SAMPLE_FRACTION, seed=0), *keys
    )


def hot_key_hashes_from_sample(sample: DataFrame, *keys: str) -> list[int]:
    """Compute `hot_key_hashes` from rows that the caller has sampled at `SAMPLE_FRACTION`."""
    max_hot_keys = 2 * shuffle_partitions(sample)
    hashes = sample.select(F.xxhash64(*keys).alias("key_hash"))
    counts = hashes.rollup("key_hash").agg(F.count("*").alias("sampled"))
    top_counts = dict(
        counts.orderBy(F.desc("sampled"), "key_hash").limit(max_hot_keys + 1).collect()
    )
    threshold = max(
        top_counts.pop(None, 0) / max_hot_keys, MIN_HOT_ROWS * SAMPLE_FRACTION
    )
    return [key_hash for key_hash, count in top_counts.items() if count >= threshold]


def semi_join(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in `other_df`. Null keys never match."""
    return skew_join(rows, other_df.select(key).distinct(), key, "left_semi")


def anti_join(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key does not exist in `other_df`, including rows with a null key."""
    return skew_join(rows, other_df.select(key).distinct(), key, "left_anti")


def lookup_join(
    table: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    max_ids: int = MAX_PUSHED_IDS,
) -> DataFrame:
    """Inner- or semi-join a large table to the result of a selective query, on an integer id.

    Spark cannot tell that a search by name returns only a few rows, and would shuffle the whole
    table for the join. Instead, up to `max_ids` ids are pushed down as a scan filter, so Parquet
    statistics can skip most of the data. With more ids, this falls back to a shuffle join.
    `lookup_df` is evaluated twice, and nothing is materialized.
    """
    if how not in ("inner", "left_semi"):
        raise ValueError(f"A lookup is an inner or a left_semi join, not {how}")
    if fits_broadcast(table):
        return table.join(lookup_df, key, how)
    counts_df = lookup_df.dropna(subset=key).groupBy(key).count()
    counts_by_id = dict(counts_df.orderBy(F.desc("count")).take(max_ids + 1))
    if len(counts_by_id) <= max_ids:
        ids_sql = ", ".join(f"{lookup_id:d}" for lookup_id in sorted(counts_by_id))
        table = table.filter(f"`{key}` IN ({ids_sql})" if counts_by_id else "false")
        if how == "left_semi":
            return table
    if how == "left_semi":
        return skew_join(table, counts_df.select(key), key, how)
    if max(counts_by_id.values(), default=0) >= MIN_HOT_ROWS:
        return skew_join(lookup_df, table, key)
    return skew_join(table, lookup_df, key)
