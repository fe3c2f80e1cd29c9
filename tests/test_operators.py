import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cinelake.operators import joins, pairs, sequence
from cinelake.session import create_isolated_session
from tests.support import create_frame, get_executed_plan, collect_sorted

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def wide_spark(shuffling_spark):
    """Return a session with AQE partition coalescing disabled to simulate large tables."""
    return create_isolated_session(
        shuffling_spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


@pytest.fixture(scope="module")
def skewed(wide_spark):
    """Return a skewed DataFrame: a third of the keys are 7, a sixth null, the rest in 0-999."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 1000 END")
    return wide_spark.range(ROW_COUNT, numPartitions=16).withColumn("key", key)


def max_partition_rows(df):
    return max(row[1] for row in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", joins.SALTED_JOIN_TYPES)
def test_skew_join_matches_regular_join(wide_spark, skewed, how):
    right_rows = [
        (7, "a"),
        (7, "b"),
        (None, "c"),
        *[(key, "d") for key in range(500, 1500)],
    ]
    right_df = create_frame(wide_spark, "key bigint, label string", right_rows)
    salted_df = joins.skew_join(skewed, right_df, "key", how)
    assert "_salt" in get_executed_plan(salted_df)
    assert collect_sorted(salted_df) == collect_sorted(
        skewed.join(right_df, "key", how)
    )


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["different rows", "copies"]
)
def test_skew_join_distributes_hot_key_across_partitions(skewed, columns):
    left_df = skewed.select(columns)
    right_df = skewed.groupBy("key").agg(F.max("id").alias("last"))
    assert max_partition_rows(left_df.join(right_df, "key")) > ROW_COUNT / 3
    assert max_partition_rows(joins.skew_join(left_df, right_df, "key")) < ROW_COUNT / 5


def test_skew_join_rejects_join_types_that_duplicate_unmatched_right_rows(skewed):
    with pytest.raises(ValueError):
        joins.skew_join(skewed, skewed, "key", "full")


@pytest.mark.parametrize("how", ["inner", "left_semi"])
@pytest.mark.parametrize("ids", [[], [None, 7, 7, -2], [7, 7, 8, 10, 11]])
def test_lookup_join_matches_regular_join_within_and_above_max_ids(
    wide_spark, skewed, how, ids
):
    keys_df = create_frame(wide_spark, "key bigint", [(key,) for key in ids])
    result_df = joins.lookup_join(skewed, keys_df, "key", how, max_ids=2)
    assert collect_sorted(result_df.select("key", "id")) == collect_sorted(
        skewed.join(keys_df, "key", how)
    )


def test_lookup_join_salts_hot_lookup_key(wide_spark, skewed):
    names_df = create_frame(
        wide_spark, "key bigint, name string", [(7, "a"), (7, "b"), (8, "c")]
    )
    result_df = joins.lookup_join(names_df, skewed, "key")
    assert "_salt" in get_executed_plan(result_df)
    assert collect_sorted(result_df.select("key", "name", "id")) == collect_sorted(
        names_df.join(skewed, "key")
    )


def test_lookup_join_pushes_down_small_key_set(shuffling_spark, small_lake):
    cast_df = shuffling_spark.read.parquet(str(small_lake / "cast_roles.parquet"))
    keys_df = create_frame(shuffling_spark, "movie_id bigint", [(100,), (1234,)])
    plan = get_executed_plan(
        joins.lookup_join(cast_df, keys_df, "movie_id", "left_semi")
    )
    assert "PushedFilters: [In(movie_id" in plan and "Exchange" not in plan


def test_number_rows_per_group_matches_row_number_window(skewed):
    order = F.desc("id")
    numbered_df = sequence.number_rows_per_group(skewed, ["key"], [order], "n")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(order))
    assert collect_sorted(numbered_df) == collect_sorted(
        skewed.withColumn("n", row_number)
    )


def test_consecutive_pairs_match_lag_window(skewed):
    result_df = sequence.consecutive_pairs(skewed, ["key"], ["id"]).select(
        "id", "previous.id"
    )
    expected_df = skewed.select(
        "id", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted(result_df) == collect_sorted(expected_df.dropna())


def test_number_rows_splits_hot_key_across_partitions(skewed):
    numbered_df = sequence.number_rows(skewed, ["key", "id"], "n")
    assert (
        numbered_df.filter("key = 7").select(F.input_file_name()).distinct().count()
        >= 3
    )


def random_links(rng, num_links, num_members, num_groups):
    return [
        (
            rng.choice([None, *range(num_members)]),
            rng.choice([None, 0, 0, 1, 1, *range(num_groups)]),
        )
        for _ in range(num_links)
    ]


@pytest.mark.parametrize("at_least, crowd", [(1, 2), (2, 2), (3, 0), (3, 6), (3, 1000)])
def test_frequent_pairs_match_brute_force(shuffling_spark, at_least, crowd):
    rng = random.Random(at_least)
    left = random_links(rng, 300, 40, 25)
    right = random_links(rng, 150, 15, 25)
    cooccurrences = {
        (a, b, g) for a, g in left for b, h in right if g == h and None not in (a, b, g)
    }
    pair_counts = Counter((a, b) for a, b, _ in cooccurrences)
    result_df = pairs.frequent_pairs(
        create_frame(shuffling_spark, "left bigint, group bigint", left),
        create_frame(shuffling_spark, "right bigint, group bigint", right),
        at_least,
        crowd,
    )
    assert sorted(collect_sorted(result_df)) == sorted(
        (*p, n) for p, n in pair_counts.items() if n >= at_least
    )


def test_frequent_pairs_avoid_join_explosion_when_both_sides_are_skewed(spark):
    hot_group = spark.range(200_000).select("id", F.lit(0).cast("long"))
    links = hot_group.union(
        create_frame(spark, "id bigint, group bigint", [(5, 1), (5, 2), (6, 1)])
    )
    result_df = pairs.frequent_pairs(
        links.toDF("left", "group"), links.toDF("right", "group"), 3
    )
    assert collect_sorted(result_df) == [(5, 5, 3)]


def test_frequent_pairs_prune_members_below_min_support_before_join(spark, monkeypatch):
    count_shared, join_sizes = pairs._count_shared, []

    def count_shared_spy(left, right):
        join_sizes.append(left.join(right, "group").count())
        return count_shared(left, right)

    monkeypatch.setattr(pairs, "_count_shared", count_shared_spy)
    actors = spark.range(9_000).selectExpr("id AS left", "id % 3 AS group")
    directors = spark.range(900).selectExpr("id DIV 3 AS right", "id % 3 AS group")
    assert collect_sorted(
        pairs.frequent_pairs(actors, directors, 3)
    ) == [] and join_sizes == [0]


def test_frequent_pairs_avoid_join_explosion_from_duplicates_in_hot_group(spark):
    extra_links = create_frame(spark, "id bigint, group bigint", [(5, 1), (5, 2)])
    duplicates = (
        spark.range(200_000)
        .selectExpr("5L", "0L")
        .union(extra_links)
        .toDF("left", "group")
    )
    hot_group = (
        spark.range(200_000)
        .selectExpr("id", "0L")
        .union(extra_links)
        .toDF("right", "group")
    )
    assert collect_sorted(pairs.frequent_pairs(duplicates, hot_group, 3)) == [(5, 5, 3)]


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_cooccurring_labels_match_brute_force(spark, crowd):
    rng = random.Random(11)
    sides = [
        (random_links(rng, 90, 30, 40), random_links(rng, 50, 30, 30)) for _ in "ab"
    ]
    left_labels, right_labels = (
        {
            (group, label)
            for member, label in labels
            for linked_member, group in links
            if member == linked_member and None not in (member, label, group)
        }
        for labels, links in sides
    )
    members = [
        pairs.Members(
            create_frame(spark, "member bigint, label bigint", labels),
            create_frame(spark, "member bigint, group bigint", links),
        )
        for labels, links in sides
    ]
    actual = sorted(
        row.label for row in pairs.find_cooccurring_labels(*members, crowd).collect()
    )
    assert actual and actual == sorted(
        {label for _, label in left_labels & right_labels}
    )
