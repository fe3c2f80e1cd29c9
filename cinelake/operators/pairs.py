"""Exact co-occurrence matching between two kinds of members, based on shared groups.

A naive join produces a Cartesian product within each group. These operators return the same rows,
but handle the few skewed groups and ids separately from that join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.joins import semi_join, anti_join, skew_join
from cinelake.sources.workspace import materialize

# Maximum join fan-out per row before its key is treated as skewed.
LARGE_GROUP_THRESHOLD = 64


def frequent_pairs(
    left: DataFrame, right: DataFrame, at_least: int, crowd: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return `(left, right, shared)` for pairs that share `at_least` or more distinct groups.

    The inputs are `(left, group)` and `(right, group)`; pass the smaller one as `right`.

    Members with fewer than k groups cannot share k groups, so they are pruned first. Prefix
    filtering then relies on a pair with k shared groups still sharing one after any k - 1 are
    removed. Each right member defers up to k - 1 of its groups that have more than `crowd` members
    on both sides. Candidate pairs are generated from the remaining groups, and only those
    candidates are checked against the deferred groups.
    """
    left = _filter_frequent_members(left.dropna(), "left", at_least)
    right = _filter_frequent_members(right.dropna(), "right", at_least)
    large_groups = _counts_above(right, "group", crowd)
    if at_least < 2 or large_groups.isEmpty():
        return _count_shared(left, right).filter(F.col("shared") >= at_least)

    left_in_large_groups = materialize(semi_join(left, large_groups, "group"))
    largest_first = Window.partitionBy("right").orderBy(F.desc("count"), "group")
    deferred = materialize(
        skew_join(right, _counts_above(left_in_large_groups, "group", crowd), "group")
        .withColumn("place", F.row_number().over(largest_first))
        .filter(F.col("place") < at_least)
        .select("right", "group")
    )
    candidates = materialize(
        _count_shared(left, right.join(deferred, ["right", "group"], "left_anti"))
    )
    deferred_matches = (
        skew_join(candidates, deferred, "right")
        .join(left_in_large_groups, ["left", "group"], "left_semi")
        .select("left", "right", F.lit(1).alias("shared"))
    )
    totals = (
        candidates.union(deferred_matches)
        .groupBy("left", "right")
        .agg(F.sum("shared").alias("shared"))
    )
    return totals.filter(F.col("shared") >= at_least)


def _filter_frequent_members(links: DataFrame, member: str, at_least: int) -> DataFrame:
    """Deduplicate and materialize the links of members in `at_least` or more distinct groups."""
    counts = links.groupBy(member).agg(F.count_distinct("group").alias("groups"))
    members = counts.filter(F.col("groups") >= at_least)
    return materialize(skew_join(links, members, member, "left_semi").distinct())


def _counts_above(df: DataFrame, key: str, threshold: int) -> DataFrame:
    return df.groupBy(key).count().filter(F.col("count") > threshold)


def _count_shared(left: DataFrame, right: DataFrame) -> DataFrame:
    cooccurrences = skew_join(left, right, "group")
    return cooccurrences.groupBy("left", "right").agg(F.count("*").alias("shared"))


class Members(NamedTuple):
    """Members of one kind: `labels` holds `(member, label)` and `links` holds `(member, group)`."""

    labels: DataFrame
    links: DataFrame


def find_cooccurring_labels(
    base: Members, other: Members, crowd: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return each `label` shared by a `base` member and an `other` member in the same group.

    Both sides are reduced to `(group, label)` and intersected, which avoids a pairwise join on
    either group or label. A placeholder member with very many labels would fan out its links once
    per label, so it is joined on label first and then checked for a shared group.
    Pass the smaller side as `base`: its labels prefilter `other` before the join with its links.
    """
    base = base._replace(labels=materialize(base.labels.dropna().distinct()))
    shared_labels = semi_join(other.labels.dropna(), base.labels, "label")
    other = other._replace(labels=materialize(shared_labels.distinct()))
    group_labels, placeholder_matches = [], []
    for side, opposite in ((base, other), (other, base)):
        labels = side.labels
        placeholders = _counts_above(labels, "member", crowd)
        if not placeholders.isEmpty():
            skewed_members = Members(
                semi_join(labels, placeholders, "member"), side.links
            )
            placeholder_matches.append(
                _find_cooccurring_labels_pairwise(opposite, skewed_members)
            )
            labels = anti_join(labels, placeholders, "member")
        group_labels.append(
            skew_join(side.links, labels, "member").select("group", "label").distinct()
        )
    matched_labels = (
        group_labels[0].join(group_labels[1], ["group", "label"]).select("label")
    )
    for labels in placeholder_matches:
        matched_labels = matched_labels.union(labels)
    return matched_labels.distinct()


def _find_cooccurring_labels_pairwise(
    large_side: Members, small_side: Members
) -> DataFrame:
    partner_labels, partner_links = (
        df.withColumnRenamed("member", "partner") for df in small_side
    )
    candidates = materialize(skew_join(large_side.labels, partner_labels, "label"))
    candidate_links = skew_join(
        large_side.links, candidates.select("member", "partner").distinct(), "member"
    )
    cooccurrences = skew_join(
        materialize(candidate_links),
        partner_links.distinct(),
        ["partner", "group"],
        "left_semi",
    )
    matched_pairs = cooccurrences.select("member", "partner").distinct()
    return skew_join(
        candidates, matched_pairs, ["member", "partner"], "left_semi"
    ).select("label")
