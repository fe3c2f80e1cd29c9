"""Shortest-path distances between members of groups, in few iterations even for very long paths.

Breadth-first search (BFS) needs one iteration per hop. That works well in the dense part of a
graph, where paths are short, but not on long chains. The low-degree subgraph is therefore
contracted alongside the search: each iteration removes some members and connects their neighbours
with weighted shortcut edges. This covers a chain of `n` links in about `log n` iterations.

Each shortcut's weight is the length of a real path, and the search runs until no link or shortcut
reduces any distance, so the result is exact regardless of which shortcuts exist.
"""

from __future__ import annotations

import functools
import itertools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.concurrency import parallel_map
from cinelake.operators.joins import skew_join
from cinelake.plans.tasks import small_tasks
from cinelake.sources.workspace import AppendOnlyTable, materialize

# The first limit caps groups per member, and such members per group, in the low-degree subgraph.
# A member is dropped from the subgraph if its neighbour count grows beyond the second limit.
MAX_CONTRACTION_LINKS = 4
MAX_CONTRACTION_NEIGHBOURS = 12

ADJACENCY_SCHEMA = (
    "member bigint, arcs array<struct<other: bigint, steps: int>>, leaves boolean"
)


def shortest_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `member` reachable from a source, with its `distance` in shared-group hops.

    `memberships` has the 64-bit columns `member` and `group`. Depth is unlimited, and members of a
    large group are never joined pairwise. More links increase the task count, not the task size.
    """
    with small_tasks(memberships):
        return materialize(_search_distances(memberships, sources))


def _search_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    spark = memberships.sparkSession
    links = materialize(memberships.select("member", "group").dropna().distinct())
    reached = AppendOnlyTable(spark, "member bigint, distance int")
    history = AppendOnlyTable(spark, ADJACENCY_SCHEMA)
    initial_distances = (
        sources.select("member", F.lit(0).alias("distance")).dropna().distinct()
    )
    frontier, subgraph = reached.add(initial_distances), history.add(
        _build_low_degree_subgraph(links)
    )

    def search(frontier: DataFrame, contracted: DataFrame) -> DataFrame:
        return reached.add(
            _improved(_expand_frontier(frontier, links, contracted), reached.read())
        )

    def contract(subgraph: DataFrame, round_no: int) -> DataFrame:
        return (
            subgraph
            if subgraph.isEmpty()
            else history.add(_contract_graph(subgraph, round_no))
        )

    for round_no in itertools.count(1):
        if frontier.isEmpty():
            return (
                reached.read()
                .groupBy("member")
                .agg(F.min("distance").alias("distance"))
            )
        steps = [
            functools.partial(search, frontier, history.read().filter("leaves")),
            functools.partial(contract, subgraph, round_no),
        ]
        frontier, subgraph = parallel_map(spark, operator.call, steps)


def _expand_frontier(
    frontier: DataFrame, links: DataFrame, contracted: DataFrame
) -> DataFrame:
    """Return candidate distances for members one group or one shortcut away from the frontier."""
    links_by_group = skew_join(links, frontier, "member").groupBy("group")
    group_distances = materialize(
        links_by_group.agg((F.min("distance") + 1).alias("distance"))
    )
    shortcuts = (
        _build_shortcuts(contracted)
        .join(frontier, "member")
        .select("distance", F.inline("arcs"))
    )
    return (
        skew_join(links, group_distances, "group")
        .select("member", "distance")
        .union(shortcuts.select("other", F.col("distance") + F.col("steps")))
    )


def _improved(offers: DataFrame, reached: DataFrame) -> DataFrame:
    """Return each member's minimum candidate distance, if it is new or lower than the known one."""
    combined = offers.unionByName(
        reached.toDF("member", "before"), allowMissingColumns=True
    )
    shortest = combined.groupBy("member").agg(
        *(F.min(name).alias(name) for name in ("distance", "before"))
    )
    return shortest.filter("before IS NULL OR distance < before").drop("before")


def _build_low_degree_subgraph(links: DataFrame) -> DataFrame:
    """Build adjacency lists (`arcs`) among low-degree members, skipping single-group dead ends."""

    def filter_low_degree(df: DataFrame, key: str) -> DataFrame:
        low_degree_keys = (
            df.groupBy(key)
            .count()
            .filter(F.col("count").between(2, MAX_CONTRACTION_LINKS))
        )
        return skew_join(df, low_degree_keys, key, "left_semi")

    low_degree_links = filter_low_degree(
        materialize(filter_low_degree(links, "member")), "group"
    )
    arc = F.struct(F.col("member").alias("other"), F.lit(1).alias("steps"))
    groups = low_degree_links.groupBy("group").agg(F.collect_list(arc).alias("arcs"))
    members = groups.select(F.explode("arcs.other").alias("member"), "arcs").groupBy(
        "member"
    )
    return _deduplicate_and_mark_removals(
        members.agg(F.flatten(F.collect_list("arcs")).alias("arcs")), round_no=0
    )


def _contract_graph(subgraph: DataFrame, round_no: int) -> DataFrame:
    """Drop the members marked for removal and replace the arcs to them with shortcuts."""
    remaining = subgraph.filter(~F.col("leaves")).select(
        "member", F.col("arcs").alias("own")
    )
    merged = (
        remaining.join(_build_shortcuts(subgraph.filter("leaves")), "member", "left")
        .groupBy("member", "own")
        .agg(
            F.collect_list("via").alias("gone"),
            F.flatten(F.collect_list("arcs")).alias("new"),
        )
    )
    retained_arcs = F.filter("own", lambda arc: ~F.array_contains("gone", arc.other))
    return _deduplicate_and_mark_removals(
        merged.select("member", F.concat(retained_arcs, "new").alias("arcs")), round_no
    )


def _build_shortcuts(contracted: DataFrame) -> DataFrame:
    """For each neighbour of a contracted member, build the shortcut `arcs` `via` that member."""
    shortcuts = F.transform(
        "arcs", lambda arc: arc.withField("steps", arc.steps + F.col("steps"))
    )
    neighbours = contracted.select(
        F.col("member").alias("via"), "arcs", F.inline("arcs")
    )
    return neighbours.select(
        F.col("other").alias("member"), "via", shortcuts.alias("arcs")
    )


def _deduplicate_and_mark_removals(subgraph: DataFrame, round_no: int) -> DataFrame:
    """Keep the shortest arc to each neighbour, and flag this iteration's removals in `leaves`.

    A member is flagged if its hash is lower than that of every neighbour, so adjacent members are
    never removed together.
    """

    def hash_member(member: Column) -> Column:
        return F.xxhash64(member, F.lit(round_no))

    def is_shortest_arc(arc: Column) -> Column:
        has_shorter = F.exists(
            "arcs", lambda x: (x.other == arc.other) & (x.steps < arc.steps)
        )
        return (arc.other != F.col("member")) & ~has_shorter

    return (
        subgraph.withColumn("arcs", F.array_distinct(F.filter("arcs", is_shortest_arc)))
        .filter(F.size("arcs").between(1, MAX_CONTRACTION_NEIGHBOURS))
        .withColumn(
            "leaves",
            F.forall(
                "arcs",
                lambda arc: hash_member(arc.other) > hash_member(F.col("member")),
            ),
        )
    )
