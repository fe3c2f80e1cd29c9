"""Connected components over members of groups, such as actors who share movies.

The input is `memberships` with the 64-bit columns `member` and `group`. Members of a group are
never joined pairwise, so the work stays linear in the number of links regardless of group size.
Every step is materialized to truncate lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators import graph_tasks
from cinelake.operators.joins import skew_join
from cinelake.sources.workspace import materialize, materialize_and_count

EDGES_PER_TASK = 1_000_000


def connected_components(
    memberships: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `member` with its `component`, the smallest member id it is connected to.

    Each member gets an edge to the smallest member of each of its groups. The graph is then
    contracted until no edges remain: each task finds the components within its partition, and a
    node seen by several tasks links their roots in the next, smaller graph. The number of
    iterations is logarithmic in the graph's size and does not grow with path length.
    """
    links = memberships.select("member", "group").dropna()
    anchors = links.groupBy("group").agg(F.min("member").alias("anchor"))
    member_anchors = skew_join(links, anchors, "group").select("member", "anchor")
    edges = member_anchors.distinct().toDF("one", "other")

    levels = []
    while True:
        forest = materialize(
            edges.mapInArrow(
                graph_tasks.make_root_finder(edges_per_task), "node bigint, root bigint"
            )
        )
        parents = forest.groupBy("node").agg(F.min("root").alias("parent"))
        levels.append(parents)
        root_edges = forest.join(parents, "node").filter(
            F.col("root") != F.col("parent")
        )
        edges, edge_count = materialize_and_count(
            root_edges.select("root", "parent").distinct().toDF("one", "other")
        )
        if not edge_count:
            break
        edges = _partition_edges(edges, edge_count, edges_per_task, seed=len(levels))

    labels = levels.pop()
    for parents in reversed(levels):
        ancestors = labels.toDF("parent", "ancestor")
        labels = skew_join(parents, ancestors, "parent", "left").select(
            "node", F.coalesce("ancestor", "parent")
        )
        labels = materialize(labels.toDF("node", "parent"))
    return labels.toDF("member", "component")


def _partition_edges(
    edges: DataFrame, edge_count: int, edges_per_task: int, seed: int
) -> DataFrame:
    """Partition edges by one of their endpoints to co-locate adjacent edges.

    The endpoint is chosen by a hash that is reseeded each iteration. Range partitioning, unlike
    hash partitioning, lets the edges of a high-degree node span several partitions.
    """
    num_partitions = math.ceil(edge_count / edges_per_task)
    use_first_endpoint = F.xxhash64("one", "other", F.lit(seed)) > 0
    return edges.repartitionByRange(
        num_partitions,
        F.when(use_first_endpoint, F.col("one")).otherwise(F.col("other")),
        "one",
        "other",
    )
