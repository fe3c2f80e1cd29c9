import random
from collections import Counter

import pytest

from cinelake.films import network
from cinelake.operators import distances, graph
from tests.support import create_frame, read_table

LINKS_SCHEMA = "member bigint, group bigint"


def search(links, sources):
    """Return each reachable member's distance from the sources using breadth-first search."""
    links = [link for link in links if None not in link]
    visited, distance = dict.fromkeys(sources, 0), 0
    while True:
        groups = {group for member, group in links if member in visited}
        frontier = {
            member for member, group in links if group in groups
        } - visited.keys()
        if not frontier:
            return visited
        distance += 1
        visited |= dict.fromkeys(frontier, distance)


def reference_components(links):
    labels = {}
    for member in sorted(
        {member for member, group in links if None not in (member, group)}
    ):
        if member not in labels:
            labels |= dict.fromkeys(search(links, [member]), member)
            links = [link for link in links if link[0] not in labels]
    return labels


def chain_links(members):
    return [
        (member, i + offset) for i, member in enumerate(members) for offset in (0, 1)
    ]


def cast_links(lake):
    return [
        (row["actor_id"], row["movie_id"]) for row in read_table(lake, "cast_roles")
    ]


def random_links(seed):
    rng = random.Random(seed)
    ids = [None, -(2**63), 2**63 - 1, *range(-100, 100)]
    return [(rng.choice(ids), rng.choice(ids)) for _ in range(230)]


def test_cast_components_match_brute_force(setting):
    session, lake = setting
    labels = reference_components(cast_links(lake))
    sizes = Counter(labels.values())
    result_df = network.cast_components(session, lake)
    assert result_df.columns == ["actor_id", "component_id", "component_size"]
    assert sorted(result_df.collect()) == sorted(
        (*pair, sizes[pair[1]]) for pair in labels.items()
    )


def test_collaboration_distance_matches_brute_force(setting):
    session, lake = setting
    sources = {
        row["id"]
        for row in read_table(lake, "actors")
        if (row["first_name"], row["last_name"]) == ("Tavrin", "Oskelby")
        and row["id"] is not None
    }
    result_df = network.collaboration_distance(session, lake)
    assert result_df.dtypes == [("actor_id", "bigint"), ("distance", "int")]
    assert sorted(result_df.collect()) == sorted(
        search(cast_links(lake), sources).items()
    )


@pytest.mark.parametrize(
    "links",
    [
        random_links(1),
        chain_links(range(400)),
        chain_links(random.Random(2).sample(range(300), 300)),
    ],
    ids=["sparse", "ordered chain", "shuffled chain"],
)
def test_connected_components_merge_across_partitions(spark, links):
    result_df = graph.connected_components(
        create_frame(spark, LINKS_SCHEMA, links), edges_per_task=25
    )
    assert sorted(result_df.collect()) == sorted(reference_components(links).items())


@pytest.fixture
def rounds(monkeypatch):
    """Return a list that records one entry per shortest-path iteration."""
    original, calls = distances._improved, []
    monkeypatch.setattr(
        distances, "_improved", lambda *args: calls.append(1) or original(*args)
    )
    return calls


def test_shortest_distances_converge_quickly_on_long_shuffled_chain_with_hub(
    spark, rounds
):
    members = random.Random(3).sample(range(1_000), 1_000)
    leaf_links = [(10_000 + position, position) for position in range(1, 1_000)]
    hub_links = [(member, -1) for member in (members[0], *range(-5_000, -10))]
    links = [
        *chain_links(members),
        *leaf_links,
        *hub_links,
        *hub_links,
        (-1, -2),
        (0, None),
        (-2, None),
    ]
    sources = create_frame(spark, "member bigint", [(-11,), (-11,), (-7,), (None,)])
    actual = dict(
        distances.shortest_distances(
            create_frame(spark, LINKS_SCHEMA, links), sources
        ).collect()
    )
    assert actual == {
        **{member: 1 for member, _ in hub_links},
        **{member: position + 1 for position, member in enumerate(members)},
        **{member: position + 1 for member, position in leaf_links},
        -11: 0,
        -7: 0,
    }
    assert len(rounds) < 35


def test_shortest_distances_are_exact_on_cyclic_graph_with_shortcuts(spark):
    rng = random.Random(4)
    links = [
        (i, (i + offset) % 120)
        for i in range(120)
        for offset in (0, 1, rng.randint(0, 3))
    ]
    links += [(rng.randrange(120), rng.randrange(120)) for _ in range(3)]
    sources = create_frame(spark, "member bigint", [(0,), (17,)])
    result_df = distances.shortest_distances(
        create_frame(spark, LINKS_SCHEMA, links), sources
    )
    assert dict(result_df.collect()) == search(links, [0, 17])
