"""Collaboration graph queries for actors and directors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.films.tables import NAME_COLUMNS, FilmTables, matches_name
from cinelake.operators.distances import shortest_distances
from cinelake.operators.graph import connected_components
from cinelake.operators.joins import skew_join
from cinelake.operators.pairs import Members, frequent_pairs, find_cooccurring_labels
from cinelake.sources.tables import Lake
from cinelake.sources.workspace import materialize


def actor_director_partnerships(
    spark: SparkSession, lake: Lake, *, at_least: int = 3
) -> DataFrame:
    """Return actor-director pairs with `at_least` or more distinct movies in common."""
    films = FilmTables(spark, lake)
    director_credits = films.directing.select("director_id", "movie_id").toDF(
        "right", "group"
    )
    pairs = frequent_pairs(films.cast.toDF("left", "group"), director_credits, at_least)
    return pairs.toDF("actor_id", "director_id", "shared_movies")


def directors_in_own_cast(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the names of directors who acted in a movie they directed.

    Actor IDs and director IDs are unrelated, so people can only be matched by name.
    """
    films = FilmTables(spark, lake)

    def build_members(people: DataFrame, bridge: DataFrame, key: str) -> Members:
        return Members(
            people.dropna(subset=list(NAME_COLUMNS))
            .select(key, F.struct(*NAME_COLUMNS))
            .toDF("member", "label"),
            bridge.select(key, "movie_id").toDF("member", "group"),
        )

    directors = build_members(films.directors, films.directing, "director_id")
    actors = build_members(films.actors, films.cast, "actor_id")
    return find_cooccurring_labels(directors, actors).select("label.*")


def collaboration_distance(
    spark: SparkSession,
    lake: Lake,
    *,
    first_name: str = "Tavrin",
    last_name: str = "Oskelby",
) -> DataFrame:
    """Return each reachable actor's shortest-path distance from actors with the given name."""
    films = FilmTables(spark, lake)
    sources = films.actors.filter(matches_name(first_name, last_name)).select(
        "actor_id"
    )
    distances = shortest_distances(
        films.cast.toDF("member", "group"), sources.toDF("member")
    )
    return distances.toDF("actor_id", "distance")


def cast_components(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the ID and size of each actor's connected component in the co-star graph.

    A component is identified by its smallest actor ID.
    """
    cast = FilmTables(spark, lake).cast
    components = connected_components(cast.toDF("member", "group"))
    actors = materialize(components.toDF("actor_id", "component_id"))
    sizes = actors.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return skew_join(actors, sizes, "component_id").select(
        *actors.columns, "component_size"
    )
