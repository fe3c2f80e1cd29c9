"""Search and credit lookup queries. Filters are pushed down to the Parquet scans."""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.films.tables import NAME_COLUMNS, FilmTables, cast_rating, matches_name
from cinelake.operators.joins import lookup_join
from cinelake.sources.tables import Lake, load


def search(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Evaluate named predicates in one scan, emitting each row once per matching predicate."""
    matched_names = F.array(
        *[F.when(predicate, name) for name, predicate in predicates.items()]
    )
    return (
        df.filter(functools.reduce(operator.or_, predicates.values()))
        .select(F.explode(matched_names).alias("search_name"), "*")
        .filter(F.col("search_name").isNotNull())
    )


def movie_searches(
    spark: SparkSession,
    lake: Lake,
    *,
    year: int = 1995,
    from_year: int = 2000,
    to_year: int = 2005,
    rating: float = 5.0,
    acclaimed_year: int = 2000,
    acclaimed_above: float = 8.0,
    title_prefix: str = "Zarvoth Saga",
) -> DataFrame:
    """Search movies by year, year range, exact rating, year plus high rating, and title prefix."""
    year_col = F.col("year")
    rating_col = F.col("rank")
    predicates = {
        "year": year_col == year,
        "year_range": year_col.between(from_year, to_year),
        "rating": rating_col == cast_rating(rating),
        "year_and_rating": (year_col == acclaimed_year)
        & (rating_col > cast_rating(acclaimed_above)),
        "prefix": F.col("name").startswith(title_prefix),
    }
    return search(load(spark, lake, "movies"), predicates).select(
        "search_name", "id", "name"
    )


def people_searches(
    spark: SparkSession,
    lake: Lake,
    *,
    actor_first: str = "John",
    actor_last: str = "Oskelby",
    gendered_first: str = "Julia",
    gender: str = "F",
    director_first: str = "Steven",
) -> DataFrame:
    """Search actors by first name, last name, or first name and gender; directors by first name."""
    first_name = F.col("first_name")
    actor_predicates = {
        "actor_first": first_name == actor_first,
        "actor_last": F.col("last_name") == actor_last,
        "actor_first_and_gender": (first_name == gendered_first)
        & (F.col("gender") == gender),
    }
    actors = search(load(spark, lake, "actors"), actor_predicates)
    directors = search(
        load(spark, lake, "directors"), {"director_first": first_name == director_first}
    )
    columns = ["search_name", "id", *NAME_COLUMNS]
    return actors.select(columns).union(directors.select(columns))


def movie_by_id(spark: SparkSession, lake: Lake, *, movie_id: int = 1234) -> DataFrame:
    """Return all rows with the given movie ID."""
    return load(spark, lake, "movies").filter(F.col("id") == movie_id)


def cast_of_movie(spark: SparkSession, lake: Lake, *, movie_id: int = 100) -> DataFrame:
    """Return the actors and their roles for the given movie."""
    films = FilmTables(spark, lake)
    roles = films.roles.filter(F.col("movie_id") == movie_id)
    return lookup_join(films.actors, roles, "actor_id").select(
        "actor_id", *NAME_COLUMNS, "role"
    )


def credits_of_title(
    spark: SparkSession, lake: Lake, *, title: str = "Lantern of Vorlmere"
) -> DataFrame:
    """Return the actors and directors of every movie with the given title."""
    films = FilmTables(spark, lake)
    movies = films.movies.filter(F.col("name") == title).select("movie_id")

    def get_credits(kind: str, bridge: DataFrame, people: DataFrame) -> DataFrame:
        matched = lookup_join(
            people, lookup_join(bridge, movies, "movie_id"), f"{kind}_id"
        )
        return matched.select(F.lit(kind).alias("kind"), "movie_id", *NAME_COLUMNS)

    actors = get_credits("actor", films.cast, films.actors)
    return actors.union(get_credits("director", films.directing, films.directors))


def roles_of_actor(
    spark: SparkSession,
    lake: Lake,
    *,
    first_name: str = "Tavrin",
    last_name: str = "Oskelby",
) -> DataFrame:
    """Return the roles played by actors with the given name."""
    films = FilmTables(spark, lake)
    actors = films.actors.filter(matches_name(first_name, last_name)).select("actor_id")
    return lookup_join(films.roles, actors, "actor_id").select(
        "actor_id", "movie_id", "role"
    )


def director_filmography(
    spark: SparkSession,
    lake: Lake,
    *,
    first_name: str = "Ilvane",
    last_name: str = "Quorrelmy",
) -> DataFrame:
    """Return the movies by directors with the given name."""
    films = FilmTables(spark, lake)
    director_credits = _get_director_credits(films, first_name, last_name)
    return lookup_join(films.movies, director_credits, "movie_id").select(
        "director_id", "movie_id", "name"
    )


def director_collaborators(
    spark: SparkSession,
    lake: Lake,
    *,
    first_name: str = "Ilvane",
    last_name: str = "Quorrelmy",
) -> DataFrame:
    """Return the distinct names of actors in movies by directors with the given name."""
    films = FilmTables(spark, lake)
    director_credits = _get_director_credits(films, first_name, last_name)
    cast = lookup_join(films.cast, director_credits, "movie_id", "left_semi")
    return (
        lookup_join(films.actors, cast, "actor_id", "left_semi")
        .select(*NAME_COLUMNS)
        .distinct()
    )


def _get_director_credits(
    films: FilmTables, first_name: str, last_name: str
) -> DataFrame:
    directors = films.directors.filter(matches_name(first_name, last_name)).select(
        "director_id"
    )
    return lookup_join(films.directing, directors, "director_id")


def movie_genre_sample(spark: SparkSession, lake: Lake, *, size: int = 50) -> DataFrame:
    """Return up to `size` arbitrary movie-genre pairs as a preview."""
    films = FilmTables(spark, lake)
    return (
        films.movies.select("movie_id", "name")
        .join(films.genre_tags, "movie_id")
        .limit(size)
    )
