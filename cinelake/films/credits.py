"""Reports on credit counts per actor, director and movie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.films.tables import NAME_COLUMNS, FilmTables
from cinelake.operators.joins import semi_join, skew_join
from cinelake.operators.ranking import desc_order, top_n, top_row
from cinelake.sources.tables import Lake


def large_cast_movies(spark: SparkSession, lake: Lake, *, above: int = 50) -> DataFrame:
    """Return the movies whose number of cast entries exceeds `above`."""
    return _cast_sizes(FilmTables(spark, lake)).filter(F.col("cast_size") > above)


def largest_cast(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the movie with the most cast entries."""
    return top_row(
        _cast_sizes(FilmTables(spark, lake)),
        desc_order("cast_size", "movie_id", "name"),
    )


def most_directed_movies(
    spark: SparkSession, lake: Lake, *, length: int = 10
) -> DataFrame:
    """Return the movies with the most directing credits."""
    films = FilmTables(spark, lake)
    titles_df = films.movies.select("movie_id", "name")
    movies_df = _aggregate_links(
        titles_df, films.directing, F.count("director_id"), "director_count"
    )
    return top_n(movies_df, desc_order("director_count", *titles_df.columns), length)


def prolific_directors(
    spark: SparkSession, lake: Lake, *, at_least: int = 5
) -> DataFrame:
    """Return the directors with `at_least` or more credits that have a non-null `movie_id`."""
    films = FilmTables(spark, lake)
    names_df = films.directors.select("director_id", *NAME_COLUMNS)
    directors_df = _aggregate_links(
        names_df, films.directing, F.count("movie_id"), "movie_count"
    )
    return directors_df.filter(F.col("movie_count") >= at_least)


def busiest_directors(
    spark: SparkSession, lake: Lake, *, length: int = 10
) -> DataFrame:
    """Return the directors with the most credits."""
    films = FilmTables(spark, lake)
    names_df = films.directors.select("director_id", *NAME_COLUMNS)
    directors_df = _aggregate_links(
        names_df, films.directing, F.count("*"), "num_movies"
    )
    return top_n(directors_df, desc_order("num_movies", *names_df.columns), length)


def leading_genre_directors(
    spark: SparkSession, lake: Lake, *, genre: str = "Comedy", length: int = 3
) -> DataFrame:
    """Return the directors with the most movies in the given genre."""
    films = FilmTables(spark, lake)
    tag_counts_df = films.tagged(genre).groupBy("movie_id").count()
    genre_credits_df = skew_join(films.directing, tag_counts_df, "movie_id")
    names_df = films.directors.select("director_id", *NAME_COLUMNS)
    directors_df = _aggregate_links(
        names_df, genre_credits_df, F.sum("count"), "movie_count"
    )
    return top_n(directors_df, desc_order("movie_count", *names_df.columns), length)


def busiest_recent_directors(
    spark: SparkSession,
    lake: Lake,
    *,
    years: int = 10,
    until: int | None = None,
    length: int = 10,
) -> DataFrame:
    """Return the directors with the most distinct movies in the `years` years ending in `until`.

    `until` is inclusive and defaults to the latest year of any movie with a directing credit.
    """
    films = FilmTables(spark, lake)
    credited_movies_df = semi_join(films.movies, films.directing.dropna(), "movie_id")
    end_year = (
        credited_movies_df.agg(F.max("year")).scalar()
        if until is None
        else F.lit(until)
    )
    recent_movies_df = films.movies.filter(
        F.col("year").between(end_year - years + 1, end_year)
    )
    recent_credits_df = semi_join(films.directing, recent_movies_df, "movie_id")
    return _top_by_movie_count(
        films.directors, recent_credits_df, "director_id", length
    )


def actors_in_most_movies(
    spark: SparkSession, lake: Lake, *, length: int = 5
) -> DataFrame:
    """Return the actors with the most distinct movies, regardless of their role count in each."""
    films = FilmTables(spark, lake)
    return _top_by_movie_count(films.actors, films.cast.dropna(), "actor_id", length)


def busiest_actors(spark: SparkSession, lake: Lake, *, length: int = 10) -> DataFrame:
    """Return the actors with the most roles, counting empty strings but not nulls."""
    films = FilmTables(spark, lake)
    names_df = films.actors.select("actor_id", *NAME_COLUMNS)
    actors_df = _aggregate_links(names_df, films.roles, F.count("role"), "role_count")
    return top_n(actors_df, desc_order("role_count", *names_df.columns), length)


def self_role_actor_names(
    spark: SparkSession, lake: Lake, *, role: str = "Himself"
) -> DataFrame:
    """Return the distinct names of actors with a credit that exactly matches `role`."""
    films = FilmTables(spark, lake)
    role_credits_df = films.roles.filter(F.col("role") == role)
    actors_df = semi_join(
        films.actors.select("actor_id", *NAME_COLUMNS), role_credits_df, "actor_id"
    )
    return actors_df.select(*NAME_COLUMNS).distinct()


def _top_by_movie_count(
    people_df: DataFrame, credits_df: DataFrame, join_key: str, length: int
) -> DataFrame:
    counts_df = credits_df.groupBy(join_key).agg(
        F.count_distinct("movie_id").alias("movie_count")
    )
    joined_df = skew_join(
        people_df.select(join_key, *NAME_COLUMNS), counts_df, join_key
    ).distinct()
    return top_n(joined_df, desc_order("movie_count", join_key, *NAME_COLUMNS), length)


def _cast_sizes(films: FilmTables) -> DataFrame:
    titles_df = films.movies.select("movie_id", "name")
    return _aggregate_links(titles_df, films.cast, F.count("actor_id"), "cast_size")


def _aggregate_links(
    names_df: DataFrame, credits_df: DataFrame, agg_expr: Column, alias: str
) -> DataFrame:
    """Aggregate credits for each distinct row of `names_df`, joining on its first column (the id).

    Credits are pre-aggregated by id before the join. Each duplicate row in `names_df` adds the
    aggregate again, and rows with the same name but different ids remain separate.
    """
    join_key = names_df.columns[0]
    aggregated_df = credits_df.groupBy(join_key).agg(agg_expr.alias(alias))
    return (
        skew_join(names_df, aggregated_df, join_key)
        .groupBy(names_df.columns)
        .agg(F.sum(alias).alias(alias))
    )
