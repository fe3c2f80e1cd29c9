"""Reports on movies, actors and directors by genre."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.films.tables import NAME_COLUMNS, FilmTables
from cinelake.operators.joins import semi_join, anti_join, skew_join
from cinelake.operators.ranking import desc_order, top_n, top_row
from cinelake.sources.tables import Lake
from cinelake.sources.workspace import materialize


def newest_genre_movies(
    spark: SparkSession,
    lake: Lake,
    *,
    genre: str = "Action",
    after: int = 1990,
    length: int = 15,
) -> DataFrame:
    """Return a genre's newest movies after the given year. Duplicate tags yield duplicate rows."""
    films = FilmTables(spark, lake)
    recent_df = films.movies.filter(F.col("year") > after).select(
        "movie_id", "name", "year"
    )
    tag_counts_df = films.tagged(genre).groupBy("movie_id").count()
    sort_order = desc_order("year", "movie_id", "name")
    latest_df = (
        skew_join(recent_df, tag_counts_df, "movie_id")
        .orderBy(*sort_order)
        .limit(length)
    )
    copy_index = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(length))))
    return top_n(
        latest_df.withColumn("copy", copy_index).select(recent_df.columns),
        sort_order,
        length,
    )


def movies_without_genre(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the movies with no genre tag."""
    films = FilmTables(spark, lake)
    titles_df = films.movies.select("movie_id", "name")
    return anti_join(titles_df, films.genre_tags, "movie_id").withColumnRenamed(
        "movie_id", "id"
    )


def genre_director_names(
    spark: SparkSession, lake: Lake, *, genre: str = "Action"
) -> DataFrame:
    """Return the distinct names of directors with a movie in the given genre."""
    films = FilmTables(spark, lake)
    genre_credits_df = semi_join(films.directing, films.tagged(genre), "movie_id")
    return (
        semi_join(films.directors, genre_credits_df, "director_id")
        .select(*NAME_COLUMNS)
        .distinct()
    )


def genre_actor_names(
    spark: SparkSession, lake: Lake, *, genre: str = "Romance", gender: str = "M"
) -> DataFrame:
    """Return the distinct names of actors of the given gender who appeared in the given genre."""
    films = FilmTables(spark, lake)
    genre_credits_df = semi_join(films.cast, films.tagged(genre), "movie_id")
    actors_df = films.actors.filter(F.col("gender") == gender).select(
        "actor_id", *NAME_COLUMNS
    )
    return (
        semi_join(actors_df, genre_credits_df, "actor_id")
        .select(*NAME_COLUMNS)
        .distinct()
    )


def actors_in_all_genres(
    spark: SparkSession, lake: Lake, *, genres: Sequence[str] = ("Action", "Sci-Fi")
) -> DataFrame:
    """Return the ids of actors who appeared in all the given genres, excluding orphan ids."""
    films = FilmTables(spark, lake)
    counts_df = _get_actor_genres(films, genres).groupBy("actor_id").count()
    in_all_genres_df = counts_df.filter(F.col("count") == len(set(genres)))
    actor_ids_df = films.actors.select("actor_id").distinct()
    return in_all_genres_df.join(actor_ids_df, "actor_id", "left_semi").select(
        "actor_id"
    )


def actors_never_in_genre(
    spark: SparkSession, lake: Lake, *, genres: Sequence[str] = ("Horror", "Comedy")
) -> DataFrame:
    """For each genre, return the actors who never appeared in it, with SQL `NOT IN` semantics.

    A null `actor_id` in a genre's cast excludes every actor for that genre, and an actor with a
    null id is returned only if the genre's cast is empty. Spark's null-aware anti join would
    broadcast the whole cast, so two aggregates implement these rules instead.
    """
    films = FilmTables(spark, lake)
    cast_genres_df = materialize(_get_actor_genres(films, genres))
    genres_per_actor_df = cast_genres_df.groupBy("actor_id").agg(
        F.collect_list("genre").alias("played")
    )
    genres_with_cast = cast_genres_df.agg(F.collect_set("genre")).scalar()
    genres_with_null_actor = (
        cast_genres_df.filter(F.col("actor_id").isNull())
        .agg(F.collect_set("genre"))
        .scalar()
    )
    actor_genres = F.when(F.col("actor_id").isNull(), genres_with_cast).otherwise(
        F.col("played")
    )
    return (
        skew_join(
            films.actors.select("actor_id", *NAME_COLUMNS),
            genres_per_actor_df,
            "actor_id",
            "left",
        )
        .withColumn(
            "possible",
            F.concat(F.coalesce(actor_genres, F.array()), genres_with_null_actor),
        )
        .withColumn("genre", F.explode(F.lit(list(genres))))
        .filter(~F.array_contains("possible", F.col("genre")))
        .select("genre", "actor_id", *NAME_COLUMNS)
    )


def versatile_directors(
    spark: SparkSession, lake: Lake, *, at_least: int = 3
) -> DataFrame:
    """Return the directors who have worked in `at_least` or more distinct genres."""
    films = FilmTables(spark, lake)
    counts_df = _count_genres_per_person(films, films.directing, "director_id")
    names_df = films.directors.select("director_id", *NAME_COLUMNS)
    directors_df = skew_join(names_df, counts_df, "director_id", "left").fillna(
        {"genre_count": 0}
    )
    return directors_df.filter(F.col("genre_count") >= at_least).distinct()


def most_versatile_actor(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the actor who has appeared in the most distinct genres."""
    films = FilmTables(spark, lake)
    counts_df = _count_genres_per_person(films, films.cast, "actor_id")
    actors_df = skew_join(
        films.actors.select("actor_id", *NAME_COLUMNS), counts_df, "actor_id"
    )
    return top_row(actors_df, desc_order("genre_count", "actor_id", *NAME_COLUMNS))


def _count_genres_per_person(
    films: FilmTables, credits_df: DataFrame, person_key: str
) -> DataFrame:
    """Count distinct genres as `genre_count` for each person credited on a tagged movie."""
    genre_credits_df = skew_join(credits_df, films.genre_tags.distinct(), "movie_id")
    return genre_credits_df.groupBy(person_key).agg(
        F.count_distinct("genre").alias("genre_count")
    )


def _get_actor_genres(films: FilmTables, genres: Sequence[str]) -> DataFrame:
    """Return the distinct `(actor_id, genre)` pairs for the given genres, including null ids."""
    if not genres:
        raise ValueError("Choose at least one genre")
    tags_df = films.genre_tags.filter(F.col("genre").isin(*genres)).distinct()
    return (
        skew_join(films.cast, tags_df, "movie_id")
        .select("actor_id", "genre")
        .distinct()
    )
