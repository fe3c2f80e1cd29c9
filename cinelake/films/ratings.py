"""Rating queries by movie, year, genre and director. `rank` holds the rating: higher is better.

Single-precision ratings sum exactly in double precision, so rounding errors do not break ties
between equal averages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.films.tables import NAME_COLUMNS, FilmTables, cast_rating
from cinelake.operators.joins import semi_join, anti_join, skew_join
from cinelake.operators.ranking import desc_order, top_n, asc_order, top_row, with_rank
from cinelake.sources.tables import Lake, load


def best_rated_movies(spark: SparkSession, lake: Lake, *, length: int = 3) -> DataFrame:
    """Return the highest-rated movies."""
    movies = load(spark, lake, "movies").select("id", "name", "rank")
    return top_n(movies, desc_order("rank", "id", "name"), length)


def worst_rated_movies(
    spark: SparkSession, lake: Lake, *, length: int = 5
) -> DataFrame:
    """Return the lowest-rated movies, excluding null ratings."""
    movies = _filter_rated(load(spark, lake, "movies")).select("id", "name", "rank")
    return top_n(movies, asc_order("rank", "id", "name"), length)


def best_rated_in_genre(
    spark: SparkSession, lake: Lake, *, genre: str = "Action", length: int = 10
) -> DataFrame:
    """Return the highest-rated movies in a genre, ignoring duplicate movie rows and tags."""
    films = FilmTables(spark, lake)
    rated_movies = _filter_rated(films.movies).select("movie_id", "name", "rank")
    movies = semi_join(rated_movies, films.tagged(genre), "movie_id").distinct()
    return top_n(movies, desc_order("rank", "movie_id", "name"), length)


def movies_above_baseline_year(
    spark: SparkSession, lake: Lake, *, year: int = 2000, baseline_year: int = 1995
) -> DataFrame:
    """Return movies from `year` rated above the average for `baseline_year`."""
    movies = load(spark, lake, "movies")
    baseline = movies.filter(F.col("year") == baseline_year).agg(F.avg("rank")).scalar()
    above_baseline = movies.filter((F.col("year") == year) & (F.col("rank") > baseline))
    return above_baseline.select("id", "name", "rank")


def best_years(spark: SparkSession, lake: Lake, *, length: int = 10) -> DataFrame:
    """Return the years with the highest average rating. Null years are ranked as one group."""
    years = _avg_rating_per_year(load(spark, lake, "movies"))
    return top_n(years, desc_order("avg_rank", "year"), length)


def high_rated_years(
    spark: SparkSession, lake: Lake, *, above: float = 7.0
) -> DataFrame:
    """Rank the non-null years whose average rating exceeds the threshold, highest first."""
    movies = _filter_rated(load(spark, lake, "movies")).filter(
        F.col("year").isNotNull()
    )
    years = _avg_rating_per_year(movies).filter(F.col("avg_rank") > above)
    return with_rank(years, desc_order("avg_rank", "year")).select(
        "year", "avg_rank", "place"
    )


def years_all_rated_high(
    spark: SparkSession, lake: Lake, *, above: float = 7.0
) -> DataFrame:
    """Return years with at least one rated movie and a minimum rating above the threshold."""
    years = (
        load(spark, lake, "movies").groupBy("year").agg(F.min("rank").alias("worst"))
    )
    return years.filter(F.col("worst") > cast_rating(above)).select("year")


def genre_mean_rating(
    spark: SparkSession, lake: Lake, *, genre: str = "Drama"
) -> DataFrame:
    """Return one row with the genre's rating count and average rating."""
    films = FilmTables(spark, lake)
    tags = skew_join(
        films.tagged(genre),
        _sum_ratings_per_movie(_filter_rated(films.movies)),
        "movie_id",
    )
    return tags.agg(
        F.coalesce(F.sum("ratings"), F.lit(0)).alias("rated"),
        _weighted_avg_rating().alias("avg_rating"),
    )


def best_genre(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the genre with the highest average rating."""
    films = FilmTables(spark, lake)
    return top_row(
        _avg_rating_by_key(films.genre_tags, "genre", films.movies),
        desc_order("avg_rank", "genre"),
    )


def genres_above_baseline(
    spark: SparkSession, lake: Lake, *, baseline_genre: str = "Action"
) -> DataFrame:
    """Return genres with a higher average rating than `baseline_genre`."""
    films = FilmTables(spark, lake)
    genres = _avg_rating_by_key(films.genre_tags, "genre", _filter_rated(films.movies))
    # Conditional aggregation reuses the join; a filter would be pushed down and force a second one.
    baseline = genres.agg(
        F.max(F.when(F.col("genre") == baseline_genre, F.col("avg_rank")))
    )
    return genres.filter(F.col("avg_rank") > baseline.scalar())


def best_director(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the director whose rated movies have the highest average rating."""
    films = FilmTables(spark, lake)
    avg_ratings = _avg_rating_by_key(
        films.directing, "director_id", _filter_rated(films.movies)
    )
    directors = skew_join(
        films.directors.select("director_id", *NAME_COLUMNS), avg_ratings, "director_id"
    )
    return top_row(directors, desc_order("avg_rank", "director_id", *NAME_COLUMNS))


def directors_without_low_ratings(
    spark: SparkSession, lake: Lake, *, below: float = 6.0
) -> DataFrame:
    """Return directors with no movie rated below the threshold, including those with no ratings."""
    films = FilmTables(spark, lake)
    low_rated_movies = films.movies.filter(F.col("rank") < cast_rating(below))
    low_rated_credits = semi_join(films.directing, low_rated_movies, "movie_id")
    return anti_join(
        films.directors.select("director_id", *NAME_COLUMNS),
        low_rated_credits,
        "director_id",
    )


def _filter_rated(movies: DataFrame) -> DataFrame:
    return movies.filter(F.col("rank").isNotNull())


def _avg_rating_per_year(movies: DataFrame) -> DataFrame:
    return movies.groupBy("year").agg(F.avg("rank").alias("avg_rank"))


def _sum_ratings_per_movie(movies: DataFrame) -> DataFrame:
    """Pre-aggregate rating count and sum per movie ID, preserving each row's weight in averages."""
    return movies.groupBy("movie_id").agg(
        F.count("rank").alias("ratings"), F.sum("rank").alias("rating_sum")
    )


def _weighted_avg_rating() -> Column:
    return F.try_divide(F.sum("rating_sum"), F.sum("ratings"))


def _avg_rating_by_key(bridge: DataFrame, key: str, movies: DataFrame) -> DataFrame:
    """Join a bridge table to movie ratings and compute `avg_rank` per `key`."""
    joined = skew_join(bridge, _sum_ratings_per_movie(movies), "movie_id")
    return joined.groupBy(key).agg(_weighted_avg_rating().alias("avg_rank"))
