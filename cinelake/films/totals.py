"""Catalog summary statistics: overall, per year and per genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.films.tables import FilmTables
from cinelake.functions.measures import decade
from cinelake.operators.joins import skew_join
from cinelake.operators.ranking import desc_order, top_n, asc_order, with_rank
from cinelake.sources.tables import Lake, load

# 2**14 HyperLogLog registers give a standard error of 0.8%. Small sets are counted exactly.
SKETCH_PRECISION = 14


def catalog_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return one row of movie, cast, director, male actor and genre counts, plus min movie ID."""
    films = FilmTables(spark, lake)
    movie_stats = films.movies.agg(
        F.count("*").alias("movie_rows"), F.min("movie_id").alias("smallest_movie_id")
    )
    return movie_stats.select(
        "movie_rows",
        films.roles.agg(F.count("*")).scalar().alias("cast_rows"),
        films.directors.agg(F.count("director_id")).scalar().alias("director_ids"),
        films.actors.filter(F.col("gender") == "M")
        .agg(F.count("*"))
        .scalar()
        .alias("male_actors"),
        films.genre_tags.agg(F.count_distinct("genre")).scalar().alias("genres"),
        "smallest_movie_id",
    )


def rating_coverage(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count rated and unrated movie rows and compute the percentage rated."""
    rated_count = F.count("rank")
    row_count = F.count("*")
    return load(spark, lake, "movies").agg(
        rated_count.alias("rated"),
        (row_count - rated_count).alias("unrated"),
        F.try_divide(rated_count * 100, row_count).alias("percent_rated"),
    )


def repeated_titles(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count duplicated titles and their total rows. Null titles are grouped as one title."""
    duplicates = (
        load(spark, lake, "movies").groupBy("name").count().filter(F.col("count") > 1)
    )
    return duplicates.agg(
        F.count("*").alias("titles"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("movie_rows"),
    )


def release_years(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rank distinct release years in descending order, with nulls last."""
    return with_rank(
        load(spark, lake, "movies").select("year").distinct(), desc_order("year")
    )


def movies_per_year(
    spark: SparkSession, lake: Lake, *, busy_above: int = 1000
) -> DataFrame:
    """Count movies with a non-null ID per year and flag counts that exceed `busy_above`."""
    counts = (
        load(spark, lake, "movies")
        .groupBy("year")
        .agg(F.count("id").alias("movie_count"))
    )
    return counts.withColumn("is_busy", F.col("movie_count") > busy_above)


def oldest_and_newest_movies(
    spark: SparkSession, lake: Lake, *, length: int = 5
) -> DataFrame:
    """Return the oldest and newest movies by release year."""
    movies = load(spark, lake, "movies").select("id", "name", "year")
    movies_with_year = movies.filter(F.col("year").isNotNull())
    oldest = top_n(movies_with_year, asc_order("year", "id", "name"), length)
    newest = top_n(movies, desc_order("year", "id", "name"), length)
    return oldest.select(F.lit("oldest").alias("list_name"), "*").union(
        newest.select(F.lit("newest"), "*")
    )


def movies_per_genre(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count tags and non-null movie IDs per genre, ranked by descending tag count."""
    counts = (
        load(spark, lake, "movies_genres")
        .groupBy("genre")
        .agg(F.count("*").alias("link_rows"), F.count("movie_id").alias("total_movies"))
    )
    return with_rank(counts, desc_order("link_rows", "genre")).select(
        *counts.columns, "place"
    )


def genre_sizes_in_year(
    spark: SparkSession, lake: Lake, *, year: int = 2000
) -> DataFrame:
    """Count movies per genre in `year` and flag genres above that year's average count."""
    films = FilmTables(spark, lake)
    rows_per_movie = (
        films.movies.filter(F.col("year") == year).groupBy("movie_id").count()
    )
    counts = (
        skew_join(films.genre_tags, rows_per_movie, "movie_id")
        .groupBy("genre")
        .agg(F.sum("count").alias("movie_count"))
    )
    avg_count = counts.agg(F.avg("movie_count")).scalar()
    return counts.withColumn("above_mean", F.col("movie_count") > avg_count)


def approx_actors_per_genre(spark: SparkSession, lake: Lake) -> DataFrame:
    """Estimate the distinct actor count per genre and decade to within a few percent.

    Each movie's cast is pre-aggregated into a HyperLogLog sketch before joining, and sketches are
    merged per genre and decade. This avoids fanning out cast rows across a movie's genres.
    """
    films = FilmTables(spark, lake)
    cast_sketches = (
        films.cast.dropna()
        .groupBy("movie_id")
        .agg(F.hll_sketch_agg("actor_id", SKETCH_PRECISION).alias("actors"))
    )
    decades = films.movies.groupBy("movie_id").agg(
        F.collect_set(decade(F.col("year"))).alias("decades")
    )
    return (
        cast_sketches.join(decades, "movie_id")
        .join(films.genre_sets, "movie_id")
        .withColumn("genre", F.explode("genres"))
        .withColumn("decade", F.explode("decades"))
        .groupBy("genre", "decade")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("actors")).alias("actor_estimate"))
    )
