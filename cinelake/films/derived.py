"""Columns and tables derived from the film tables for downstream queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.films.tables import NAME_COLUMNS, FilmTables
from cinelake.functions.measures import decade
from cinelake.functions.text import full_name
from cinelake.operators.joins import skew_join
from cinelake.sources.stored_tables import SnapshotTable
from cinelake.sources.tables import Lake, load
from cinelake.sources.workspace import work_folder

WEIGHT_KEY = ["director_id", "genre"]


def people_full_names(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the full name for every actor and director row."""
    actors_df, directors_df = (
        load(spark, lake, table).select(
            F.lit(kind).alias("kind"), "id", full_name(*NAME_COLUMNS).alias("full_name")
        )
        for kind, table in (("actor", "actors"), ("director", "directors"))
    )
    return actors_df.union(directors_df)


def movie_summary_table(
    spark: SparkSession, lake: Lake, *, table_path: str | None = None
) -> DataFrame:
    """Write and return one row per movie with its genres, actor count and director count.

    The table is partitioned by decade and overwritten on each run. `table_path` defaults to a
    new work directory.
    """
    table = SnapshotTable(spark, table_path or work_folder(spark, "movie-summary"))
    # Data is skewed to recent decades. Rebalance: one file per small decade, many tasks per large.
    summary_df = summarize_movies(FilmTables(spark, lake)).hint("rebalance", "decade")
    table.replace(summary_df, partition_by=["decade"])
    return table.read()


def summarize_movies(films: FilmTables) -> DataFrame:
    """Build the movie summary, reducing each input to one row per movie to avoid join skew."""
    actor_counts_df = films.cast.groupBy("movie_id").agg(
        F.count_distinct("actor_id").alias("actor_count")
    )
    director_counts_df = films.directing.groupBy("movie_id").agg(
        F.count_distinct("director_id").alias("director_count")
    )
    return (
        _deduplicate_movies(films.movies)
        .withColumn("decade", decade(F.col("year")))
        .join(films.genre_sets, "movie_id", "left")
        .join(actor_counts_df, "movie_id", "left")
        .join(director_counts_df, "movie_id", "left")
        .withColumn("genres", F.coalesce("genres", F.array()))
        .fillna({"actor_count": 0, "director_count": 0})
    )


def _deduplicate_movies(movies_df: DataFrame) -> DataFrame:
    """Keep one row per non-null id: highest rating, then latest year, then by name; nulls last."""
    rank = F.col("rank")
    year = F.col("year").cast("long")
    name = F.col("name")
    sort_key = F.struct(rank.isNull(), -rank, year.isNull(), -year, name.isNull(), name)
    return (
        movies_df.filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.min_by(F.struct("name", "year", "rank"), sort_key).alias("row"))
        .select("movie_id", "row.*")
    )


def director_genre_refresh(
    spark: SparkSession, lake: Lake, *, table_path: str | None = None
) -> DataFrame:
    """Upsert recomputed genre shares into the weights table, and return its rows.

    The first run is seeded from `directors_genres`, which is never modified. Existing director and
    genre pairs are updated, new ones inserted and the rest kept, as recorded in `outcome`. The
    shares cover every director, so the whole table is overwritten.
    """
    table = SnapshotTable(spark, table_path or work_folder(spark, "genre-weights"))
    weights_df = (
        table.read() if table.exists() else load(spark, lake, "directors_genres")
    )
    table.replace(
        merge_weights(weights_df, compute_genre_shares(FilmTables(spark, lake)))
    )
    return table.read()


def compute_genre_shares(films: FilmTables) -> DataFrame:
    """Compute `prob`, each genre's share of a director's distinct movies (tagged or not)."""
    credits_df = skew_join(
        films.directing.dropna(), films.genre_sets, "movie_id", "left"
    ).distinct()
    # Append a null genre to every movie, so the null-genre row holds the director's total.
    genres_and_total = F.array_append(
        F.coalesce("genres", F.array()), F.lit(None).cast("string")
    )
    counts_df = (
        credits_df.withColumn("genre", F.explode(genres_and_total))
        .groupBy(WEIGHT_KEY)
        .count()
    )
    total_movies = F.max("count").over(Window.partitionBy("director_id"))
    shares_df = counts_df.select(
        *WEIGHT_KEY, (F.col("count") / total_movies).alias("prob")
    )
    return shares_df.filter(F.col("genre").isNotNull())


def merge_weights(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert weights by director and genre; pairs with no update keep their highest weight."""
    deduplicated_df = (
        existing_df.dropna(subset=WEIGHT_KEY)
        .groupBy(WEIGHT_KEY)
        .agg(F.max("prob").alias("stored_prob"), F.lit(True).alias("is_stored"))
    )
    outcome = (
        F.when(F.col("prob").isNull(), "kept")
        .when(F.col("is_stored"), "updated")
        .otherwise("inserted")
    )
    return deduplicated_df.join(updates_df, WEIGHT_KEY, "full").select(
        *WEIGHT_KEY,
        F.coalesce("prob", "stored_prob").alias("prob"),
        outcome.alias("outcome"),
    )
