"""Film table accessors with consistent join keys, plus common projections and filters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.tables import Lake, load

NAME_COLUMNS = ("first_name", "last_name")


@dataclass(frozen=True)
class FilmTables:
    """Film tables with `id` renamed to its join key: `movie_id`, `actor_id` or `director_id`."""

    spark: SparkSession
    lake: Lake

    @property
    def movies(self) -> DataFrame:
        return load(self.spark, self.lake, "movies").withColumnRenamed("id", "movie_id")

    @property
    def actors(self) -> DataFrame:
        return load(self.spark, self.lake, "actors").withColumnRenamed("id", "actor_id")

    @property
    def directors(self) -> DataFrame:
        return load(self.spark, self.lake, "directors").withColumnRenamed(
            "id", "director_id"
        )

    @property
    def genre_tags(self) -> DataFrame:
        return load(self.spark, self.lake, "movies_genres")

    @property
    def directing(self) -> DataFrame:
        return load(self.spark, self.lake, "movies_directors")

    @property
    def roles(self) -> DataFrame:
        return load(self.spark, self.lake, "cast_roles")

    @property
    def cast(self) -> DataFrame:
        """Actor-movie pairs, without the wide `role` column."""
        return self.roles.select("actor_id", "movie_id")

    @property
    def genre_sets(self) -> DataFrame:
        """One row per tagged movie, with a sorted array of its distinct non-null `genres`."""
        genres = F.sort_array(F.collect_set("genre"))
        return self.genre_tags.groupBy("movie_id").agg(genres.alias("genres"))

    def tagged(self, genre: str) -> DataFrame:
        """Return the `movie_id` of each tag with the given genre."""
        return self.genre_tags.filter(F.col("genre") == genre).select("movie_id")


def matches_name(first_name: str, last_name: str) -> Column:
    return (F.col("first_name") == first_name) & (F.col("last_name") == last_name)


def cast_rating(value: float) -> Column:
    """Cast a literal to single precision so values like 9.9 compare equal to stored ratings."""
    return F.lit(value).cast("float")
