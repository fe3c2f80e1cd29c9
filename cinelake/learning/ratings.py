"""Predict ratings for the many unrated movies."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.films.tables import FilmTables
from cinelake.functions.measures import decade
from cinelake.learning.features import (
    PREDICTION_DECIMALS,
    fit_and_reload,
    is_held_out,
    with_features,
)
from cinelake.operators.joins import skew_join
from cinelake.sources.tables import Lake
from cinelake.sources.workspace import materialize, materialize_and_count

LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0

# Small enough for the normal equation solver, which needs only one pass over the data.
NUM_FEATURES = 512
RIDGE_PENALTY = 0.001

# Pseudo-count of zero-residual movies, which shrinks each director's effect towards zero.
DIRECTOR_PRIOR_WEIGHT = 2.0


def predict_movie_rating(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each movie's known rating and a prediction from its year, genres and directors.

    Ridge regression on decade and genres gives a baseline. There are too many directors to use as
    features, so their effects are computed in a separate table: the mean residual of their rated
    movies, shrunk towards zero for small samples. Each movie adds its directors' mean effect.
    """
    films = FilmTables(spark, lake)
    feature_tokens = F.array_append(
        F.coalesce("genres", F.array()),
        F.concat_ws(" ", F.lit("decade"), decade(F.col("year"))),
    )
    movies_df = materialize(
        films.movies.dropna(subset="movie_id")
        .groupBy("movie_id")
        .agg(F.avg("rank").alias("known_rank"), F.max("year").alias("year"))
        .join(films.genre_sets, "movie_id", "left")
        .withColumn("held_out", is_held_out("movie_id"))
        .select("movie_id", "known_rank", "held_out", feature_tokens.alias("kind"))
    )
    movies_df = skew_join(movies_df, _fit_baselines(movies_df), "kind")
    prediction = F.col("baseline") + F.coalesce("effect", F.lit(0.0))
    clamped_prediction = F.least(
        F.greatest(prediction, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
    )
    return movies_df.join(
        _compute_director_effects(movies_df, films.directing), "movie_id", "left"
    ).select(
        "movie_id",
        "known_rank",
        "held_out",
        F.round(clamped_prediction, PREDICTION_DECIMALS).alias("predicted_rank"),
    )


def _is_training_example() -> Column:
    return F.col("known_rank").isNotNull() & ~F.col("held_out")


def _fit_baselines(movies_df: DataFrame) -> DataFrame:
    """Fit a `baseline` rating for each `kind`, a combination of genres and decade.

    Fitting group means weighted by example count is equivalent to fitting the individual examples.
    """
    train_rating = F.when(_is_training_example(), F.col("known_rank"))
    groups_df = movies_df.groupBy("kind").agg(
        F.avg(train_rating).alias("label"), F.count(train_rating).alias("weight")
    )
    groups_df, rated_group_count = materialize_and_count(
        groups_df, where=F.col("weight") > 0
    )
    if not rated_group_count:
        return groups_df.select(
            "kind", F.lit((LOWEST_RATING + HIGHEST_RATING) / 2).alias("baseline")
        )
    groups_df = with_features(groups_df, F.col("kind"), NUM_FEATURES)
    regression = LinearRegression(
        weightCol="weight",
        solver="normal",
        regParam=RIDGE_PENALTY,
        standardization=False,
    )
    model = fit_and_reload(regression, groups_df.filter(F.col("weight") > 0))
    return model.transform(groups_df).select(
        "kind", F.col("prediction").alias("baseline")
    )


def _compute_director_effects(
    movies_df: DataFrame, directing_df: DataFrame
) -> DataFrame:
    """Compute each movie's mean director `effect`, ignoring directors with no training examples."""
    credits_df = directing_df.dropna()
    residuals_df = movies_df.filter(_is_training_example()).select(
        "movie_id", (F.col("known_rank") - F.col("baseline")).alias("residual")
    )
    director_effects_df = (
        skew_join(credits_df, residuals_df, "movie_id")
        .distinct()
        .groupBy("director_id")
        .agg(
            (F.sum("residual") / (F.count("*") + DIRECTOR_PRIOR_WEIGHT)).alias("effect")
        )
    )
    credit_effects_df = skew_join(credits_df, director_effects_df, "director_id")
    return credit_effects_df.groupBy("movie_id").agg(F.avg("effect").alias("effect"))
