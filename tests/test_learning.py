import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cinelake.learning.needed_tables import predict_question_tables
from cinelake.learning.ratings import predict_movie_rating
from cinelake.learning.verdicts import predict_candidate_correct
from cinelake.sources.tables import FILM_TABLES, film_locations, load
from tests.support import assert_matches_sql, collect_sorted


def error_ratio(predictions, baseline, labels):
    return ((predictions - labels) ** 2).mean() / ((baseline - labels) ** 2).mean()


def test_verdict_predictions_beat_base_rate_on_holdout_runs(spark, lake):
    labels = load(spark, lake, "run_log").select(
        "line_id", F.col("is_correct").cast("double")
    )
    scored = predict_candidate_correct(spark, lake).join(labels, "line_id").toPandas()
    holdout = scored[scored.held_out]
    base_rate = scored[~scored.held_out].is_correct.mean()
    assert len(holdout) >= 300
    assert error_ratio(holdout.probability, base_rate, holdout.is_correct) <= 0.6


def test_table_predictions_beat_base_rates_on_holdout_runs(spark, lake):
    scored = predict_question_tables(spark, lake).toPandas()
    holdout = scored[scored.held_out]
    base_rates = scored[~scored.held_out].groupby("table_name").needed.mean()
    assert (
        error_ratio(
            holdout.probability, holdout.table_name.map(base_rates), holdout.needed
        )
        <= 0.1
    )


def test_rating_predictions_beat_mean_baseline_on_holdout_movies(spark, lake):
    scored = predict_movie_rating(spark, lake).dropna().toPandas()
    holdout = scored[scored.held_out]
    train_mean = scored[~scored.held_out].known_rank.mean()
    assert len(holdout) >= 300
    assert error_ratio(holdout.predicted_rank, train_mean, holdout.known_rank) <= 0.85


def overwrite_holdout_values(df, id_column, column, value):
    is_holdout = F.col(id_column) % 5 == 0
    replacement = F.when(is_holdout & F.col(column).isNotNull(), value).otherwise(
        F.col(column)
    )
    return df.withColumn(column, replacement)


@pytest.mark.parametrize(
    "job, table, id_column, column, value",
    [
        (predict_candidate_correct, "run_log", "run_id", "is_correct", False),
        (
            predict_question_tables,
            "run_log",
            "run_id",
            "gold_sql",
            "SELECT * FROM directors",
        ),
        (predict_movie_rating, "movies", "id", "rank", 1.0),
    ],
)
def test_no_holdout_label_leakage(spark, lake, job, table, id_column, column, value):
    modified_df = overwrite_holdout_values(
        load(spark, lake, table), id_column, column, value
    )
    before = job(spark, lake)
    after = job(spark, film_locations(lake) | {table: modified_df})
    label_columns = ("needed", "known_rank")
    assert collect_sorted(before.drop(*label_columns)) == collect_sorted(
        after.drop(*label_columns)
    )


@pytest.fixture(params=["messy_lake", "empty_lake"])
def odd_lake(request):
    return request.getfixturevalue(request.param)


def test_every_graded_line_has_probability_determined_by_question_and_sql(
    spark, odd_lake
):
    predictions = predict_candidate_correct(spark, odd_lake)
    assert_matches_sql(
        predictions.filter("probability BETWEEN 0 AND 1").drop("probability"),
        odd_lake,
        "SELECT line_id, run_id % 5 = 0 AS held_out FROM run_log WHERE is_correct IS NOT NULL",
    )
    joined_df = predictions.join(load(spark, odd_lake, "run_log"), "line_id").fillna("")
    counts_df = joined_df.groupBy("question", "pred_sql").agg(
        F.count_distinct("probability").alias("n")
    )
    assert counts_df.filter("n > 1").isEmpty()


def test_every_labeled_line_has_probability_for_every_table(spark, odd_lake):
    predictions = predict_question_tables(spark, odd_lake)
    assert_matches_sql(
        predictions.filter("probability BETWEEN 0 AND 1").drop("probability"),
        odd_lake,
        rf"""
        SELECT
            line_id,
            table_name,
            regexp_matches(gold_sql, '\b' || table_name || '\b') AS needed,
            run_id % 5 = 0 AS held_out
        FROM run_log, unnest({list(FILM_TABLES)}) AS names(table_name)
        WHERE question IS NOT NULL AND gold_sql IS NOT NULL AND is_correct IS NOT NULL
        """,
    )


def test_every_movie_has_predicted_rating_in_valid_range(shuffling_spark, odd_lake):
    predictions = predict_movie_rating(shuffling_spark, odd_lake)
    assert_matches_sql(
        predictions.filter("predicted_rank BETWEEN 1 AND 10").drop("predicted_rank"),
        odd_lake,
        """
        SELECT id AS movie_id, avg(rank) AS known_rank, id % 5 = 0 AS held_out
        FROM movies WHERE id IS NOT NULL GROUP BY id
        """,
    )


def test_single_class_training_data_predicts_that_class(spark, small_lake):
    log_df = load(spark, small_lake, "run_log").withColumn("is_correct", F.lit(True))
    predictions = predict_candidate_correct(spark, {"run_log": log_df})
    assert collect_sorted(predictions.select("probability").distinct()) == [(1.0,)]


def test_models_work_in_session_with_observed_metrics(spark, small_lake):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    assert predict_candidate_correct(session, small_lake).collect()
