"""Predict whether a candidate query is correct, for live questions that have no gold SQL."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.sql_text import mask_literals
from cinelake.functions.text import null_to_empty
from cinelake.learning.features import (
    PREDICTION_DECIMALS,
    fit_and_reload,
    is_held_out,
    with_features,
    words,
)
from cinelake.sources.tables import Lake, load
from cinelake.sources.workspace import materialize

NUM_FEATURES = 2**15
RIDGE_PENALTY = 0.001
MAX_ITERATIONS = 20


class VerdictModel:
    """Logistic regression on the words of a `question` and its normalized `pred_sql`."""

    def __init__(self, train_df: DataFrame):
        """Train on rows labeled with `is_correct`. Duplicate rows become one weighted example."""
        label = F.col("is_correct").cast("double").alias("label")
        weighted_df = train_df.groupBy("question", "pred_sql", label).count()
        examples_df = materialize(
            _featurize(weighted_df).select("features", "label", "count")
        )
        labels = [row.label for row in examples_df.select("label").distinct().collect()]
        self._fallback = sum(labels) / len(labels) if labels else 0.5
        self._regression = None
        if len(labels) == 2:
            regression = LogisticRegression(
                weightCol="count",
                regParam=RIDGE_PENALTY,
                standardization=False,
                maxIter=MAX_ITERATIONS,
            )
            self._regression = fit_and_reload(regression, examples_df)

    def predict(self, candidates_df: DataFrame) -> DataFrame:
        """Add each candidate's `probability` of being correct."""
        if self._regression is None:
            return candidates_df.withColumn("probability", F.lit(self._fallback))
        probability = F.round(vector_to_array("probability")[1], PREDICTION_DECIMALS)
        scored_df = self._regression.transform(_featurize(candidates_df))
        return scored_df.select(
            *candidates_df.columns, probability.alias("probability")
        )


def _featurize(candidates_df: DataFrame) -> DataFrame:
    """Hash the SQL tokens, the full normalized SQL and the question's words into features.

    The SQL is uppercased to distinguish its tokens from the lowercase question words.
    """
    normalized_sql = F.regexp_replace(
        F.upper(mask_literals(null_to_empty("pred_sql"))), r"[\s;]+", " "
    )
    tokens = F.concat(F.split("_shape", " "), F.array("_shape"), words("question"))
    return with_features(
        candidates_df.withColumn("_shape", F.trim(normalized_sql)), tokens, NUM_FEATURES
    )


def predict_candidate_correct(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the predicted probability that each graded log line's SQL is correct."""
    labeled_df = (
        load(spark, lake, "run_log")
        .dropna(subset="is_correct")
        .withColumn("held_out", is_held_out("run_id"))
    )
    model = VerdictModel(labeled_df.filter(~F.col("held_out")))
    return model.predict(labeled_df).select("line_id", "held_out", "probability")
