"""Predict which tables a question needs, the first step in planning a query."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.sql_text import extract_identifiers
from cinelake.learning.features import (
    PREDICTION_DECIMALS,
    is_held_out,
    with_features,
    words,
)
from cinelake.sources.tables import FILM_TABLES, Lake, load

NUM_FEATURES = 2**14
SMOOTHING = 0.05


class TableModel:
    """Naive Bayes classifier from a question's words to the set of tables its gold SQL references.

    Tables co-occur, so each table set is one class (label powerset), and a table's probability is
    the sum over the sets that contain it. One pass over the data therefore covers every table.
    This suits small catalogs, since n tables can form 2**n sets.
    """

    def __init__(self, train_df: DataFrame, tables: Sequence[str] = FILM_TABLES):
        """Train on a DataFrame with `question` and `gold_sql` columns."""
        self._tables = list(tables)
        table_set = F.array_intersect(
            F.lit(self._tables), extract_identifiers("gold_sql")
        )
        examples_df = train_df.select(
            "question", F.array_join(table_set, " ").alias("table_set")
        )
        self._sets = sorted(
            row[0] for row in examples_df.select("table_set").distinct().collect()
        )
        self._bayes = None
        if self._sets:
            label = F.array_position(F.lit(self._sets), F.col("table_set")) - 1
            self._bayes = NaiveBayes(
                smoothing=SMOOTHING, probabilityCol="_chances"
            ).fit(_featurize(examples_df.withColumn("label", label)))

    def predict(self, questions_df: DataFrame) -> DataFrame:
        """Return one row per input row and `table_name`, with the `probability` it is needed."""
        scored_df = questions_df
        if self._bayes is not None:
            scored_df = self._bayes.transform(_featurize(questions_df))
            scored_df = scored_df.withColumn("_chances", vector_to_array("_chances"))
        probabilities = [
            F.struct(
                F.lit(table).alias("table_name"),
                self._chance(table).alias("probability"),
            )
            for table in self._tables
        ]
        return scored_df.select(
            *questions_df.columns, F.inline(F.array(*probabilities))
        )

    def _chance(self, table: str) -> Column:
        if self._bayes is None:
            return F.lit(0.5)
        class_indices = [
            i for i, table_set in enumerate(self._sets) if table in table_set.split()
        ]
        probability = sum((F.col("_chances")[i] for i in class_indices), F.lit(0.0))
        return F.round(probability, PREDICTION_DECIMALS)


def _featurize(questions_df: DataFrame) -> DataFrame:
    return with_features(questions_df, words("question"), NUM_FEATURES)


def predict_question_tables(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the `needed` label and predicted probability per graded log line and film table."""
    labeled_df = (
        load(spark, lake, "run_log")
        .dropna(subset=["question", "gold_sql", "is_correct"])
        .select(
            "line_id", "question", "gold_sql", is_held_out("run_id").alias("held_out")
        )
    )
    model = TableModel(labeled_df.filter(~F.col("held_out")))
    predictions_df = model.predict(
        labeled_df.withColumn("named", extract_identifiers("gold_sql"))
    )
    is_needed = F.array_contains("named", F.col("table_name"))
    return predictions_df.select(
        "line_id", "table_name", is_needed.alias("needed"), "held_out", "probability"
    )
