"""Shared model utilities: the holdout split, feature hashing and model fitting."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import null_to_empty
from cinelake.sources.workspace import scratch_folder

HOLDOUT_MODULUS = 5

# Summation order across tasks is nondeterministic, so round off the floating-point noise.
PREDICTION_DECIMALS = 6


def is_held_out(id_column: str) -> Column:
    return F.col(id_column) % HOLDOUT_MODULUS == 0


def words(text: Column | str) -> Column:
    """Tokenize text in any language into lowercase sequences of letters."""
    return F.regexp_extract_all(
        F.lower(null_to_empty(text)), F.lit(r"[\p{L}\p{M}]+"), 0
    )


def with_features(df: DataFrame, tokens: Column, num_features: int) -> DataFrame:
    """Add a binary `features` vector by hashing the tokens into `num_features` buckets.

    Feature hashing needs no vocabulary, so model size is independent of the amount of training text.
    """
    hashing_tf = HashingTF(
        inputCol="_tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df.withColumn("_tokens", tokens)).drop("_tokens")


def fit_and_reload(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit a model, save it to the shared scratch folder and reload it.

    A newly fitted model serializes its training summary, including the session, into every task.
    That fails once an `Observation` has been used on the session. Reloading drops the summary.
    """
    model = estimator.fit(train_df)
    path = scratch_folder(train_df.sparkSession)
    model.save(path)
    return type(model).load(path)
