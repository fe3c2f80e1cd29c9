"""Spark ML models trained on the catalog and the logs.

Each job holds out the runs or movies whose id is divisible by five, trains on the rest and scores
all rows, so its output includes a test set for evaluation.
"""
