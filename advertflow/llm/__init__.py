"""Operators for preparing language-model training data on Spark, and their jobs."""
