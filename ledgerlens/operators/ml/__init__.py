"""Churn, lifetime-value and clustering models on Spark ML."""
