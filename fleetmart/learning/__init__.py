"""Forecasts, risk scores and usage clusters, trained with Spark MLlib."""
