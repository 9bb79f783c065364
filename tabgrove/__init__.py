"""Tabular feature engineering and random-forest classification on Apache Spark."""

__version__ = "0.1.0"
