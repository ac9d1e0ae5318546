"""Spark-native analytics for prediction-market event data.

The package ingests event JSON from a polled feed and a message topic, lands
it as raw documents, cleans and curates it into a typed table, loads that table
by full refresh or upsert, and reports on categories, volume, event status,
data quality and pipeline health.  Every operator is a function from
DataFrames to a DataFrame built on Spark's own expressions, so Catalyst plans
the whole chain and the same code runs in batch and in Structured Streaming.
"""

from marketlens.session import prepare

__all__ = ["prepare"]
