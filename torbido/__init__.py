"""Predictive analytics on decanter-centrifuge sensor telemetry, built on Spark.

Readings arrive as a table, as raw CSV export lines or as a message stream.
The library cleans and aligns them into one column per sensor, profiles them,
fits and tunes regression models that predict one sensor (clarified-water
turbidity) from the others, and scores tables and live streams with saved
models.  Every step is a ``DataFrame -> DataFrame`` function or an ML pipeline
stage, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
