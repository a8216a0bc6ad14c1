"""parcelflow: last-mile delivery analytics on Spark.

Every operator takes and returns DataFrames and is built from Spark SQL
expressions, windows, aggregates and joins, so Catalyst plans it and the work
spreads over the cluster. Sub-packages:

- ``sources``: declared-schema readers and CSV sinks.
- ``functions``: column expressions (durations, rounding, label cleanup).
- ``operators``: reusable DataFrame -> DataFrame steps (cleaning, statistics,
  quantiles, sampling, routing, models).
- ``plans``: the jobs users run, each as a function of (spark, data_dir).
- ``streaming``: Structured Streaming jobs over the delivery feed.
"""

__version__ = "0.1.0"
