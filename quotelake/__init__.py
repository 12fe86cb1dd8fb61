"""Spark-native loading of hourly stock-quote snapshots.

Raw quotes arrive as a flat feed or as JSON API responses. The package cleans
them, derives two price measures, stamps each load with its lineage, reports
band breaches and summary statistics, and stores the result in an hourly
partitioned table by appending, replacing whole hours or upserting by key,
either in batch or incrementally with Structured Streaming.

Every transformation is a DataFrame-to-DataFrame or Column-to-Column function,
so the whole load is one lazy Catalyst plan.
"""

__version__ = "0.1.0"
