"""Spark-native analytics for camera detection events.

Detections (items seen by cameras at known locations) are enriched with the
current location name, ranked, reconciled against broker-delivered copies and
written to Parquet.  Every operator is a plain function over DataFrames, lazy,
planned by Catalyst and run by the caller's SparkSession.
"""

__all__ = ["schemas", "operators", "sources", "functions", "plans", "streaming"]
