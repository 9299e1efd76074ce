"""Footfall: web and app event analytics on Apache Spark.

Nested event exports (raw) are flattened into a date-partitioned table (curated), from which five
marts, data-quality checks, reports, live tables and models are built.
"""

__version__ = "0.1.0"
