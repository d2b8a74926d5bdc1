"""martcraft: a star-schema analytics engine for marketplace order data on Apache Spark.

Raw buyer, seller, product, order, line, payment and review tables are staged with
declared types, modelled into four dimensions and four facts, checked with declarative
data rules, stored as tables or Parquet snapshots, and summarised into the revenue,
category, geography, delivery and seller reports of two dashboard pages.  Every
operator is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans it and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
