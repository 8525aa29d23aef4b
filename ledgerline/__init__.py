"""ledgerline: order and order-line analytics on Apache Spark.

Every job is a lazy function from DataFrames to a DataFrame, so Spark's
optimizer sees the whole plan: filters reach the Parquet/ORC scans, unused
columns are pruned, and joins and aggregates are planned by Catalyst and
re-planned at run time by adaptive query execution.  I/O sits at the edges
(``ledgerline.sources``); the ``ledgerline.plans`` modules hold the reports,
audits, feed validation and table maintenance jobs; ``ledgerline.streaming``
keeps the same results current while rows arrive.
"""

__version__ = "0.1.0"
