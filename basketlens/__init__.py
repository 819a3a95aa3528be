"""Retail customer analytics on Spark.

The package turns raw customer snapshot extracts and order lines into a
cleaned analysis table, a star schema, statistical tests, customer segments,
warehouse reports and dashboard datasets.  Every job is a DataFrame
transformation that Spark plans, partitions and shuffles; only bounded
summaries (a handful of quantile edges, per-table counts) ever reach the
Spark driver.

Layout:

* ``sources``   reading tables, raw CSV deliveries and writing extracts
* ``functions`` column-level helpers: rounding, bands, lookups, p-values
* ``operators`` reusable DataFrame operators (snapshot merge, cleaning,
                  star schema, ordering, statistics, segmentation, measures)
* ``plans``     the named jobs, each a function ``(spark, data_dir)``
* ``streaming`` Structured Streaming loaders for order lines and extracts
"""

__version__ = "0.1.0"
