"""tickmart: price-and-volume bar analytics on Spark.

The library turns landed price bars, raw bronze lines, provider responses and
trade prints into deduplicated silver bars, per-symbol and per-day marts,
search documents and data-quality reports.  Every operator is a function from
DataFrames to a DataFrame built with the DataFrame API, so Catalyst plans the
work and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
