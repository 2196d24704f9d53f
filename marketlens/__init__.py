"""marketlens: market-data analytics on Spark.

Every operator is a function from DataFrames to a DataFrame, keyed by
``(provider, product_id)`` so that all products are processed at once.
Sub-packages:

* ``functions``  column expressions (tolerant number parsing, formatting, hashing)
* ``sources``    readers and writers for tables, bucket objects and stored datasets
* ``operators``  the transforms: candles, indicators, ingest, features, metrics,
                 models, insights, search and task dispatch
* ``plans``      whole jobs over a data directory, each a function of
                 ``(spark, data_dir)`` returning a DataFrame
* ``streaming``  the same jobs run as Structured Streaming queries
"""

__version__ = "0.1.0"
