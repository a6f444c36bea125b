"""tarmac: Spark-native preparation, modelling and evaluation of airline
on-time data.

Subpackages:

- ``tarmac.sources``: Parquet tables, storage zones, CSV exports, zipped archives, models.
- ``tarmac.operators``: schema-generic DataFrame operators.
- ``tarmac.functions``: column expressions.
- ``tarmac.plans``: ready-made jobs over the on-time tables, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
- ``tarmac.streaming``: Structured Streaming jobs over arriving deliveries.
"""

__version__ = "0.1.0"
