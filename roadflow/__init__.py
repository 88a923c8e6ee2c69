"""Road-traffic congestion analytics on Spark.

The package is layered; each layer depends only on those listed above it:

- ``functions``: column expressions.
- ``operators``: storage-agnostic DataFrame transformations.
- ``sources``: saved documents, topics, stores and Parquet tables.
- ``models``: forecasting and clustering models trained on congestion windows.
- ``jobs`` and ``streaming``: batch and streaming jobs with configurable sources and sinks.
- ``plans``: named queries that run the above over one dataset folder.

Importing a module does not start Spark; the caller passes in the ``SparkSession``.
"""

__version__ = "0.1.0"
