"""Screen cosmetic product catalogs against a watchlist of restricted ingredients, on Spark.

``formulint.plans`` and ``formulint.streaming`` contain the built-in queries and jobs. They are
composed from ``sources`` (readers and writers), ``operators`` and ``models`` (DataFrame
transformations) and ``functions`` (column expressions).

Throughout the package, CMR stands for carcinogenic, mutagenic or reprotoxic.
"""

__version__ = "0.1.0"
