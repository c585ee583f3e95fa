"""Fleet refuelling analytics on Apache Spark.

``functions`` are column expressions, ``sources`` parse landed documents into rows, ``operators``
are DataFrame transformations, ``jobs`` and ``streaming`` keep a warehouse up to date, and
``plans`` are named queries that run all of these over a folder of Parquet tables.
"""

__version__ = "0.1.0"
