"""Named queries over a data directory, which holds one Parquet dataset per table, named ``<table>.parquet``.

Each takes ``(spark, data_dir)`` and returns a DataFrame. A query that wraps a job executes it against
a scratch warehouse seeded with the directory's tables; the directory itself is never modified.
"""
