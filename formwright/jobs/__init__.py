"""Built-in jobs for the coffee shop chain and college datasets.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also accept an
``output`` directory, which defaults to a new one under the cluster's shared checkpoint directory.

Each module has a companion ``_sql`` module with DuckDB reference queries for the same results,
written independently of the operators. The tests compare the two.
"""
