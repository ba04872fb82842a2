"""Built-in queries and jobs. Each query takes a SparkSession and a data directory and returns a DataFrame.

The data directory contains the Parquet tables ``borrowers``, ``facilities``, ``loan_transactions``,
``transaction_feed``, ``bureau_scores`` and ``csv_lines``; a query reads only those it needs. Queries that write output
accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
