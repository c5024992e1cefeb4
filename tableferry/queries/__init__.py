"""Built-in reports over a directory of Parquet datasets. Each takes ``(spark, data_dir)``.

Reports that write tables create them in a new database in the shared scratch directory.
"""
