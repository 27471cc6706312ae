"""Runnable jobs over a folder of tables.

Each job takes ``(spark, root)``, where ``root`` holds one Parquet dataset per
table, reads only the tables it needs and returns the result DataFrame.
"""
