"""Ready-to-run jobs over a folder of Parquet tables.

Each job is a function ``(spark, base) -> DataFrame`` where ``base`` is the
folder holding ``<table>.parquet`` files.  Jobs only compose operators from
``tessera.operators``; the DataFrames they return are lazy plans.
"""
