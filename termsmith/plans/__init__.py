"""Whole jobs over a folder of input tables.

Every job here is a function ``job(spark, tables_dir, ...) -> DataFrame``:
it reads the tables it needs from ``tables_dir`` (``<name>.parquet`` each),
runs on Spark, and returns its result as a DataFrame.  Jobs whose purpose
includes storing tables write them under a fresh folder of the session's
checkpoint root (or under a folder the caller passes) and return what they
stored, read back.
"""
