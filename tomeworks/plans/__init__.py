"""Named corpus queries over a folder of deposit-library tables.

Each query is a function ``(spark, folder, **parameters) -> DataFrame`` that
reads the tables it needs from ``folder`` and returns a lazy result.
"""
