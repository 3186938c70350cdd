"""Named assessment jobs.

Each job is a function of `(spark, base)` where `base` is the folder holding
the input tables (`<base>/<table>.parquet`).  It reads the tables with their
declared schemas, composes the operators and returns a lazy DataFrame.
"""
