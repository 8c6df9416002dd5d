"""Jobs: read the input tables, compose operators, write where a job stores.

Each public ``run_*`` function takes ``(spark, tables_dir, ...)`` and returns
a lazy DataFrame; the caller decides when to collect or write it.
"""
