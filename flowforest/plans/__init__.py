"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A plan only passes input tables to operators and jobs. Plans that run a job write its output to a new
scratch directory under ``spark.checkpoint.dir``; call the job directly to choose the output location.

Where a plan can be expressed in SQL, the sibling module ``<topic>_sql`` provides a DuckDB reference
query, and the tests compare the two results.
"""
