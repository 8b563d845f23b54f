"""Jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

A job reads the base tables of the folder (order lines, landed files, runs,
stored history), runs its operators and returns the result lazily, or reads
back the layer it wrote.  Reference SQL for DuckDB sits beside the jobs whose
result SQL can state; the tests compare the two.
"""
