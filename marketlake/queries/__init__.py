"""Reports and jobs exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

Queries never modify the data directory. Jobs that write data run in a scratch directory (see
:mod:`marketlake.queries.trial`), and the query returns the job's output or report.

Most modules have a companion ``_sql`` module with equivalent queries in plain DuckDB SQL.
The tests compare their results.
"""
