"""Analytical queries over a directory of Parquet tables.

Every public function takes ``(spark, tables)`` and returns a DataFrame. Where a query can be
expressed in plain SQL, a constant named after the function holds the DuckDB equivalent. The tests
compare the two, so the SQL is both a reference implementation and the query's specification.

Queries that need to write data use scratch storage; ``tallymill.jobs`` writes persistent output.
"""
