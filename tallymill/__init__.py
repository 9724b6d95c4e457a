"""Spark jobs that load, clean and summarise logs, sales, census and emergency-call records.

The packages are layered in this order:

* ``functions``: column expressions that never fail on malformed values.
* ``operators``: skew-tolerant joins, ranking and hierarchy traversal.
* ``sources``: readers and writers for files, catalog tables and databases.
* ``plans``: DataFrame transformations, one module per domain.
* ``jobs`` and ``streaming``: end-to-end jobs, from input paths to an output directory.
* ``queries``: named queries that run the transformations on a directory of Parquet tables.
"""
