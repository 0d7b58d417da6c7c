"""Pipelines built from the generic operators.

Each job is a function ``job(spark, tables_dir) -> DataFrame`` over the
stored raw tables in ``tables_dir``.  Beside each module, ``<module>_sql.py``
states in SQL what its jobs return, for tests.
"""
