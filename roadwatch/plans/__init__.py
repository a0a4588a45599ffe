"""End-to-end queries.

Each query has a DataFrame form (reports in, result out; works on batch and
streaming input where the semantics allow) and a ``run_*`` form taking
``(spark, folder)`` that reads the tables stored under ``folder``.  Where a
query's result can be stated in SQL, the module holds a DuckDB statement
over the same tables (named ``*_SQL``) that the tests compare against.
"""
