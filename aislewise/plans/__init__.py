"""The warehouse's analyses, each a function ``name(warehouse, **params)``
returning a lazy DataFrame, plus the table pipeline and quality jobs.

Every analysis also accepts ``(spark, root)`` in place of a warehouse.  Where
an analysis's result can be stated in plain SQL, a ``<NAME>_SQL`` constant
beside it holds that statement over the same table names; the tests run it
in DuckDB and compare.
"""
