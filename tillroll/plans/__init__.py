"""Predefined plans that expose every job and report as a function of ``(spark, data_dir)``.

``data_dir`` contains the ``sources.warehouse`` tables. Plans that write data return what they
wrote, using a scratch directory unless ``output`` is given. Most plans have a matching
``<NAME>_SQL`` constant, an equivalent DuckDB query that the tests use as a reference.
"""
