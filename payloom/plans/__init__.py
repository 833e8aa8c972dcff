"""Batch jobs, with one package per domain.

In each package, the modules operate on DataFrames or a store, and ``queries`` binds them to a data folder
as functions of ``(spark, data_dir)``. Each ``.sql`` file is a DuckDB reference implementation of the query
with the same name; the tests compare their results.
"""
