"""Predefined queries that run jobs and operators against a directory of raw tables.

A plan is a function of ``(spark, data_dir)`` that returns a DataFrame; its other parameters are
optional. Plans that publish output accept a ``lake`` and default to a scratch lake.

Most modules have a companion ``*_sql`` module with equivalent DuckDB reference queries. The
tests compare their results.
"""
