"""Predefined jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that also write files take an ``output_dir``. If it is omitted, they write to a scratch directory that
exists for the lifetime of the application.

A job module's companion ``*_sql`` module computes the same results in plain DuckDB SQL. The tests
compare the two.
"""
