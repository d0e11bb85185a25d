"""Predefined queries over a dataset.

Each query takes a SparkSession and ``sf_dir``, the dataset directory (see :mod:`.dataset`), and
returns a DataFrame of scalar columns. Queries that write tables do so in scratch space and never
modify the dataset.

Queries that can be expressed in SQL have an equivalent DuckDB statement defined next to them as
a constant, and the tests compare the two results.
"""
