"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that persist results write them under ``dest``, which defaults to a new scratch directory.
The ``*_sql`` modules provide single-node DuckDB SQL equivalents of many of these queries.
"""
