"""Predefined queries. Each takes a SparkSession and the input directory, and returns a DataFrame.

Queries that write datasets also accept a workspace directory, which defaults to a new directory
under ``spark.checkpoint.dir``. The ``*_sql`` modules provide independent reference implementations
in DuckDB SQL over the same input tables, and the tests compare the results.

Terminology: an *edge* is a distinct link into the article namespace, with both endpoints resolved
through one redirect hop, excluding self-loops. A *pair*, or mutual link, is two pages with edges in
both directions; these pages are each other's *partners*. A *component* is a set of pages connected
through pairs, labelled by its smallest id.
"""
