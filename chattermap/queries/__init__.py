"""Built-in queries. Each takes a Spark session and a dataset directory, and returns a DataFrame.

Queries that persist tables, streaming state or a model also take ``store``, a directory on shared
storage. Runs with the same store reuse its state: streams and loads resume, and updates apply to
the same copy of the data. If it is omitted, each run uses a new directory under
``spark.checkpoint.dir``.

Queries with an exact result have a ``<NAME>_SQL`` constant holding the equivalent DuckDB SQL,
which the tests use as a reference.
"""
