"""Built-in queries. Each takes a SparkSession and a directory of input tables.

Queries that persist data write to `output` if it is set, or otherwise to a scratch directory that
exists for the lifetime of the application. Input tables are never modified.
"""
