"""Built-in queries, each a function that takes a SparkSession and an input folder.

A query reads the sources in the folder and returns a DataFrame. Queries that write tables use a
new warehouse in the session's checkpoint directory, so they never modify their inputs or a
production warehouse. The ``sql`` folder contains plain SQL equivalents of most queries, written
against the same sources.
"""
