"""Scalar and aggregate SQL expression builders.

Each helper takes and returns Spark SQL expression strings, so one definition can be reused in
``selectExpr``, row rules and quality checks, and can be declared before a session exists.
All of them compile to built-in expressions; no Python runs on the executors.
"""
