"""Queries and jobs over a folder of portfolio tables.

Every query here is a function ``(spark, root) -> DataFrame`` that reads the
raw tables under ``root`` and returns a lazy plan; jobs additionally write
their outputs to a location they are given.
"""
