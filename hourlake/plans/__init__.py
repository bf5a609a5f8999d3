"""End-to-end jobs: each reads tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables)`` where ``tables`` is the folder holding the
input tables; parameters have defaults for the January 2026 archive.
"""
