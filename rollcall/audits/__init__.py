"""Data quality checks on the schools' source files and the load results.

Each ``<module>_sql.py`` holds the DuckDB reference queries used to test ``<module>.py``.
"""
