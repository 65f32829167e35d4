"""Reports for schools, built from the loaded tables.

Each ``<module>_sql.py`` holds the DuckDB reference queries that the tests use to verify ``<module>.py``.
"""
