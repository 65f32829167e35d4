"""Load definitions, one per report, each with a declared schema, cleaning rules and write mode.

Each ``<module>_sql.py`` holds the DuckDB reference queries used to test ``<module>.py``.
"""
