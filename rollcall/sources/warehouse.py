"""Expose the warehouse tables as SQL views for ad hoc queries."""

from pyspark.sql import SparkSession

from rollcall.sinks.quarantine import QUARANTINE
from rollcall.sinks.store import ROWS, list_stores


def create_views(spark: SparkSession, warehouse_dir: str) -> None:
    """Register a temporary view of each table's current snapshot, and ``<table>_quarantine`` for its rejected rows."""
    for name, store in list_stores(spark, warehouse_dir).items():
        for table, view in {ROWS: name, QUARANTINE: f"{name}_quarantine"}.items():
            if store.has(table):
                store.read(table).createOrReplaceTempView(f"`{view}`")
