"""Quarantine rejected rows with the details a school needs to find and correct them."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.operators.columns import conform_to_schema
from rollcall.operators.fields import REJECTION
from rollcall.schemas import QUARANTINE_SCHEMA, extend_schema
from rollcall.sinks.partitions import Layout
from rollcall.sinks.store import Store, Written

QUARANTINE = "quarantine"


def quarantine_rejected(
    store: Store, cleaned_df: DataFrame, schema: StructType, layout: Layout = ()
) -> Written:
    """Write cleaned rows in one pass, quarantining the rejected rows and returning the accepted ones."""
    is_rejected = F.col(REJECTION).isNotNull()
    df = cleaned_df.withColumn("source_text", F.when(is_rejected, F.col("line_text")))
    accepted, rejected = store.write_apart(
        conform_to_schema(df, extend_schema(schema, QUARANTINE_SCHEMA)),
        is_rejected,
        layout,
    )
    store.append(QUARANTINE, replace(rejected, schema=QUARANTINE_SCHEMA))
    return replace(accepted, schema=schema)
