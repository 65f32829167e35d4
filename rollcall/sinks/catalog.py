"""Expose stored tables as permanent views in the Spark catalog, so they can be queried by name in SQL."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField


def create_or_replace_view(
    spark: SparkSession,
    name: str,
    root: str,
    folders: list[str],
    fields: list[StructField],
) -> None:
    """Make ``dataset.table`` show exactly these Parquet folders below ``root``, in one change of the catalog."""
    dataset, table = map(_quote_identifier, name.split("."))
    if folders:
        pattern = f"{root}/{{{','.join(folders)}}}"
        query = f"SELECT {', '.join(_quote_identifier(field.name) for field in fields)} FROM parquet.{_quote_identifier(pattern)}"
    else:
        null_columns = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
            for field in fields
        ]
        query = f"SELECT {', '.join(null_columns)} WHERE false"

    # A database requires a location, even though views store no data there.
    location = f"{root.rpartition('/')[0]}/datasets/{name.split('.')[0]}".replace(
        "\\", "\\\\"
    ).replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {dataset} LOCATION '{location}'")
    # CREATE OR REPLACE would drop the view first, so a concurrent reader could find it missing.
    command = "ALTER" if spark.catalog.tableExists(f"{dataset}.{table}") else "CREATE"
    spark.sql(f"{command} VIEW {dataset}.{table} AS {query}")


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
