"""Versioned storage for a job's tables, with atomic multi-table commits.

Spark's built-in overwrite clears a folder before writing and cannot span multiple tables. Instead,
rows are always written to new folders, and a small versioned JSON manifest lists the folders of each
table. A commit publishes the next manifest. A run that stops before committing leaves unreferenced
folders that readers never see. Files are never deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.operators.batches import date_bounds, within_bounds
from rollcall.operators.lookups import lookup
from rollcall.session import divided_write, empty_dataframe
from rollcall.sinks.catalog import create_or_replace_view
from rollcall.sinks.csv_files import read_csv, write_csv
from rollcall.sinks.files import FileSystemClient
from rollcall.sinks.partitions import (
    PARTITION_COLUMN,
    Layout,
    may_hold,
    partition_name,
    part_of,
    school_bucket,
    get_num_school_buckets,
)

ROWS = "rows"

# Key of the ``Store.notes`` entry that maps each catalog view of the main table to the columns it exposes.
PUBLISHED_AS = "published_as"

type Join = Callable[[DataFrame, str], DataFrame]


class SchemaMismatchError(ValueError):
    """Raised when new rows do not match the target table's columns or types."""


class WriteConflictError(RuntimeError):
    """Raised when a commit fails because another writer has committed since the store was opened."""


@dataclass(frozen=True, eq=False)
class Written:
    """A set of data folders in a store: a whole table, or staged rows that can be appended without a copy.

    Attributes:
        layout: For Parquet, see ``sinks.partitions``. CSV is partitioned by the value of a single column.
    """

    store: "Store"
    folders: list[str]
    schema: StructType
    layout: Layout = ()
    format: str = "parquet"

    @cached_property
    def rows(self) -> DataFrame:
        spark = self.store.spark
        paths = [f"{self.store.path}/{folder}" for folder in self.folders]
        if not paths:
            return empty_dataframe(spark, self.schema)
        if self.format == "csv":
            return read_csv(
                spark,
                paths,
                self.schema,
                base=f"{self.store.path}/{self.folders[0].split('/')[0]}",
            )
        return spark.read.schema(self.schema).parquet(*paths)

    def only(self, predicate: Callable[[str], bool]) -> "Written":
        """Return a copy restricted to the folders that match the predicate."""
        return replace(self, folders=list(filter(predicate, self.folders)))


class Store:
    """The latest committed snapshot of the tables at a path, plus this instance's uncommitted changes.

    Attributes:
        version: The number of commits so far.
        notes: Small JSON metadata values that are committed with the tables.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystemClient(spark, path)
        self.version = self._latest_version()
        manifest = (
            json.loads(self._files.read_text(self._version_path(self.version)))
            if self.version
            else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self._buckets: int = manifest.get("buckets") or get_num_school_buckets(spark)
        self._tables = {
            name: self._from_json(table)
            for name, table in manifest.get("tables", {}).items()
        }

    def has(self, name: str = ROWS) -> bool:
        """Return whether the table exists, even if it is empty."""
        return name in self._tables

    def fits(self, name: str, schema: StructType) -> bool:
        """Return whether rows with this schema can be appended to the table."""
        return (
            not self.has(name)
            or self._tables[name].schema.simpleString() == schema.simpleString()
        )

    def folders(self, name: str = ROWS) -> list[str]:
        """Return the table's data folders, for tools that read the files directly."""
        return [f"{self.path}/{folder}" for folder in self._tables[name].folders]

    def read(self, name: str = ROWS, near: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the table. Later changes do not affect the returned DataFrame.

        Args:
            near: Rows with a ``school_id``, a ``date`` or both, used to prune the scan. Other school
                buckets and rows outside their date range are skipped.
        """
        table, date_filter = self._near(name, near)
        return table.rows if date_filter is None else table.rows.filter(date_filter)

    def write(self, df: DataFrame, layout: Layout = ()) -> Written:
        """Stage rows in new folders that no table references yet."""
        if layout:
            return self._write_parts(df, partition_name(layout, self._buckets), layout)
        folder = self._new_folder("data")
        df.write.parquet(f"{self.path}/{folder}")
        return Written(self, [folder], df.schema)

    def write_apart(
        self, df: DataFrame, condition: Column, layout: Layout = ()
    ) -> tuple[Written, Written]:
        """Stage rows in one pass, split by ``condition``, and return ``(unmatched, matched)``."""
        partition_expr = F.when(condition, "aside").otherwise(
            partition_name(layout, self._buckets) if layout else "main"
        )
        staged = self._write_parts(df, partition_expr, layout)
        matched = replace(staged, layout=()).only(
            lambda folder: part_of(folder) == "aside"
        )
        return staged.only(lambda folder: folder not in matched.folders), matched

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table, or validate that the existing table has this schema."""
        if not self.fits(name, schema):
            existing_schema = self._tables[name].schema.simpleString()
            raise SchemaMismatchError(
                f"{name} at {self.path} is {existing_schema}, not {schema.simpleString()}."
            )
        self._tables.setdefault(name, Written(self, [], schema))

    def append(self, name: str, data: DataFrame | Written) -> None:
        """Append rows to a table, creating it if it does not exist."""
        staged = data if isinstance(data, Written) else self.write(data)
        self.declare(name, staged.schema)
        self._tables[name] = replace(
            staged, folders=self._tables[name].folders + staged.folders
        )

    def append_csv(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Append rows to a gzipped CSV table partitioned by one column."""
        folder = self._new_folder(name)
        # Rebalance so that a small partition gets one file while a large one is still spread over many tasks.
        with divided_write(df.sparkSession):
            write_csv(
                df.hint("rebalance", partition_by),
                f"{self.path}/{folder}",
                [partition_by],
                "gzip",
            )
        self.append(
            name,
            Written(self, self._subfolders(folder), df.schema, (partition_by,), "csv"),
        )

    def drop(self, name: str) -> None:
        """Drop a table from the manifest without deleting its files."""
        self._tables.pop(name, None)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table in the manifest."""
        self.append(new_name, self._tables.pop(name))

    def overwrite(self, name: str, data: DataFrame | Written) -> None:
        """Replace a table's rows and schema."""
        self.drop(name)
        self.append(name, data)

    def remove(
        self, name: str, join_deletes: Join, near: DataFrame | None = None
    ) -> None:
        """Delete rows from a table, rewriting only the folders that contain them.

        Args:
            join_deletes: Joins existing rows (``semi`` or ``anti``) to the records that mark them for deletion.
            near: A pruning hint that must cover all rows to delete; see :meth:`read`.
        """
        pruned_table, date_filter = (
            self._near(name, near) if self.has(name) else (None, None)
        )
        if not pruned_table or not pruned_table.folders:
            return
        existing_df = pruned_table.rows.withColumn(
            "_file", F.col("_metadata.file_path")
        )
        files = (
            join_deletes(
                existing_df if date_filter is None else existing_df.filter(date_filter),
                "semi",
            )
            .select("_file")
            .distinct()
        )
        folders = files.select(
            F.regexp_extract("_file", r".*/([^/]+/write=.*)/", 1)
        ).distinct()
        if affected_folders := {folder for (folder,) in folders.collect()}:
            table = self._tables[name]
            retained_df = join_deletes(
                table.only(lambda folder: folder in affected_folders).rows, "anti"
            )
            self._tables[name] = table.only(
                lambda folder: folder not in affected_folders
            )
            self._append_like(name, retained_df)

    def upsert(
        self, name: str, df: DataFrame, key_columns: Sequence[str], layout: Layout = ()
    ) -> None:
        """Insert the new rows, replacing all existing rows with a matching key."""
        staged = self.write(df, layout)
        if self.has(name):
            keys = staged.rows.select(*key_columns)
            self.remove(
                name,
                lambda existing_df, how: lookup(
                    existing_df, keys.distinct(), key_columns, how
                ),
                keys,
            )
        self.append(name, staged)

    def compact(self) -> None:
        """Compact each Parquet partition that spans several folders into one folder of evenly sized files."""
        for name, table in list(self._tables.items()):
            partition_by_folder = {
                folder: part_of(folder) if table.layout else ""
                for folder in table.folders
            }
            folder_counts = Counter(partition_by_folder.values())
            fragmented = table.only(
                lambda folder: folder_counts[partition_by_folder[folder]] > 1
            )
            if table.format == "parquet" and fragmented.folders:
                self._tables[name] = table.only(
                    lambda folder: folder_counts[partition_by_folder[folder]] == 1
                )
                self._append_like(
                    name,
                    (
                        fragmented.rows
                        if table.layout
                        else fragmented.rows.hint("rebalance")
                    ),
                )

    def unlisted_folders(self) -> list[str]:
        """Return the orphaned folders left by rewrites and aborted runs, for their owner to delete.

        Folders from a run that may still commit are excluded.
        """
        referenced_folders = {
            folder for table in self._tables.values() for folder in table.folders
        }
        referenced_writes = set(map(_get_write_folder, referenced_folders))
        unreferenced_writes = [
            write
            for write in self._files.matching(self.path, "*/write=*")
            if write not in referenced_writes
        ]
        orphaned_writes = [
            write
            for write in unreferenced_writes
            if int(write.split("=")[1].split("-")[0]) <= self.version
        ]
        orphaned_partitions = [
            folder
            for write in referenced_writes - referenced_folders
            for folder in self._subfolders(write)
            if folder not in referenced_folders
        ]
        return sorted(
            f"{self.path}/{folder}" for folder in orphaned_writes + orphaned_partitions
        )

    def commit(self) -> None:
        """Atomically commit all pending changes, then refresh the main table's catalog views."""
        version = self.version + 1
        tables = {name: _to_json(table) for name, table in self._tables.items()}
        manifest = {"notes": self.notes, "buckets": self._buckets, "tables": tables}
        if not self._files.publish_text(
            self._version_path(version), json.dumps(manifest)
        ):
            raise WriteConflictError(
                f"Another writer has committed version {version} at {self.path}."
            )
        self.version = version
        self.refresh_names()

    def refresh_names(self) -> None:
        """Point the views in ``notes[PUBLISHED_AS]`` at the latest commit. There must be no uncommitted changes."""
        views = self.notes.get(PUBLISHED_AS, {})
        for name, columns in views.items():
            table = self._tables[ROWS]
            fields = [
                field for field in table.schema if field.name in columns
            ] or table.schema.fields
            create_or_replace_view(
                self.spark,
                name,
                self._files.qualified(self.path),
                table.folders,
                fields,
            )
        if views and self._files.exists(self._version_path(self.version + 1)):
            Store(self.spark, self.path).refresh_names()

    def publish(self, df: DataFrame) -> DataFrame:
        """Overwrite the main table, commit, and return the committed table."""
        self.overwrite(ROWS, df)
        self.commit()
        return self.read()

    def _near(self, name: str, near: DataFrame | None) -> tuple[Written, Column | None]:
        table = replace(self._tables[name])
        prune_by_school = (
            near is not None
            and "school_id" in near.columns
            and "school_id" in table.layout
        )
        prune_by_date = near is not None and "date" in near.columns
        if not table.folders or not (prune_by_school or prune_by_date):
            return table, None
        bucket = school_bucket(self._buckets) if prune_by_school else F.lit(0)
        buckets, *bounds = near.agg(
            F.collect_set(bucket), *(date_bounds("date") if prune_by_date else [])
        ).first()
        if prune_by_school:
            table = table.only(partial(may_hold, buckets=set(buckets)))
        return table, within_bounds("date", *bounds) if prune_by_date else None

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._version_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _version_path(self, version: int) -> str:
        return f"{self.path}/{_version_file(version)}"

    def _from_json(self, table: dict) -> Written:
        schema = StructType.fromJson(table["schema"])
        return Written(
            self,
            table["folders"],
            schema,
            tuple(table.get("layout", ())),
            table["format"],
        )

    def _new_folder(self, parent: str) -> str:
        return f"{parent}/write={self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _subfolders(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._files.matching(f"{self.path}/{folder}", "*=*")
        ]

    def _write_parts(
        self, df: DataFrame, partition_expr: Column, layout: Layout
    ) -> Written:
        folder = self._new_folder("data")
        partitioned_df = df.withColumn(PARTITION_COLUMN, partition_expr)
        if layout:
            partitioned_df = partitioned_df.hint(
                "rebalance", PARTITION_COLUMN
            ).sortWithinPartitions(PARTITION_COLUMN, layout[0])
        with divided_write(df.sparkSession):
            partitioned_df.write.partitionBy(PARTITION_COLUMN).parquet(
                f"{self.path}/{folder}"
            )
        return Written(self, self._subfolders(folder), df.schema, layout)

    def _append_like(self, name: str, df: DataFrame) -> None:
        table = self._tables[name]
        if table.format == "csv":
            self.append_csv(name, df, *table.layout)
        else:
            self.append(name, self.write(df, table.layout))


def list_stores(spark: SparkSession, warehouse_dir: str) -> dict[str, Store]:
    """Return the stores directly under ``warehouse_dir`` that have at least one commit, keyed by name."""
    first_commits = FileSystemClient(spark, warehouse_dir).matching(
        warehouse_dir, f"*/{_version_file(1)}"
    )
    names = [path.split("/")[0] for path in first_commits]
    return {name: Store(spark, f"{warehouse_dir}/{name}") for name in names}


def _to_json(table: Written) -> dict:
    schema = table.schema.jsonValue()
    return {
        "format": table.format,
        "schema": schema,
        "layout": table.layout,
        "folders": table.folders,
    }


def _get_write_folder(folder: str) -> str:
    """Return the ``<parent>/write=<version>-<random>`` prefix of a data folder."""
    return "/".join(folder.split("/")[:2])


def _version_file(version: int) -> str:
    return f"_versions/{version:010d}.json"
