"""The runtime context of a job: its input exports, output warehouse and settings."""

import uuid
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import SparkSession

from rollcall.session import new_scratch_path
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.store import Store
from rollcall.sources.exports import Exports


class Workspace:
    """The inputs, outputs and settings of a single run."""

    def __init__(
        self, spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.settings = settings
        self.exports = Exports(spark, exports_dir, settings.as_of)

    @cached_property
    def warehouse_dir(self) -> str:
        """The configured warehouse directory, or a new shared scratch directory if none is set."""
        return self.settings.warehouse_dir or new_scratch_path(self.spark, "warehouse")

    def store(self, name: str) -> Store:
        """Open the named job's store at its latest commit."""
        return Store(self.spark, f"{self.warehouse_dir}/{name}")

    def output_folder(self, kind: str, name: str) -> str:
        """Return a new timestamped path for a CSV export or model. Earlier outputs are kept and sort before it."""
        version = f"{datetime.now(UTC):%Y-%m-%d_%H-%M-%S}-{uuid.uuid4().hex[:8]}"
        return f"{self.warehouse_dir}/{kind}/{name}/{version}"

    def as_of(self, cutoff_date: date) -> "Workspace":
        """Return a workspace on the same warehouse that only reads batches with a run date up to ``cutoff_date``."""
        cutoff_date = min(cutoff_date, self.settings.as_of or cutoff_date)
        settings = replace(
            self.settings, as_of=cutoff_date, warehouse_dir=self.warehouse_dir
        )
        return Workspace(self.spark, self.exports.folder, settings)
