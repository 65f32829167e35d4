"""Run configuration. Jobs are non-interactive, and results do not depend on the system clock."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Configuration parameters for a run.

    Attributes:
        warehouse_dir: Root directory for persistent tables. If unset, loads write to a new directory
            under ``spark.checkpoint.dir`` and reports are computed directly from the exports.
        model_dir: Directory of a saved absence model, such as last year's, for the watchlist to use.
        as_of: Ignore raw batches with a later run date. Previously loaded data is retained.
        school_year: School year label added to grades and schedules.
        senior_year: Graduation year of twelfth-grade students in the half-day reports.
        behavior_senior_year: Graduation year of twelfth-grade students in behavior events and referrals.
        autumn_end: Last run date whose batches may be used for model features.
        midyear: Last day of the first semester, used as the cutoff by two-step jobs.
        year_end_from: First run date whose batches the models use as year-end outcomes.
    """

    warehouse_dir: str | None = None
    as_of: date | None = None
    school_year: str = "SY26"
    senior_year: int = 2026
    behavior_senior_year: int = 2024
    autumn_end: date = date(2025, 12, 31)
    midyear: date = date(2026, 1, 31)
    year_end_from: date = date(2026, 5, 1)
    model_dir: str | None = None


DEFAULTS = Settings()
