"""Early-warning models that predict year-end outcomes from autumn data, in time to intervene.

The raw tables are assumed to contain a single school year.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.school import entry_id
from rollcall.loads.academics import GRADES
from rollcall.loads.current_roster import DETAIL_COLUMNS, current_roster
from rollcall.loads.day_counts import TOTAL_ATTENDANCE
from rollcall.loads.marks import ATTENDANCE_DETAIL
from rollcall.models.training import (
    ModelRun,
    ModelNotFoundError,
    build_feature_vector,
    is_held_out,
    get_saved_model_path,
)
from rollcall.operators.lookups import lookup
from rollcall.operators.ranking import last_row_per_group
from rollcall.reports.absences import get_daily_attendance_flags
from rollcall.reports.rates import has_rate, is_chronically_absent
from rollcall.schemas import STUDENT_KEY
from rollcall.session import run_concurrently, materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.workspace import Workspace

LOAD_ORDER = ("entry_id", "file_id", "line_no")
COURSE_KEY = (*STUDENT_KEY, "course")
ABSENCE_MODEL = "chronic_absence_model"


@dataclass(frozen=True, eq=False)
class SchoolYear:
    """A school year's valid day counts and grades, plus its attendance marks as of the end of autumn."""

    day_counts: DataFrame
    grades: DataFrame
    autumn_marks: DataFrame
    settings: Settings

    @classmethod
    def read(cls, workspace: Workspace) -> "SchoolYear":
        """Read and materialize each source once, since it supplies both features and labels."""
        day_counts = TOTAL_ATTENDANCE.table(workspace).filter(has_rate())
        valid_grades = GRADES.table(workspace).filter(
            F.col("course").isNotNull() & F.col("grade_percent").between(0, 100)
        )

        # Later batches overwrite autumn dates, so the current attendance table would leak future data into the features.
        cutoff_date = min(
            workspace.settings.autumn_end, workspace.settings.as_of or date.max
        )
        autumn_workspace = Workspace(
            workspace.spark,
            workspace.exports.folder,
            replace(workspace.settings, as_of=cutoff_date, warehouse_dir=None),
        )
        flag_counts = [
            F.count_if(flag).alias(f"{flag}_days")
            for flag in ("unexcused", "excused", "tardy")
        ]
        mark_counts = (
            get_daily_attendance_flags(
                ATTENDANCE_DETAIL.student_days(autumn_workspace, "code")
            )
            .groupBy(*STUDENT_KEY)
            .agg(*flag_counts)
        )

        tables = run_concurrently(
            workspace.spark,
            lambda: materialize(
                day_counts.select(
                    *STUDENT_KEY, *LOAD_ORDER, "days_enrolled", "days_present"
                )
            ),
            lambda: materialize(
                valid_grades.select(*COURSE_KEY, *LOAD_ORDER, "grade_percent")
            ),
            lambda: materialize(mark_counts),
        )
        return cls(*tables, workspace.settings)

    def in_autumn(self, df: DataFrame) -> DataFrame:
        """Filter to rows loaded by the end of autumn, which can be used as features."""
        return df.filter(F.col("entry_id") <= entry_id(F.lit(self.settings.autumn_end)))

    def at_year_end(self, df: DataFrame) -> DataFrame:
        """Filter to rows loaded in the year-end period, which are used as labels."""
        return df.filter(
            F.col("entry_id") >= entry_id(F.lit(self.settings.year_end_from))
        )

    def student_evidence(self) -> DataFrame:
        """Return autumn features per student: ``missed_share``, ``mean_percent`` and absence and tardy counts."""
        latest_counts = last_row_per_group(
            self.in_autumn(self.day_counts),
            STUDENT_KEY,
            LOAD_ORDER,
            ["days_enrolled", "days_present"],
        )
        absence_rate = _clamp(
            1 - F.col("days_present") / F.col("days_enrolled"), 0.0, 1.0
        )
        mean_grades = (
            self.in_autumn(self.grades)
            .groupBy(*STUDENT_KEY)
            .agg(F.avg("grade_percent").alias("mean_percent"))
        )
        attendance = latest_counts.select(
            *STUDENT_KEY, absence_rate.alias("missed_share")
        )
        return attendance.join(mean_grades, list(STUDENT_KEY), "full").join(
            self.autumn_marks, list(STUDENT_KEY), "full"
        )


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return F.greatest(F.lit(lower), F.least(F.lit(upper), value))


def _attendance_features() -> list[Column]:
    absent_days = F.col("unexcused_days") + F.col("excused_days")
    return [
        F.sqrt("missed_share"),
        F.sqrt(absent_days),
        F.sqrt("unexcused_days"),
        F.sqrt("tardy_days"),
    ]


def _with_absence_features(students: DataFrame, year: SchoolYear) -> DataFrame:
    features = build_feature_vector(
        [*_attendance_features(), F.col("mean_percent")]
    ).alias("features")
    return students.join(year.student_evidence(), list(STUDENT_KEY), "left").select(
        *students.columns, features
    )


def _with_risk_score(students: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    return model.transform(students).withColumn(
        "risk", vector_to_array("probability")[1]
    )


def _train_absence_model(workspace: Workspace, year: SchoolYear) -> DataFrame:
    outcomes = last_row_per_group(
        year.at_year_end(year.day_counts),
        STUDENT_KEY,
        LOAD_ORDER,
        ["days_enrolled", "days_present"],
    )
    labeled_df = outcomes.select(
        *STUDENT_KEY,
        is_held_out("id").alias("held_out"),
        is_chronically_absent().alias("chronic"),
    )
    label = F.col("chronic").cast("double")
    examples = materialize(_with_absence_features(labeled_df, year)).withColumn(
        "label", label
    )

    run = ModelRun(workspace, ABSENCE_MODEL)
    model = run.train(
        LogisticRegression(regParam=0.005, maxIter=30, tol=1e-4), examples
    )
    scored_df = (
        _with_risk_score(examples, model)
        if model
        else examples.withColumn("risk", run.fall_back_to(0.5))
    )
    scores = scored_df.select(*labeled_df.columns, "risk")
    return run.publish(
        scores, BinaryClassificationEvaluator(rawPredictionCol="risk"), label=label
    )


def chronic_absence_model(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each student's ``risk`` of missing 10% of the year, using only autumn data.

    Trains a logistic regression on 80% of the students and saves its holdout ROC AUC with the
    scores. If the training set is empty, every risk defaults to 0.5 and the fallback is recorded
    in the quality metrics.
    """
    workspace = Workspace(spark, exports_dir, settings)
    return _train_absence_model(workspace, SchoolYear.read(workspace))


def absence_watchlist(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every enrolled student's ``risk`` of chronic absence, for use before year-end labels exist.

    Uses the model in ``settings.model_dir`` if set, otherwise the warehouse's model, training it first if
    needed. Raises ``ModelNotFoundError`` if there are students to score but no model is available.
    """
    workspace = Workspace(spark, exports_dir, settings)
    year = SchoolYear.read(workspace)
    if not (settings.model_dir or get_saved_model_path(workspace, ABSENCE_MODEL)):
        _train_absence_model(workspace, year)
    enrolled_df = (
        current_roster(workspace).filter("active").select(*STUDENT_KEY, *DETAIL_COLUMNS)
    )
    if model_path := settings.model_dir or get_saved_model_path(
        workspace, ABSENCE_MODEL
    ):
        scored_df = _with_risk_score(
            _with_absence_features(enrolled_df, year),
            LogisticRegressionModel.load(model_path),
        )
        return scored_df.select(*enrolled_df.columns, "risk")
    if not enrolled_df.isEmpty():
        raise ModelNotFoundError(
            "This year has no outcomes to learn from yet. Name an earlier year's model with model_dir."
        )
    return enrolled_df.withColumn("risk", F.lit(None).cast("double"))


def final_grade_model(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each student's year-end percentage in each course, using only autumn data.

    Trains a ridge regression on 80% of the students and saves its holdout RMSE with the
    predictions. If the training set is empty, every prediction defaults to 50 and the fallback is
    recorded in the quality metrics.
    """
    workspace = Workspace(spark, exports_dir, settings)
    year = SchoolYear.read(workspace)
    outcomes = last_row_per_group(
        year.at_year_end(year.grades), COURSE_KEY, LOAD_ORDER, ["grade_percent"]
    )
    course_stats = (
        year.in_autumn(year.grades)
        .groupBy(*COURSE_KEY)
        .agg(
            F.avg("grade_percent").alias("course_mean"),
            F.max_by("grade_percent", F.struct(*LOAD_ORDER)).alias("course_last"),
        )
    )
    # Courses that start in spring have no autumn grades, so impute the student's mean from other courses.
    grade_features = [
        F.coalesce(name, "mean_percent")
        for name in ("course_mean", "course_last", "mean_percent")
    ]
    features_df = lookup(
        outcomes.join(course_stats, list(COURSE_KEY), "left"),
        year.student_evidence(),
        STUDENT_KEY,
    )
    examples = materialize(
        features_df.select(
            *COURSE_KEY,
            is_held_out("id").alias("held_out"),
            F.col("grade_percent").alias("final_percent"),
            build_feature_vector([*grade_features, *_attendance_features()]).alias(
                "features"
            ),
        )
    )

    run = ModelRun(workspace, "final_grade_model")
    model = run.train(
        LinearRegression(labelCol="final_percent", regParam=0.01, solver="normal"),
        examples,
    )
    scored_df = (
        model.transform(examples)
        if model
        else examples.withColumn("prediction", run.fall_back_to(50.0))
    )
    predicted_percent = _clamp(F.col("prediction"), 0.0, 100.0).alias(
        "predicted_percent"
    )
    evaluator = RegressionEvaluator(
        labelCol="final_percent", predictionCol="predicted_percent"
    )
    return run.publish(
        scored_df.select(*COURSE_KEY, "held_out", "final_percent", predicted_percent),
        evaluator,
    )
