"""Cluster students by absence and tardiness patterns to help target support."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.loads.marks import ATTENDANCE_DETAIL
from rollcall.models.training import ModelRun
from rollcall.reports.absences import get_daily_attendance_flags
from rollcall.schemas import STUDENT_KEY
from rollcall.session import run_concurrently, materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.store import ROWS
from rollcall.workspace import Workspace

NUM_SEGMENTS = 4
SEGMENT_TABLE = "segments"
COUNTS = {"absent_days": "unexcused", "excused_days": "excused", "tardy_days": "tardy"}

# k-means converges to a local optimum, so try several seeds and keep the best model.
SEEDS = (1, 2, 3)


def attendance_segments(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each student to one of four segments by their unexcused, excused and tardy day counts.

    Fits k-means across all schools on the ``log1p`` of each count. Segment means and sizes are
    saved alongside the student assignments.
    """
    workspace = Workspace(spark, exports_dir, settings)
    daily_flags = get_daily_attendance_flags(
        ATTENDANCE_DETAIL.student_days(workspace, "code").filter("id IS NOT NULL")
    )
    students = materialize(
        daily_flags.groupBy(*STUDENT_KEY).agg(
            *[F.count_if(flag).alias(name) for name, flag in COUNTS.items()]
        )
    )

    # Collapse identical counts into one weighted point, so training cost does not grow with the number of students.
    points = materialize(
        students.groupBy(*COUNTS).count().sortWithinPartitions(*COUNTS)
    )
    run = ModelRun(workspace, "attendance_segments")
    first_points = points.select(*COUNTS).take(NUM_SEGMENTS + 1)
    if len(first_points) > NUM_SEGMENTS:
        features = array_to_vector(F.array(*map(F.log1p, COUNTS)))
        model = run.keep(_fit_best_kmeans(points.withColumn("features", features)))
        segmented_df = model.transform(students.withColumn("features", features)).drop(
            "features"
        )
    else:
        # Too few points to cluster: each point becomes a segment, numbered by its zero-based rank.
        rank_terms = [
            (F.array(*COUNTS) > F.lit(list(point))).cast("int")
            for point in first_points
        ]
        segmented_df = students.withColumn("segment", sum(rank_terms, F.lit(0)))

    run.store.overwrite(ROWS, segmented_df)
    means = [F.avg(F.log1p(name)).alias(f"mean_log_{name}") for name in COUNTS]
    run.store.overwrite(
        SEGMENT_TABLE,
        run.store.read().groupBy("segment").agg(F.count("*").alias("students"), *means),
    )
    run.store.commit()
    return run.store.read()


def _fit_best_kmeans(points: DataFrame) -> KMeansModel:
    """Fit one model per seed and return the one with the lowest training cost among those with no empty cluster."""
    make_kmeans = partial(
        KMeans,
        k=NUM_SEGMENTS,
        initMode="random",
        weightCol="count",
        predictionCol="segment",
        tol=0.01,
    )
    models = run_concurrently(
        points.sparkSession,
        *[partial(make_kmeans(seed=seed).fit, points) for seed in SEEDS],
    )
    valid_models = [
        model
        for model in models
        if all(model.summary.clusterSizes[: len(model.clusterCenters())])
    ]
    if not valid_models:
        # With zero iterations, every center is one of the distinct points, so no cluster is empty.
        return make_kmeans(maxIter=0).fit(points)
    return min(valid_models, key=lambda model: model.summary.trainingCost)
