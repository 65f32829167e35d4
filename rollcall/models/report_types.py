"""Classify reports by content to detect files dropped into the wrong folder."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import map_or_keep
from rollcall.models.training import ModelRun, is_held_out
from rollcall.session import materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.workspace import Workspace

# Report types that share a layout and cannot be distinguished by content.
SHARED_LAYOUTS = {
    "total_attendance": "attendance",
    "weekly_attendance": "attendance",
    "legacy_total": "legacy",
    "legacy_weekly": "legacy",
    "tardy_swipes": "swipes",
}

NUM_HASH_FEATURES = 1 << 14

# Titles and headers appear at fixed line numbers; after those, the line number carries no signal.
FIXED_LINES = 6


def extract_file_features(lines: DataFrame, file_columns: list[str]) -> DataFrame:
    """Return one row per file with ``traits``, the hashed features of all its lines.

    Each line is normalized to a pattern by replacing numbers with ``9`` and runs of words with ``a``.
    The features are the patterns and their comma counts, each with and without the line position. A file
    has at most ``NUM_HASH_FEATURES`` features, regardless of its length.
    """
    line_pattern = F.regexp_replace(
        F.regexp_replace("line_text", r"\p{L}[\p{L}\p{M} '-]*+", "a"),
        "[0-9][0-9.]*+",
        "9",
    )
    position = F.least("line_no", F.lit(FIXED_LINES + 1))
    patterns_df = lines.select(
        *file_columns, line_pattern.alias("shape"), position.alias("place")
    ).distinct()
    comma_count = F.regexp_count("shape", F.lit(","))
    hashes = [
        F.hash("shape"),
        F.hash("shape", "place"),
        F.hash(comma_count),
        F.hash(comma_count, "place"),
    ]
    features_df = patterns_df.select(
        *file_columns, F.explode(F.array(*hashes)).alias("trait")
    )
    return features_df.groupBy(*file_columns).agg(
        F.collect_set(F.pmod("trait", F.lit(NUM_HASH_FEATURES))).alias("traits")
    )


def predict_layouts(model: PipelineModel, file_features: DataFrame) -> DataFrame:
    """Add ``predicted_layout`` to the output of :func:`extract_file_features`."""
    indexer, *scoring_stages = model.stages
    layout = F.get(F.lit(indexer.labelsArray[0]), F.col("prediction").cast("int"))
    return (
        PipelineModel(scoring_stages)
        .transform(file_features)
        .select(*file_features.columns, layout.alias("predicted_layout"))
    )


def report_type_model(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the layout of every text report using only its content.

    Trains a Naive Bayes classifier on files from 80% of the schools and saves its holdout accuracy
    with the predictions.
    """
    workspace = Workspace(spark, exports_dir, settings)
    file_features = extract_file_features(
        workspace.exports.table("report_lines"), ["file_id", "school_id", "report_type"]
    )
    layout = map_or_keep(F.col("report_type"), SHARED_LAYOUTS).alias("layout")
    examples = materialize(
        file_features.select(
            "file_id", layout, is_held_out("school_id").alias("held_out"), "traits"
        )
    )

    stages = [
        StringIndexer(
            inputCol="layout", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="traits",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.01),
    ]
    run = ModelRun(workspace, "report_type_model")
    model = run.train(Pipeline(stages=stages), examples)
    if model:
        scored_df = predict_layouts(model, examples)
    else:
        scored_df = examples.withColumn("predicted_layout", F.lit(None).cast("string"))
    is_correct = F.col("layout").eqNullSafe(F.col("predicted_layout")).cast("double")
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    return run.publish(
        scored_df.drop("traits"), evaluator, label=F.lit(1.0), prediction=is_correct
    )
