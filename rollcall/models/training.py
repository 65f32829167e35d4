"""Shared training utilities: holdout split, model persistence and evaluation metrics."""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.sinks.store import ROWS
from rollcall.workspace import Workspace

# Every fifth student or school is excluded from training but still scored.
HOLDOUT_MODULUS = 5

log = logging.getLogger(__name__)


class ModelNotFoundError(RuntimeError):
    """Raised when scoring is requested but there is no saved model and no training data."""


def is_held_out(key: str) -> Column:
    """Return a predicate for rows held out from training for evaluation."""
    return F.col(key) % HOLDOUT_MODULUS == 0


def build_feature_vector(features: Sequence[Column]) -> Column:
    """Build a vector of the features with nulls imputed as 0, followed by a missing-value indicator for each."""
    imputed = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    return array_to_vector(
        F.array(*imputed, *[feature.isNull().cast("double") for feature in features])
    )


def get_saved_model_path(workspace: Workspace, name: str) -> str | None:
    """Return the model path from the latest training run with this name, or None if no model was trained."""
    return workspace.store(name).notes.get("model")


class ModelRun:
    """A single training run. Its scores, model path and quality metrics are committed together."""

    def __init__(self, workspace: Workspace, name: str):
        self.name = name
        self.store = workspace.store(name)
        self.store.notes = {"quality": {}}
        self._folder = workspace.output_folder("models", name)

    def keep(self, model: Model) -> Model:
        """Save the model and return the reloaded copy."""
        model.save(self._folder)
        self.store.notes["model"] = self._folder
        return type(model).load(self._folder)

    def train(self, estimator: Estimator, examples: DataFrame) -> Model | None:
        """Fit on the examples that are not ``held_out`` and save the model. Return None if there are none."""
        train_df = examples.filter(~F.col("held_out"))
        return None if train_df.isEmpty() else self.keep(estimator.fit(train_df))

    def fall_back_to(self, score: float) -> Column:
        """Return a constant score for runs with no training data, and record it in the quality metrics."""
        log.warning("%s: nothing to train on, so every score is %s", self.name, score)
        self.store.notes["quality"]["untrained_constant"] = score
        return F.lit(score)

    def publish(
        self, scores: DataFrame, evaluator: Evaluator, **evaluator_columns: Column
    ) -> DataFrame:
        """Commit the scores along with the holdout metric, and return them.

        Args:
            evaluator_columns: The evaluator's input columns, as expressions over ``scores``.
        """
        self.store.overwrite(ROWS, scores)
        holdout_df = self.store.read().filter("held_out").withColumns(evaluator_columns)
        metrics = self.store.notes["quality"]
        metrics["held_out_rows"] = holdout_df.count()
        if metrics["held_out_rows"]:
            metrics[evaluator.getOrDefault("metricName")] = evaluator.evaluate(
                holdout_df
            )
        self.store.commit()
        log.info("%s: %s", self.name, metrics)
        return self.store.read()
