"""Train a classifier, evaluate it on the test split, and record the run in an artifact folder."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields, is_dataclass, replace
from fractions import Fraction
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gapscope.execution import run_concurrently, limited_cores, create_small_dataframe
from gapscope.models.risk_model import (
    MODEL_FILE,
    PREDICTION_COLUMNS,
    RiskModel,
    with_null_predictions,
)
from gapscope.models.scorers import Scorer
from gapscope.operators.metrics import class_report, compute_confusion_counts
from gapscope.operators.training_sets import TrainingSet
from gapscope.sources.storage import Folder

RUN_RECORD_FILE = "run.json"

# Boosting and the two neural networks need hundreds of passes. If each used all cores, they could not run concurrently.
_LONG_FITS = 3

# Above this many rows per core, passes are long enough that running them sequentially adds little overhead.
_ROWS_PER_CORE = 524_288


@dataclass(frozen=True)
class FitResult:
    """A fitted scorer with small diagnostic tables and scalar training metadata."""

    scorer: Scorer
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    facts: Mapping[str, Any] = field(default_factory=dict)
    only_ranks: bool = False

    def model(self, data: TrainingSet) -> RiskModel:
        """Build a risk model from the scorer and its training set's scaler and classes."""
        return RiskModel(
            data.scaler, data.trained_classes, self.scorer, only_ranks=self.only_ranks
        )


class Trainer(Protocol):
    """A dataclass of hyperparameters that fits one type of classifier."""

    name: str

    def fit(self, data: TrainingSet) -> FitResult:
        """Fit on the training split of a non-empty dataset. The classes are ``data.trained_classes``."""


@dataclass(frozen=True)
class TrainingRun:
    """A recorded training run. ``model`` is None if there were no training rows."""

    model: RiskModel | None
    record: Mapping[str, Any]
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def predict(self, scaled_df: DataFrame) -> DataFrame:
        """Add the prediction columns, which are null if the run has no model."""
        return (
            self.model.predict(scaled_df)
            if self.model
            else with_null_predictions(scaled_df)
        )


def configure_trainer(trainer: Trainer, settings: Mapping[str, Any] | None) -> Trainer:
    """Override trainer settings by name. Fields of nested configs, such as the optimiser, need no prefix."""
    for name, value in (settings or {}).items():
        subconfigs = {
            key: config for key, config in vars(trainer).items() if is_dataclass(config)
        }
        matching_keys = [
            key for key, config in subconfigs.items() if name in vars(config)
        ]
        if matching_keys:
            trainer = replace(
                trainer,
                **{
                    matching_keys[0]: replace(
                        subconfigs[matching_keys[0]], **{name: value}
                    )
                },
            )
        elif name in {setting.name for setting in fields(trainer)} - {
            "name",
            *subconfigs,
        }:
            trainer = replace(trainer, **{name: value})
        else:
            raise ValueError(
                f"{trainer.name} has no setting {name!r}; it has {asdict(trainer)}."
            )
    return trainer


def invalidate_run(folder: Folder) -> None:
    """Invalidate the folder's previous run record and model so they are not mistaken for the new run's output."""
    folder.withdraw_document(RUN_RECORD_FILE)
    folder.child("model").withdraw_document(MODEL_FILE)


def train_and_record(
    trainer: Trainer, data: TrainingSet, folder: Folder
) -> TrainingRun:
    """Fit a model and save it with its test predictions, per-class report and training tables.

    The settings and test accuracy are written to ``run.json`` last, which marks the run as finished.
    """
    invalidate_run(folder)
    record = {
        "model_name": trainer.name,
        "settings": asdict(trainer),
        "n_train": data.n_train,
    }
    record.update(n_test=data.n_test, n_correct=None, accuracy=None)
    if not data.n_train:
        folder.write_document(RUN_RECORD_FILE, record)
        return TrainingRun(None, record)

    fit_result = trainer.fit(data)
    model = fit_result.model(data)
    n_correct, *_ = run_concurrently(
        folder.spark,
        partial(_evaluate, model, data, folder),
        partial(model.save, folder.child("model")),
        partial(folder.write_tables, **fit_result.tables),
    )
    record.update(fit_result.facts)
    if data.n_test:
        record.update(n_correct=n_correct, accuracy=n_correct / data.n_test)
    folder.write_document(RUN_RECORD_FILE, record)
    return TrainingRun(model, record, fit_result.tables)


def compare_classifiers(
    trainers: Sequence[Trainer],
    data: TrainingSet,
    folder: Folder,
    keep_finished: bool = False,
) -> DataFrame:
    """Train all classifiers concurrently, each in a subfolder named after it, and write the ``leaderboard``.

    Ties are broken by list order. With ``keep_finished``, finished runs are reused instead of retrained.
    """
    saved_records = [
        (
            folder.child(trainer.name).read_document(RUN_RECORD_FILE)
            if keep_finished
            else None
        )
        for trainer in trainers
    ]

    def reuse_or_train(
        trainer: Trainer, saved_record: Mapping[str, Any] | None
    ) -> Mapping[str, Any]:
        return (
            saved_record
            or train_and_record(trainer, data, folder.child(trainer.name)).record
        )

    cores_per_fit = folder.spark.sparkContext.defaultParallelism / min(
        _LONG_FITS, saved_records.count(None) or 1
    )
    with limited_cores(
        folder.spark, math.ceil(max(cores_per_fit, data.n_train / _ROWS_PER_CORE))
    ):
        records = run_concurrently(
            folder.spark,
            *(partial(reuse_or_train, *run) for run in zip(trainers, saved_records)),
        )
    return write_leaderboard(records, folder)


def write_leaderboard(
    records: Sequence[Mapping[str, Any]], folder: Folder
) -> DataFrame:
    """Write a leaderboard of runs ranked by test accuracy. Ties for ``is_best`` are broken by list order."""
    scores = [
        -1 if run["accuracy"] is None else Fraction(run["n_correct"], run["n_test"])
        for run in records
    ]
    rows = [
        (
            *(record[name] for name in ("model_name", "n_train", "n_test", "accuracy")),
            1 + sum(score > scores[i] for score in scores),
            i == scores.index(max(scores)),
        )
        for i, record in enumerate(records)
    ]
    schema = "model_name string, n_train bigint, n_test bigint, accuracy double, model_rank int, is_best boolean"
    return folder.write_table(
        "leaderboard", create_small_dataframe(folder.spark, rows, schema)
    )


def _evaluate(model: RiskModel, data: TrainingSet, folder: Folder) -> int:
    """Write the test predictions and per-class report, and return the number of correct predictions."""
    predictions_df = model.predict(data.side("test")).select(
        *data.keys, "risk_label", *PREDICTION_COLUMNS
    )
    counts_df = compute_confusion_counts(
        folder.write_table("test_predictions", predictions_df),
        [],
        "risk_label",
        "predicted_label",
    )
    rows = counts_df.collect()
    confusion_df = create_small_dataframe(
        folder.spark, rows, counts_df.schema
    ).withColumn("class_names", lit(data.class_names))
    folder.write_table("class_report", class_report(confusion_df, []))
    return sum(row.n_rows for row in rows if row.true_label == row.predicted_label)
