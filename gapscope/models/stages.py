"""Spark ML stages for the risk classifiers, with support for saving and loading a fitted ``Pipeline``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
)
from pyspark.sql import DataFrame

from gapscope.columns import FEATURE_COLUMNS
from gapscope.models.risk_model import RiskModel
from gapscope.models.training import Trainer
from gapscope.operators.features import has_all_features, with_measures
from gapscope.operators.training_sets import scale_without_split
from gapscope.sources.storage import Folder


class NoTrainingRowsError(ValueError):
    """Raised when no row has all features and a risk label."""


class AvailabilityMeasures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the four availability measures and ``risk_label`` to raw node metrics."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_measures(dataset)


class RiskClassifier(Estimator):
    """Scales all complete, labelled rows and fits ``trainer`` on them. ``keys`` are the row identifier columns."""

    def __init__(
        self,
        trainer: Trainer,
        keys: Sequence[str],
        features: Sequence[str] = FEATURE_COLUMNS,
    ):
        super().__init__()
        self.trainer = trainer
        self.keys = keys
        self.features = features

    def _fit(self, dataset: DataFrame) -> RiskClassifierModel:
        labelled_df = dataset.filter(has_all_features([*self.features, "risk_label"]))
        data = scale_without_split(labelled_df, self.keys, self.features)
        if not data.n_train:
            raise NoTrainingRowsError
        return RiskClassifierModel(self.trainer.fit(data).model(data))


class RiskClassifierModel(Model, MLReadable, MLWritable):
    """Adds class probabilities and ``predicted_label``, which are null for rows with missing features."""

    def __init__(self, risk_model: RiskModel):
        super().__init__()
        self.risk_model = risk_model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.risk_model.transform(dataset)

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.risk_model.save(Folder(self.sparkSession, path))


class _ModelReader(MLReader):
    def load(self, path: str) -> RiskClassifierModel:
        return RiskClassifierModel(RiskModel.load(Folder(self.sparkSession, path)))
