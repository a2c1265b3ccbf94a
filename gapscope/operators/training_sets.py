"""Labelled, scaled train/test datasets for the classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gapscope.columns import FEATURE_COLUMNS
from gapscope.execution import materialize
from gapscope.functions.randomness import DEFAULT_SEED
from gapscope.functions.vectors import array_from_exprs, unpack_vector
from gapscope.operators.ranking import with_row_index
from gapscope.operators.sampling import (
    NOISE_SD,
    TrainTestSplit,
    bootstrap,
    add_gaussian_noise,
    split_stratified,
)
from gapscope.operators.scaling import Scaler
from gapscope.sources.storage import Folder

SAMPLES_PER_ROW = 50
SAMPLE_KEY = ("sample_id",)

_MANIFEST = "training_set.json"


@dataclass(frozen=True)
class TrainingSet:
    """Rows with ``keys``, ``risk_label``, ``split_name`` and a scaled ``features`` vector.

    ``keys`` also define the sort order used to hold out the last rows for validation. ``class_names`` lists
    all labels alphabetically, and ``trained_classes`` lists those present in the training split.
    """

    rows: DataFrame
    keys: Sequence[str]
    scaler: Scaler
    class_names: Sequence[str]
    trained_classes: Sequence[str]
    n_train: int
    n_test: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], scaler: Scaler) -> TrainingSet:
        """Build a training set by checkpointing and counting prepared rows."""
        df = materialize(df)
        counts = df.groupBy("split_name", "risk_label").count().collect()
        sizes = (
            {label: n for name, label, n in counts if name == split_name}
            for split_name in ("train", "test")
        )
        return cls.of_split(TrainTestSplit(df, *sizes), keys, scaler)

    @classmethod
    def of_split(
        cls, split: TrainTestSplit, keys: Sequence[str], scaler: Scaler
    ) -> TrainingSet:
        """Build a training set from a prepared split that is already counted and cheap to rescan."""
        train_sizes = split.train_sizes
        test_sizes = split.test_sizes
        trained_classes = sorted(
            label for label, n_rows in train_sizes.items() if n_rows
        )
        return cls(
            split.rows,
            keys,
            scaler,
            sorted(train_sizes | test_sizes),
            trained_classes,
            sum(train_sizes.values()),
            sum(test_sizes.values()),
        )

    @classmethod
    def load(cls, store: Folder) -> TrainingSet | None:
        """Load a saved training set, or return None if it is missing or incomplete."""
        manifest = store.read_document(_MANIFEST)
        if manifest is None:
            return None
        df = store.spark.read.parquet(store.location("train"), store.location("test"))
        return cls(df, **{**manifest, "scaler": Scaler(**manifest["scaler"])})

    def save(self, store: Folder) -> None:
        """Write both splits as tables, then the manifest (scaler and classes) that marks the save as complete."""
        store.write_tables(train=self.side("train"), test=self.side("test"))
        manifest = {name: value for name, value in vars(self).items() if name != "rows"}
        store.write_document(_MANIFEST, {**manifest, "scaler": asdict(self.scaler)})

    def side(self, split_name: str) -> DataFrame:
        """Return the rows of the 'train' or 'test' split."""
        return self.rows.filter(col("split_name") == split_name)

    def restricted_to(self, columns: Sequence[str]) -> TrainingSet:
        """Return a copy with the same rows and split, restricted to the given features."""
        selected_features = array_from_exprs(
            f"features[{self.scaler.columns.index(name)}]" for name in columns
        )
        return replace(
            self,
            rows=self.rows.withColumn("features", selected_features),
            scaler=self.scaler.subset(columns),
        )

    def flattened(self, *leading_cols) -> DataFrame:
        """Select the given columns, followed by one column per scaled feature."""
        return self.rows.select(
            *leading_cols, *unpack_vector("features", self.scaler.columns)
        )


def scale_without_split(
    labelled_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str] = FEATURE_COLUMNS,
) -> TrainingSet:
    """Scale the rows and use them all for training, without augmentation."""
    train_df = materialize(
        labelled_df.selectExpr(*keys, "risk_label", "'train' AS split_name", *features)
    )
    return scale_given_split(train_df, keys, features)


def scale_given_split(
    df: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURE_COLUMNS
) -> TrainingSet:
    """Scale all rows using training split statistics. ``df`` must have ``split_name`` and be cheap to rescan."""
    scaler = Scaler.fit(df.filter("split_name = 'train'"), features)
    scaled_df = df.select(
        *keys, "risk_label", "split_name", scaler.vector().alias("features")
    )
    return TrainingSet.of(scaled_df, keys, scaler)


def split_then_scale(
    labelled_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str] = FEATURE_COLUMNS,
    seed: int = DEFAULT_SEED,
) -> TrainingSet:
    """Create a stratified split without augmentation and scale both splits using training statistics only."""
    split = split_stratified(
        materialize(labelled_df.select(*keys, "risk_label", *features)), keys, seed=seed
    )
    scaler = Scaler.fit(split.rows.filter("split_name = 'train'"), features)
    scaled_df = split.rows.select(
        *keys, "risk_label", "split_name", scaler.vector().alias("features")
    )
    return TrainingSet.of_split(
        replace(split, rows=scaled_df if scaler.n_rows else scaled_df.limit(0)),
        keys,
        scaler,
    )


def augment_then_split(
    usable_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str] = FEATURE_COLUMNS,
    samples_per_row: int = SAMPLES_PER_ROW,
    noise_sd: float = NOISE_SD,
    seed: int = DEFAULT_SEED,
) -> TrainingSet:
    """Fit the scaler on all rows, then create a stratified split of noisy bootstrap samples of the labelled rows.

    Samples of the same row leak across splits, which inflates test accuracy; :func:`split_then_augment` avoids this.
    """
    scaler = Scaler.fit(usable_df, features)
    labelled_df = usable_df.dropna(subset="risk_label").select(
        *keys, "risk_label", scaler.vector().alias("features")
    )
    samples = bootstrap(labelled_df, keys, samples_per_row * labelled_df.count(), seed)
    split = split_stratified(materialize(samples), SAMPLE_KEY, seed=seed)
    augmented_df = materialize(
        add_gaussian_noise(split.rows, SAMPLE_KEY, len(features), noise_sd, seed)
    )
    return TrainingSet.of_split(replace(split, rows=augmented_df), SAMPLE_KEY, scaler)


def split_then_augment(
    labelled_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str] = FEATURE_COLUMNS,
    samples_per_row: int = SAMPLES_PER_ROW,
    noise_sd: float = NOISE_SD,
    seed: int = DEFAULT_SEED,
) -> TrainingSet:
    """Split first, then fit the scaler and augment on training rows only. Test rows are numbered last, without noise."""
    base_set = split_then_scale(labelled_df, keys, features, seed)
    n_samples = samples_per_row * base_set.n_train
    train_df = add_gaussian_noise(
        bootstrap(base_set.side("train"), keys, n_samples, seed),
        SAMPLE_KEY,
        len(features),
        noise_sd,
        seed,
    )
    test_df = with_row_index(base_set.side("test"), keys, "sample_id")
    test_df = test_df.withColumn("sample_id", col("sample_id") + n_samples)
    return TrainingSet.of(train_df.unionByName(test_df), SAMPLE_KEY, base_set.scaler)
