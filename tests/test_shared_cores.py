"""Tests that classifiers in a comparison share cores, so their passes run concurrently instead of queueing."""

from dataclasses import dataclass, replace

from gapscope import execution
from gapscope.models.scorers import LinearScorer
from gapscope.models.training import FitResult, compare_classifiers
from gapscope.sources.storage import Folder
from tests.test_classifiers import make_blobs, training_set


@dataclass(frozen=True)
class TaskCounter:
    """Stub trainer that records how many tasks each training pass would use."""

    name: str

    def fit(self, data):
        n_tasks = execution.choose_wave_aligned_task_count(
            data.rows.sparkSession, data.n_train, 1, 4_000_000
        )
        return FitResult(
            LinearScorer([[0.0] * 3] * 3, [0.0] * 3), facts={"n_tasks": n_tasks}
        )


def test_trainers_share_cores_unless_single_trainer_or_large_dataset(spark, tmp_path):
    data = training_set(spark, *make_blobs(60))
    store = Folder(spark, str(tmp_path))

    def fit_and_get_task_counts(model_names, data):
        compare_classifiers(
            list(map(TaskCounter, model_names)), data, store, keep_finished=True
        )
        return [
            store.child(name).read_document("run.json")["n_tasks"]
            for name in model_names
        ]

    assert fit_and_get_task_counts("ab", data) == [2, 2]
    assert fit_and_get_task_counts("abc", data) == [2, 2, 4]
    assert fit_and_get_task_counts("de", replace(data, n_train=3_000_000)) == [4, 4]


def test_core_limit_respects_max_task_size_and_resets_on_exit(spark):
    with execution.limited_cores(spark, 2):
        assert [
            execution.choose_wave_aligned_task_count(spark, n_rows, 10, 100)
            for n_rows in (5, 100, 300, 900)
        ] == [1, 2, 3, 12]
    assert execution.choose_wave_aligned_task_count(spark, 100, 10, 100) == 4
