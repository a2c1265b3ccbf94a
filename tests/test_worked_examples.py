"""Small test cases with hand-computed expected results."""

import math
from datetime import timedelta

import pytest

from gapscope.cli import JOBS
from gapscope.columns import FEATURE_COLUMNS, LOSS_DRIVERS
from gapscope.sources.schemas import NODE_TYPES
from tests.support import MONDAY, NOON, report_row, write_tables

CLASSES = ["HIGH", "LOW", "MEDIUM"]
MIX_CHANGE_INDEX = FEATURE_COLUMNS.index("mix_change_pct")

# A node whose ratios are 0.25, 0.5 and 0.75, and that has no losses.
BASELINE_FIGURES = {
    **{
        "demand_selection": 50,
        "total_cardinality_oh": 100,
        "demand_contr_avail": 25,
        "no_demand_avail": 75,
    },
    **dict.fromkeys(LOSS_DRIVERS, 0.0),
}


@pytest.fixture
def check(spark):
    def assert_job_output(job_name, data_dir, expected, condition="true"):
        rows = sorted(
            map(tuple, JOBS[job_name](spark, data_dir).filter(condition).collect()),
            key=lambda row: str(row[:2]),
        )
        assert rows == [pytest.approx(row) for row in expected]

    return assert_job_output


def test_upload_audit(check, tmp_path):
    header, metrics = ",".join(NODE_TYPES), ",1" * 11
    files = [
        ("csv", f"{header}\nA{metrics}\n\n A {metrics}\na{metrics}\n{header}\n"),
        ("csv", header),
    ]
    files += [("json", "{"), ("xml", "x")]
    uploads = [
        {
            "upload_id": upload_id,
            "received_at": NOON,
            "week_start": MONDAY,
            "file_format": file_format,
            "body": body,
        }
        for upload_id, (file_format, body) in enumerate(files)
    ]
    expected = [
        (0, 3, 1, 2, "dirty"),
        (1, 0, 0, 0, "clean"),
        (2, 0, 0, 0, "unreadable"),
        (3, 0, 0, 0, "unreadable"),
    ]
    check("upload_load_audit", write_tables(tmp_path, node_uploads=uploads), expected)


def run_row(run_id, model_name, class_names=CLASSES):
    metadata = {
        "experiment": "e",
        "model_name": model_name,
        "run_status": "finished",
        "class_names": class_names,
    }
    return {
        "run_id": run_id,
        "started_at": NOON - timedelta(minutes=run_id),
        **metadata,
    }


def log_row(run_id, sample_id, true_code, predicted_code, probability=None):
    return {**locals(), "logged_at": NOON}


def test_run_metrics_from_prediction_log(check, tmp_path):
    samples = [
        (0, 0, [0.5, 0.5]),
        (0, 1, [0.25, 0.75]),
        (0, None, None),
        (1, 1, [1.0, 0.0]),
        (-1, 0, [1.0, 0.0]),
    ]
    log = [log_row(1, sample_id, *sample) for sample_id, sample in enumerate(samples)]
    runs = [run_row(1, "random_forest", ["LOW", "HIGH"]), run_row(2, "boosted_trees")]
    data_dir = write_tables(tmp_path, model_runs=runs, prediction_log=log + log[:1])
    check("run_accuracy", data_dir, [(1, 4, 2, 0.5, 0.75), (2, 0, 0, None, None)])
    check("run_log_loss", data_dir, [(1, 3, math.log(2 * 4 * 1e15) / 3), (2, 0, None)])
    expected_report = [
        (1, "HIGH", 1 / 2, 1, 2 / 3, 1),
        (1, "LOW", 1, 1 / 3, 1 / 2, 3),
        (1, "accuracy", None, None, 1 / 2, 4),
        (1, "macro avg", 3 / 4, 2 / 3, 7 / 12, 4),
        (1, "weighted avg", 7 / 8, 1 / 2, 13 / 24, 4),
    ]
    check("classification_report", data_dir, expected_report)


def test_best_model_breaks_three_way_tie_by_training_order(check, tmp_path):
    n_correct = {
        "network_step_decay": 49,
        "network_early_stop": 44,
        "softmax_boosting": 44,
    }
    n_correct |= {"logistic_regression": 49, "random_forest": 49}
    runs = [run_row(run_id, name) for run_id, name in enumerate(n_correct)]
    log = [
        log_row(run_id, n, 0, int(n >= count))
        for run_id, count in enumerate(n_correct.values())
        for n in range(100)
    ]
    data_dir = write_tables(tmp_path, model_runs=runs, prediction_log=log)
    check("best_model", data_dir, [("e", "random_forest", 4, 0.49, 3)])
    expected_leaderboard = [
        ("e", "logistic_regression", 3, 100, 0.49, 1, True),
        ("e", "network_early_stop", 1, 100, 0.44, 4, False),
        ("e", "network_step_decay", 0, 100, 0.49, 1, True),
        ("e", "random_forest", 4, 100, 0.49, 1, True),
        ("e", "softmax_boosting", 2, 100, 0.44, 4, False),
    ]
    check("model_leaderboard", data_dir, expected_leaderboard)


def test_loss_curves(check, tmp_path):
    batches = [
        (1, "train", 1, 30, 9.0),
        (1, "train", 1, 30, 2.0),
        (1, "train", 2, 10, 4.0),
        (1, "val", 1, 30, 2.0),
    ]
    batches += [
        (1, "val", 2, 10, 4.0),
        (2, "train", 1, 30, math.nan),
        (2, "val", 1, 30, 2.5),
    ]
    batches += [(epoch, "train", 1, 30, 5.0) for epoch in range(3, 12)]
    columns = ("epoch_no", "phase", "batch_no", "n_rows", "loss")
    rows = [
        {"run_id": 1, "logged_at": NOON + timedelta(n), **dict(zip(columns, row))}
        for n, row in enumerate(batches)
    ]
    data_dir = write_tables(tmp_path, batch_losses=rows)
    expected_curve = [
        (1, 1, 2, 3, 2.5, 3),
        (1, 2, 1, None, 2.5, 3),
        (1, 3, 1, 5, None, 3),
    ]
    check("training_curves", data_dir, expected_curve, "epoch_no < 4")
    check("training_run_summary", data_dir, [(1, 11, 3, 5, 2.5, 1, True)])


def stump_row(
    model_name,
    tree_no,
    left,
    right,
    gain=0.0,
    feature_no=MIX_CHANGE_INDEX,
    n_rows=(2, 1),
):
    """Build a decision stump row that routes a sample left if its scaled feature is at most 0."""
    leaf = {
        "feature_no": -1,
        "threshold": 0.0,
        "left_no": -1,
        "right_no": -1,
        "gain": 0.0,
    }
    root = {
        **leaf,
        "feature_no": feature_no,
        "left_no": 1,
        "right_no": 2,
        "gain": gain,
        "n_rows": 3,
        "leaf_values": [],
    }
    leaves = [
        {**leaf, "n_rows": n, "leaf_values": values}
        for n, values in zip(n_rows, (left, right))
    ]
    return {"model_name": model_name, "tree_no": tree_no, "vertices": [root, *leaves]}


def layer_row(model_name, layer_no, layer_kind, **parameters):
    defaults = {
        **dict.fromkeys(
            ("weights", "bias", "gamma", "running_mean", "running_var"), []
        ),
        "epsilon": 0.0,
    }
    return {
        "model_name": model_name,
        "layer_no": layer_no,
        "layer_kind": layer_kind,
        **defaults,
        **parameters,
    }


@pytest.fixture(scope="module")
def saved_dir(spark, tmp_path_factory):
    """Write minimal saved models and two snapshots whose scaled features are 0, except B's mix_change_pct of 1."""
    ln2 = math.log(2)
    mix_one_hot = [float(index == MIX_CHANGE_INDEX) for index in range(10)]
    scaler_params = {
        "feature_means": [0.25, 0.5, 0.75] + [0.0] * 7,
        "feature_sds": [4.0] * 9 + [1e30],
    }
    model_names = [
        "random_forest",
        "logistic_regression",
        "softmax_boosting",
        "network_early_stop",
        "network_step_decay",
    ]
    centroids = [
        [3 * x for x in mix_one_hot],
        [-x for x in mix_one_hot],
        [-x for x in mix_one_hot],
    ]
    layers = [
        layer_row(
            model_names[1],
            0,
            "dense",
            weights=[[0.0] * 10, [ln2 * x for x in mix_one_hot], [0.0] * 10],
            bias=[0.0] * 3,
        )
    ]
    for name in model_names[3:]:
        layers += [
            layer_row(name, 0, "dense", weights=[mix_one_hot], bias=[1.0]),
            layer_row(
                name,
                1,
                "batch_norm",
                gamma=[8.0],
                bias=[-1.0],
                running_mean=[1.0],
                running_var=[3.0],
                epsilon=1.0,
            ),
            layer_row(name, 2, "relu"),
            layer_row(name, 3, "dropout"),
            layer_row(name, 4, "dense", weights=[[0.0], [0.0], [ln2]], bias=[0.0] * 3),
        ]
    trees = [
        stump_row(model_names[0], 0, [1.0, 0.0, 0.0], [0.0, 0.6, 0.4]),
        stump_row(model_names[0], 1, [0.0, 1.0, 0.0], [0.2, 0.6, 0.2]),
        stump_row(model_names[2], 0, [ln2, 0.0, 0.0], [0.0] * 3, gain=2.0),
        stump_row(model_names[2], 1, [ln2, 0.0, 0.0], [0.0, ln2, 0.0], gain=4.0),
        stump_row(model_names[2], 2, [0.0] * 3, [0.0] * 3, gain=9.0, feature_no=0),
        stump_row("isolation_forest", 0, [], []),
    ]
    return write_tables(
        tmp_path_factory.mktemp("saved"),
        node_reports=[
            report_row(1, "A", gap_pct=90.0, **BASELINE_FIGURES),
            report_row(
                2, "B", gap_pct=50.0, **{**BASELINE_FIGURES, "mix_change_pct": 4.0}
            ),
        ],
        saved_models=[
            {
                "model_name": name,
                "class_names": CLASSES,
                "centres": centroids,
                **scaler_params,
            }
            for name in [*model_names, "kmeans", "isolation_forest"]
        ],
        saved_layers=layers,
        saved_trees=trees,
    )
