"""Small test tables covering edge cases. All data, including the corrupted uploads, is synthetic."""

import json
from datetime import timedelta

from gapscope.sources.schemas import NODE_TYPES
from tests.support import NOON, node_row, report_row, week

NAN, INF = float("nan"), float("inf")

EDGE_CASE_NODE_CODES = [
    "A",
    "a",
    " A",
    "A ",
    "",
    "Ω",
    "é",
    "e\u0301",
    "\uffee",
    "\U0001f600",
    "Z" * 300,
    "it's",
]

EDGE_CASE_FIGURES = [
    *(
        {"gap_pct": gap}
        for gap in (
            0.0,
            -1.0,
            0.1,
            70.0,
            70.1,
            78.0,
            78.1,
            100.0,
            100.1,
            NAN,
            INF,
            -INF,
            None,
        )
    ),
    {"demand_selection": 0},
    {"total_cardinality_oh": 0},
    {"total_cardinality_oh": None},
    {"no_demand_avail": -5},
    {"mix_change_pct": NAN},
    {"network_doc_gt7_inv_lt7": INF},
    {"non_sort_loss_pct": 250.0},
    {
        "demand_contr_avail": 2**63 - 1,
        "no_demand_avail": 2**63 - 1,
        "mix_change_pct": None,
    },
    {**dict.fromkeys(list(NODE_TYPES)[1:]), "gap_pct": 99.0},
    {"gap_pct": 99.0, "mix_change_pct": 60.0, "s3p_registration_pct": 60.0},
]


def make_nodes():
    edge_cases = [
        node_row(f"odd-{i}", 100 + i, **overrides)
        for i, overrides in enumerate(EDGE_CASE_FIGURES)
    ]
    copies = [node_row(f"copy-{i}", 7) for i in range(15)]
    return [
        *(node_row(code, i) for i, code in enumerate(EDGE_CASE_NODE_CODES)),
        *edge_cases,
        *copies,
    ]


def make_reports():
    rows = [
        report_row(i, code, i % 3) for i, code in enumerate(EDGE_CASE_NODE_CODES * 4)
    ]
    rows += [
        report_row(100 + i, f"odd-{i}", i % 2, **overrides)
        for i, overrides in enumerate(EDGE_CASE_FIGURES)
    ]
    rows += [report_row(200 + i, "busy", i % 2, reported_at=NOON) for i in range(40)]
    rows += [
        report_row(300, "busy", 0, reported_at=None),
        report_row(301, "undated", 0, reported_at=None),
        report_row(302, "undated", 0, reported_at=None),
        report_row(303, None),
        report_row(304, "weekless", week_start=None),
        report_row(305, "spoilt", 1),
        report_row(306, "spoilt", 1, mix_change_pct=None),
        report_row(307, "alone", 9),
        report_row(308, "A", 0, reported_at=NOON - timedelta(days=3)),
    ]
    return rows + rows[::7]


def to_csv_text(rows, newline="\n"):
    lines = [
        ",".join("" if row[name] is None else str(row[name]) for name in NODE_TYPES)
        for row in rows
    ]
    return newline.join([",".join(NODE_TYPES), *lines])


def to_json_text(rows, **overrides):
    return json.dumps(
        {**{name: [row[name] for row in rows] for name in NODE_TYPES}, **overrides}
    )


def uploads():
    base_rows = [
        node_row("A", 1),
        node_row(" a ", 2),
        node_row("new", 3),
        node_row("A", 4, gap_pct=None),
    ]
    files = [
        ("csv", to_csv_text(make_nodes())),
        (
            "csv",
            "\ufeff"
            + to_csv_text(base_rows, "\r\n")
            + "\r\n\r\n   \r\n"
            + to_csv_text(base_rows),
        ),
        ("csv", to_csv_text([])),
        ("csv", ""),
        ("csv", None),
        ("CSV", to_csv_text(base_rows)),
        (
            "json",
            to_json_text(
                [*base_rows, node_row(None), node_row("  ")], remark="sent late"
            ),
        ),
        ("json", to_json_text([])),
        ("json", to_json_text(base_rows)[:-9]),
        ("json", to_json_text(base_rows, gap_pct=[1.0])),
        ("json", to_json_text(base_rows, demand_selection=["1", "2", "3", "4"])),
        ("json", None),
    ]
    return [
        {
            "upload_id": i,
            "received_at": NOON - timedelta(hours=i % 2),
            "week_start": week(0),
            "file_format": file_format,
            "body": body,
        }
        for i, (file_format, body) in enumerate(files)
    ]


def segments():
    codes = [row["node"] for row in make_nodes()] + ["closed"]
    schemes = {
        "thirds": [i % 3 for i in range(len(codes))],
        "patchy": [(None, -1, 5, 2**40, -7)[i % 5] for i in range(len(codes))],
        "one": [0] * 10,
        "singles": range(8),
        "loner": [0, 1, 1, 1],
        "noise": [-1, -1, None],
    }
    rows = [
        {"node": code, "scheme": scheme, "segment_no": label}
        for scheme, labels in schemes.items()
        for code, label in zip(codes, labels)
    ]
    rows += [
        {"node": f"copy-{i}", "scheme": "copies", "segment_no": i % 2} for i in range(4)
    ]
    return rows + rows[::9]


def make_runs():
    run_specs = [
        ("tie", "random_forest", "finished", 2),
        ("tie", "logistic_regression", "finished", 1),
        ("tie", "home_made", "finished", 1),
        ("rerun", "boosted_trees", "finished", 1),
        ("rerun", "boosted_trees", "finished", 2),
        ("rerun", "boosted_trees", "failed", 3),
        ("unfinished", "random_forest", None, 1),
        ("silent", "random_forest", "finished", 1),
    ]
    return [
        {
            "run_id": run_id,
            "experiment": experiment,
            "model_name": model_name,
            "run_status": status,
            "started_at": NOON + timedelta(hours=hour),
            "class_names": (
                ["MEDIUM", "HIGH"] if run_id == 4 else ["HIGH", "LOW", "MEDIUM"]
            ),
        }
        for run_id, (experiment, model_name, status, hour) in enumerate(run_specs)
    ]


def make_predictions():
    outcomes = [
        (0, 0, [0.9, 0.1, 0.0]),
        (0, 2, [0.0, 0.0, 1.0]),
        (0, None, None),
        (0, 0, [NAN, 0.5, 0.5]),
        (0, 0, [None, 0.5, 0.5]),
        (1, 7, [0.2]),
        (1, -1, [0.0, 1.5, 0.0]),
        (2, 2, [0.2, 0.2, 0.5]),
        (-1, -1, [0.3, 0.3, 0.3]),
        (3, 3, [0.1, 0.1, 0.1, 0.7]),
        (None, 0, [1.0, 0.0, 0.0]),
    ]
    rows = [
        {
            "run_id": run_id,
            "sample_id": sample_id,
            "true_code": true_code,
            "predicted_code": predicted_code,
            "probability": probability,
            "logged_at": NOON + timedelta(hours=100 * sample_id),
        }
        for run_id in (*range(7), 99)
        for sample_id, (true_code, predicted_code, probability) in enumerate(outcomes)
    ]
    return rows + rows[::4]


def make_losses():
    steps = [(epoch, batch) for epoch in range(1, 15) for batch in (1, 2)]
    entries = [
        (1, epoch, "train", batch, 32, 1 / epoch + batch) for epoch, batch in steps
    ]
    entries += [
        (1, epoch, "val", batch, 10 * batch, max(0.25, 1 / epoch))
        for epoch, batch in steps
    ]
    entries += [
        (1, 2, "train", 1, 32, None),
        (2, 1, "train", 1, 32, NAN),
        (2, 2, "train", 1, 32, 0.5),
        (2, 3, "val", 1, 0, 0.5),
        (2, 70_000, "train", 1, 32, 0.7),
        (2, 200_000, "train", 1, 32, INF),
        (3, 1, "test", 1, 32, 0.1),
    ]
    columns = ("run_id", "epoch_no", "phase", "batch_no", "n_rows", "loss")
    rows = [
        {**dict(zip(columns, entry)), "logged_at": NOON + timedelta(seconds=i)}
        for i, entry in enumerate(entries)
    ]
    return rows + rows[::5]


def make_all_tables():
    return {
        "fulfilment_nodes": make_nodes(),
        "node_reports": make_reports(),
        "node_uploads": uploads(),
        "node_segments": segments(),
        "model_runs": make_runs(),
        "prediction_log": make_predictions(),
        "batch_losses": make_losses(),
    }
