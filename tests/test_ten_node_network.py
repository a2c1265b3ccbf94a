"""Tests on a ten-node network with high-precision reference values for labels, clusters and scores."""

import numpy as np
import pytest

from gapscope.plans import availability
from gapscope.sources.schemas import NODE_TYPES
from tests.support import local, write_tables

# One week of metrics for the ten nodes, in the column order of the node table.
NODES = [
    ("TVN", 148403, 57251, 27994, 29257, 81.1, 20.1, 0.2, 9.1, 6.3, 6.8, 31.5),
    ("HUB", 93265, 59515, 35103, 24412, 62.4, 24.1, 0.1, 6.1, 4.9, 7.3, 18.6),
    ("VSK", 186684, 59995, 36666, 23329, 80.4, 21.9, 1.3, 7.8, 19.4, 7.5, 32.1),
    ("BBN", 219762, 117176, 54559, 62617, 75.2, 23.3, 2.4, 7.6, 24.2, 6.5, 22.9),
    ("GUW", 234316, 226238, 65856, 160382, 71.9, 24.6, 2.4, 8.1, 14.4, 7.4, 19.5),
    ("IDR", 188707, 113998, 46293, 67705, 75.5, 23.7, 1.7, 6.9, 19.2, 5.5, 19.2),
    ("JAI", 223838, 210997, 57405, 153592, 74.4, 24.9, 2.2, 12.2, 16.9, 6.1, 16.5),
    ("LUD", 179382, 201814, 59308, 142506, 66.9, 25.6, 1.5, 6.8, 8.0, 5.5, 13.0),
    ("NAG", 222515, 122240, 50461, 71779, 77.3, 23.3, 2.0, 7.2, 18.1, 6.3, 13.5),
    ("PAT", 186694, 188407, 55928, 132479, 70.0, 24.8, 2.0, 9.2, 13.1, 6.9, 14.9),
]

SEGMENTS = {
    0: {"BBN", "GUW", "IDR", "JAI", "LUD", "NAG", "PAT"},
    1: {"HUB"},
    2: {"TVN", "VSK"},
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rows = [dict(zip(NODE_TYPES, node)) for node in NODES]
    return write_tables(tmp_path_factory.mktemp("ten"), fulfilment_nodes=rows)


def group_nodes_by(pdf, column):
    return {value: set(group.node) for value, group in pdf.groupby(column)}


def test_risk_labels_and_metrics(spark, data_dir):
    report = local(availability.node_risk_report(spark, data_dir))
    assert group_nodes_by(report, "risk_label") == {
        "HIGH": {"TVN", "VSK"},
        "MEDIUM": {"BBN", "GUW", "IDR", "JAI", "NAG"},
        "LOW": {"HUB", "LUD", "PAT"},
    }
    metrics = report.set_index("node").loc["TVN", "avail_rate":"total_loss_pct"]
    assert metrics.tolist() == pytest.approx(
        [0.488970, 0.188635, 0.511030, 73.8], abs=1e-6
    )
