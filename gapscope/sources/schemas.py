"""Input table schemas, declared as mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from gapscope.columns import COUNT_COLUMNS, PERCENTAGE_COLUMNS

FIGURE_TYPES = {
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
    **dict.fromkeys(PERCENTAGE_COLUMNS, "double"),
}
NODE_TYPES = {"node": "string", **FIGURE_TYPES}

VERTEX_TYPE = (
    "struct<feature_no:int,threshold:double,left_no:int,right_no:int,"
    "gain:double,n_rows:bigint,leaf_values:array<double>>"
)

TABLE_TYPES = {
    "fulfilment_nodes": NODE_TYPES,
    "node_reports": {
        "report_id": "bigint",
        "node": "string",
        "week_start": "date",
        "reported_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **FIGURE_TYPES,
    },
    "node_uploads": {
        "upload_id": "bigint",
        "received_at": "timestamp_ntz",
        "week_start": "date",
        "file_format": "string",
        "body": "string",
    },
    "node_segments": {"node": "string", "scheme": "string", "segment_no": "bigint"},
    "model_runs": {
        "run_id": "bigint",
        "experiment": "string",
        "model_name": "string",
        "run_status": "string",
        "started_at": "timestamp_ntz",
        "class_names": "array<string>",
    },
    "prediction_log": {
        "run_id": "bigint",
        "sample_id": "bigint",
        "true_code": "int",
        "predicted_code": "int",
        "probability": "array<double>",
        "logged_at": "timestamp_ntz",
    },
    "batch_losses": {
        "run_id": "bigint",
        "epoch_no": "int",
        "phase": "string",
        "batch_no": "int",
        "n_rows": "bigint",
        "loss": "double",
        "logged_at": "timestamp_ntz",
    },
    "saved_models": {
        "model_name": "string",
        "class_names": "array<string>",
        "feature_means": "array<double>",
        "feature_sds": "array<double>",
        "centres": "array<array<double>>",
    },
    "saved_layers": {
        "model_name": "string",
        "layer_no": "int",
        "layer_kind": "string",
        "weights": "array<array<double>>",
        "bias": "array<double>",
        "gamma": "array<double>",
        "running_mean": "array<double>",
        "running_var": "array<double>",
        "epsilon": "double",
    },
    "saved_trees": {
        "model_name": "string",
        "tree_no": "int",
        "vertices": f"array<{VERTEX_TYPE}>",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
