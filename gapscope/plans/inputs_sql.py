"""DuckDB SQL equivalents of the derived tables in ``inputs``.

The ``*_sql`` modules are plain SQL reference implementations of the jobs that have exact results, and query
views named after the input tables. They share no logic with the Spark code, and the tests require both
implementations to return the same rows.
"""

from gapscope.columns import FEATURE_COLUMNS, PERCENTAGE_COLUMNS

FEATURE_LIST = ", ".join(FEATURE_COLUMNS)
HAS_ALL_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in FEATURE_COLUMNS)
UNPACKED_FEATURES = ", ".join(
    f"x[{index}] AS {name}" for index, name in enumerate(FEATURE_COLUMNS, start=1)
)

RISK_LABEL = """CASE WHEN gap_pct > 0 AND gap_pct <= 70 THEN 'LOW'
                     WHEN gap_pct > 70 AND gap_pct <= 78 THEN 'MEDIUM'
                     WHEN gap_pct > 78 AND gap_pct <= 100 THEN 'HIGH' END"""


def with_measures_sql(source: str) -> str:
    """Build a subquery that nulls non-finite percentages in ``source`` and adds the four measures and risk label."""
    finite_exprs = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        for name in PERCENTAGE_COLUMNS
    )
    return f"""(
        SELECT *,
               demand_contr_avail / nullif(total_cardinality_oh, 0) AS avail_rate,
               demand_contr_avail / nullif(demand_selection, 0) AS demand_coverage,
               no_demand_avail / nullif(total_cardinality_oh, 0) AS no_demand_ratio,
               network_doc_lt7_pct + feeder_instock_loss_pct + mix_change_pct
                   + non_sort_loss_pct + s3p_registration_pct AS total_loss_pct,
               {RISK_LABEL} AS risk_label
        FROM (SELECT * REPLACE ({finite_exprs}) FROM {source}))"""


def standardize_sql(source: str, partition_clause: str = "") -> str:
    """Build a subquery of the feature-complete rows of ``source``, with standardised features in list column ``x``."""
    scaled_exprs = ", ".join(
        f"CASE WHEN min({name}) OVER w = max({name}) OVER w THEN 0"
        f" ELSE ({name} - avg({name}) OVER w) / stddev_pop({name}) OVER w END"
        for name in FEATURE_COLUMNS
    )
    return f"(SELECT *, [{scaled_exprs}] AS x FROM {source} WHERE {HAS_ALL_FEATURES} WINDOW w AS ({partition_clause}))"


def scale_for_model_sql(source: str, model_name: str) -> str:
    """Build a subquery that applies a saved model's scaler to the feature-complete rows of ``source``.

    The scaled features are returned in list column ``x``.
    """
    scaled_exprs = ", ".join(
        f"({name} - feature_means[{index}]) / feature_sds[{index}]"
        for index, name in enumerate(FEATURE_COLUMNS, start=1)
    )
    return f"""(
        SELECT source.*, model_name, centres, [{scaled_exprs}] AS x
        FROM {source} AS source JOIN saved_models ON model_name = '{model_name}'
        WHERE {HAS_ALL_FEATURES})"""


NODES = with_measures_sql("fulfilment_nodes")

REPORTS = with_measures_sql("(SELECT DISTINCT * FROM node_reports)")

SNAPSHOTS = with_measures_sql(
    """(
    SELECT * FROM node_reports WHERE node IS NOT NULL AND week_start IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY node, week_start ORDER BY reported_at DESC NULLS LAST, report_id DESC) = 1)"""
)

POINTS = standardize_sql(NODES)

SEGMENTS = "(SELECT DISTINCT * FROM node_segments)"
