"""DuckDB SQL equivalents of the jobs in ``features`` that have exact results."""

from gapscope.columns import FEATURE_COLUMNS
from gapscope.plans.inputs_sql import (
    FEATURE_LIST,
    NODES,
    POINTS,
    SNAPSHOTS,
    UNPACKED_FEATURES,
    HAS_ALL_FEATURES,
    standardize_sql,
)


def _label_codes_sql(order_by: str) -> str:
    return f"""
    WITH labels AS (SELECT node, week_start, risk_label FROM {SNAPSHOTS}),
    codes AS (
        SELECT risk_label, (row_number() OVER (ORDER BY {order_by}) - 1)::INT AS label_code
        FROM labels WHERE risk_label IS NOT NULL GROUP BY risk_label)
    SELECT node, week_start, risk_label, label_code FROM labels LEFT JOIN codes USING (risk_label)
    """


def _correlations_sql(source: str) -> str:
    columns = [*FEATURE_COLUMNS, "gap_pct"]
    return f"""
    WITH cells AS (
        SELECT row_no, unnest({columns}) AS name, unnest([{FEATURE_LIST}, gap_pct]) AS value
        FROM (SELECT *, row_number() OVER () AS row_no FROM {source})),
    measured AS (
        SELECT a.name AS column_a, b.name AS column_b, count(*) AS n_pairs,
               IF(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
                   AS correlation
        FROM cells AS a JOIN cells AS b USING (row_no)
        WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY 1, 2)
    SELECT column_a, column_b, coalesce(n_pairs, 0) AS n_pairs, correlation
    FROM (SELECT column_a, unnest({columns}) AS column_b FROM (SELECT unnest({columns}) AS column_a))
    LEFT JOIN measured USING (column_a, column_b)
    """


LABEL_CODES_ALPHABETICAL = _label_codes_sql("risk_label")

LABEL_CODES_BY_FREQUENCY = _label_codes_sql("count(*) DESC, risk_label")

FEATURE_VECTORS = f"SELECT node, week_start, {FEATURE_LIST}, risk_label FROM {SNAPSHOTS} WHERE {HAS_ALL_FEATURES}"

SCALER_STATISTICS = f"""
SELECT feature_name, feature_no::INT AS feature_no, count(value) AS n_rows, avg(value) AS feature_mean,
       IF(min(value) = max(value), 0, stddev_pop(value)) AS feature_sd
FROM (SELECT unnest({list(FEATURE_COLUMNS)}) AS feature_name, unnest(range({len(FEATURE_COLUMNS)})) AS feature_no)
LEFT JOIN (
    SELECT unnest({list(FEATURE_COLUMNS)}) AS feature_name, unnest([{FEATURE_LIST}]) AS value
    FROM {SNAPSHOTS} WHERE {HAS_ALL_FEATURES}) USING (feature_name)
GROUP BY 1, 2
"""

STANDARDIZED_NODES = f"SELECT node, {UNPACKED_FEATURES} FROM {POINTS}"

WEEKLY_STANDARDIZED_SNAPSHOTS = f"""
SELECT node, week_start, {UNPACKED_FEATURES} FROM {standardize_sql(SNAPSHOTS, "PARTITION BY week_start")}
"""

FEATURE_CORRELATION = _correlations_sql(SNAPSHOTS)

NODE_FEATURE_CORRELATION = _correlations_sql(NODES)
