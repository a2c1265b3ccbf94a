"""DuckDB SQL equivalents of the jobs in ``ingestion``."""

from gapscope.columns import COUNT_COLUMNS, RAW_METRIC_COLUMNS, PERCENTAGE_COLUMNS
from gapscope.plans.inputs_sql import REPORTS, RISK_LABEL, SNAPSHOTS

_FIGURES = ", ".join(RAW_METRIC_COLUMNS)
_TYPES = {
    name: "BIGINT" if name in COUNT_COLUMNS else "DOUBLE" for name in RAW_METRIC_COLUMNS
}
_CSV_NUMBER_PATTERNS = {
    "BIGINT": "(-?[0-9]{1,18})?",
    "DOUBLE": "(-?[0-9]{1,18}([.][0-9]+)?)?",
}
_JSON_ELEMENT_CHECKS = {
    "VARCHAR": "json_type(e) = 'VARCHAR'",
    "BIGINT": "json_type(e) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(e::VARCHAR AS BIGINT) IS NOT NULL",
    "DOUBLE": "json_type(e) IN ('BIGINT', 'UBIGINT', 'DOUBLE')",
}

_CSV_FIELDS = list(enumerate(_TYPES.items(), start=2))
_CSV_VALUES = ", ".join(
    f"TRY_CAST(f[{i}] AS {sql_type}) AS {name}" for i, (name, sql_type) in _CSV_FIELDS
)
_CSV_MATCHES_SCHEMA = " AND ".join(
    f"regexp_full_match(f[{i}], '{_CSV_NUMBER_PATTERNS[sql_type]}')"
    for i, (_, sql_type) in _CSV_FIELDS
)

_CSV_LINES = f"""(
    SELECT upload_id, received_at, row_no::INT AS row_no, week_start, f[1] AS node, {_CSV_VALUES},
           len(f) = 12 AND f[1] != '' AND {_CSV_MATCHES_SCHEMA} AS accepted
    FROM (SELECT *, [trim(field, ' ') FOR field IN string_split(line, ',')] AS f
          FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS row_no
                FROM (SELECT * EXCLUDE (body), regexp_split_to_array(body, '\\r?\\n') AS lines
                      FROM node_uploads WHERE file_format = 'csv'))
          WHERE row_no > 1 AND trim(line, ' ') != ''))"""

_JSON_MATCHES_SCHEMA = " AND ".join(
    f"json_type(doc -> '{name}') = 'ARRAY' AND json_array_length(doc, '{name}') = n_rows"
    f" AND len([e FOR e IN json_extract(doc, '$.{name}[*]')"
    f" IF json_type(e) != 'NULL' AND NOT ({_JSON_ELEMENT_CHECKS[sql_type]})]) = 0"
    for name, sql_type in {"node": "VARCHAR", **_TYPES}.items()
)

_JSON_DOCUMENTS = f"""(
    SELECT *, json_array_length(doc, 'node')::BIGINT AS n_rows
    FROM (SELECT *, IF(json_valid(body), body, NULL)::JSON AS doc FROM node_uploads WHERE file_format = 'json')
    WHERE {_JSON_MATCHES_SCHEMA})"""

_JSON_VALUES = ", ".join(
    f"TRY_CAST(unnest(doc ->> '$.{name}[*]') AS {sql_type}) AS {name}"
    for name, sql_type in _TYPES.items()
)

_JSON_POSITIONS = f"""(
    SELECT *, coalesce(node != '', false) AS accepted
    FROM (SELECT upload_id, received_at, unnest(generate_series(1, n_rows))::INT AS row_no, week_start,
                 trim(unnest(doc ->> '$.node[*]'), ' ') AS node, {_JSON_VALUES}
          FROM {_JSON_DOCUMENTS}))"""

UPLOAD_ROWS = f"(SELECT * FROM {_CSV_LINES} UNION ALL SELECT * FROM {_JSON_POSITIONS})"

CSV_UPLOAD_INGEST = f"""
SELECT upload_id, row_no AS line_no, week_start, node, {_FIGURES} FROM {_CSV_LINES} WHERE accepted
"""

JSON_UPLOAD_INGEST = f"""
SELECT upload_id, row_no, week_start, node, {_FIGURES} FROM {_JSON_POSITIONS} WHERE accepted
"""

UPLOAD_LOAD_AUDIT = f"""
WITH readable AS (
    SELECT upload_id FROM node_uploads WHERE file_format = 'csv' AND body != ''
    UNION ALL SELECT upload_id FROM {_JSON_DOCUMENTS})
SELECT upload_id, count(*) FILTER (accepted) AS n_accepted, count(*) FILTER (NOT accepted) AS n_rejected,
       count(DISTINCT node) FILTER (accepted) AS n_nodes,
       CASE WHEN upload_id NOT IN (FROM readable) THEN 'unreadable'
            WHEN n_rejected = 0 THEN 'clean' ELSE 'dirty' END AS load_status
FROM node_uploads LEFT JOIN {UPLOAD_ROWS} USING (upload_id) GROUP BY upload_id
"""

REPORT_VALIDATION = f"""
SELECT * FROM (
    SELECT report_id, unnest([
        IF(node IS NULL OR week_start IS NULL, 'missing_key', NULL),
        IF(list_count([{_FIGURES}]) < 11, 'missing_figure', NULL),
        IF(least({", ".join(COUNT_COLUMNS)}) < 0, 'negative_count', NULL),
        IF(demand_selection = 0 OR total_cardinality_oh = 0, 'zero_denominator', NULL),
        IF(least({", ".join(PERCENTAGE_COLUMNS)}) < 0 OR greatest({", ".join(PERCENTAGE_COLUMNS)}) > 100,
           'percent_range', NULL),
        IF(total_cardinality_oh != demand_contr_avail::HUGEINT + no_demand_avail, 'stock_identity', NULL),
        IF(abs(gap_pct - 100 * (1 - demand_coverage)) > 0.051, 'gap_identity', NULL)
    ]) AS rule_name, node, week_start
    FROM {REPORTS})
WHERE rule_name IS NOT NULL
"""

WEEKLY_SNAPSHOT_MERGE = (
    f"SELECT node, week_start, report_id, {_FIGURES} FROM {SNAPSHOTS}"
)

UPLOAD_SNAPSHOT_UPSERT = f"""
WITH snapshots AS {SNAPSHOTS},
changes AS (
    SELECT * FROM {UPLOAD_ROWS} WHERE accepted
    QUALIFY row_number() OVER (
        PARTITION BY node, week_start ORDER BY received_at DESC, upload_id DESC, row_no DESC) = 1)
SELECT *, {RISK_LABEL} AS risk_label FROM (
    SELECT node, week_start, IF(report_id IS NULL, 'inserted', 'updated') AS merge_action, upload_id, {_FIGURES}
    FROM changes LEFT JOIN (SELECT node, week_start, report_id FROM snapshots) USING (node, week_start)
    UNION ALL
    SELECT node, week_start, 'kept', NULL, {_FIGURES} FROM snapshots ANTI JOIN changes USING (node, week_start))
"""
