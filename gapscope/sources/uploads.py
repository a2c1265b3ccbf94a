"""Parse the node tables that planners upload as CSV or column-oriented JSON.

Parsing uses only built-in expressions and no shuffle, so it works on both batch and streaming DataFrames.
Invalid records are returned with a ``reject_reason`` rather than silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    posexplode,
    posexplode_outer,
    size,
    split,
    when,
)

from gapscope.columns import COUNT_COLUMNS, PERCENTAGE_COLUMNS
from gapscope.execution import union_all
from gapscope.functions.measures import finite_or_null
from gapscope.sources.schemas import FIGURE_TYPES, NODE_TYPES

_UPLOAD_COLUMNS = ("upload_id", "received_at", "week_start")

_COUNT_FIELD_PATTERN = r", *+(?:-?[0-9]{1,18})? *+"
_PERCENTAGE_FIELD_PATTERN = r", *+(?:-?[0-9]{1,18}(?:\.[0-9]+)?)? *+"
_CSV_LINE_PATTERN = rf"\A[^,]*+{_COUNT_FIELD_PATTERN * len(COUNT_COLUMNS)}{_PERCENTAGE_FIELD_PATTERN * len(PERCENTAGE_COLUMNS)}\z"

# Allowed variant types of JSON array elements for each declared column type; VOID is a JSON null.
_JSON_ELEMENT_TYPES = {
    "string": "VOID|STRING",
    "bigint": "VOID|BIGINT",
    "double": "VOID|BIGINT|DECIMAL|DOUBLE",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per CSV line, JSON array position or unreadable file.

    ``row_no`` is the 1-based line number or array position, or null for an unreadable file. ``reject_reason``
    is null for accepted rows; rejected rows keep their input in ``rejected_text``.
    """
    reject_reason = expr(
        "CASE WHEN file_format NOT IN ('csv', 'json') THEN 'unknown_format'"
        " WHEN body IS NULL OR body = '' THEN 'empty_file' END"
    )
    flagged_df = uploads.select(
        *_UPLOAD_COLUMNS,
        reject_reason.alias("reject_reason"),
        col("body").alias("rejected_text"),
    )
    return union_all(
        [
            _parse_csv(uploads.filter("file_format = 'csv' AND body != ''")),
            _parse_json(uploads.filter("file_format = 'json' AND body != ''")),
            flagged_df.filter("reject_reason IS NOT NULL"),
        ]
    )


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed node rows that passed validation."""
    return parsed_df.filter("reject_reason IS NULL").select(
        *_UPLOAD_COLUMNS, "row_no", *NODE_TYPES
    )


def select_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected CSV lines, JSON records and files to quarantine."""
    rejected_df = parsed_df.filter("reject_reason IS NOT NULL")
    return rejected_df.select(
        "upload_id", "row_no", "week_start", "rejected_text", "reject_reason"
    )


def _parse_csv(uploads: DataFrame) -> DataFrame:
    lines = uploads.select(
        *_UPLOAD_COLUMNS, posexplode(split("body", r"\r?\n")).alias("position", "line")
    )
    lines = lines.filter("position > 0 AND trim(line) != ''").withColumn(
        "fields", split("line", ",")
    )
    reject_reason = (
        when(size("fields") != len(NODE_TYPES), "wrong_field_count")
        .when(expr("trim(fields[0]) = ''"), "missing_node")
        .when(~col("line").rlike(_CSV_LINE_PATTERN), "not_a_number")
    )
    return lines.withColumn("reject_reason", reject_reason).selectExpr(
        *_UPLOAD_COLUMNS,
        "position + 1 AS row_no",
        *(
            f"try_cast(nullif(trim(get(fields, {index})), '') AS {dtype}) AS {name}"
            for index, (name, dtype) in enumerate(NODE_TYPES.items())
        ),
        "reject_reason",
        "IF(reject_reason IS NULL, NULL, line) AS rejected_text",
    )


def _parse_json(uploads: DataFrame) -> DataFrame:
    documents = _with_json_document(uploads)
    arrays_df = documents.selectExpr(
        *_UPLOAD_COLUMNS,
        "body",
        "document IS NOT NULL AS is_object",
        *(
            f"try_cast(document.{name} AS array<variant>) AS {name}"
            for name in NODE_TYPES
        ),
    ).withColumn("file_reason", _json_reject_reason())
    exploded_df = arrays_df.selectExpr(
        *_UPLOAD_COLUMNS,
        "file_reason",
        "IF(file_reason IS NULL, NULL, body) AS file_text",
        f"IF(file_reason IS NULL, arrays_zip({', '.join(NODE_TYPES)}), NULL) AS cells",
    ).select(
        *_UPLOAD_COLUMNS,
        "file_reason",
        "file_text",
        posexplode_outer("cells").alias("position", "cell"),
    )
    typed_df = (
        exploded_df.filter("file_reason IS NOT NULL OR position IS NOT NULL")
        .selectExpr(
            "*",
            "nullif(trim(try_cast(cell.node AS string)), '') AS node",
            *(
                f"try_cast(cell.{name} AS {dtype}) AS {name}"
                for name, dtype in FIGURE_TYPES.items()
            ),
        )
        .withColumns({name: finite_or_null(name) for name in PERCENTAGE_COLUMNS})
    )
    return typed_df.selectExpr(
        *_UPLOAD_COLUMNS,
        "position + 1 AS row_no",
        *NODE_TYPES,
        "coalesce(file_reason, IF(node IS NULL, 'missing_node', NULL)) AS reject_reason",
        "coalesce(file_text, IF(node IS NULL, to_json(cell), NULL)) AS rejected_text",
    )


def _with_json_document(uploads: DataFrame) -> DataFrame:
    """Add a ``document`` struct of the 12 node fields as variants, null unless the body is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the body is wrapped in an
    array with a sentinel containing its MD5 hash, and accepted only if that sentinel is parsed intact.
    """
    fields = ", ".join(f"{name}: variant" for name in NODE_TYPES)
    schema = f"parts array<struct<{fields}, `end of upload`: string>>, damage string"
    wrapped_body = expr(
        """concat('{"parts":[', body, ',{"end of upload":"', md5(body), '"}]}')"""
    )
    parsed_df = uploads.withColumn(
        "json", from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS)
    )
    is_valid = "json.damage IS NULL AND size(json.parts) = 2 AND get(json.parts, 1).`end of upload` = md5(body)"
    return parsed_df.withColumn(
        "document", expr(f"IF({is_valid}, get(json.parts, 0), NULL)")
    )


def _json_reject_reason() -> Column:
    missing_array = " OR ".join(f"{name} IS NULL" for name in NODE_TYPES)
    length_mismatch = " OR ".join(
        f"size({name}) != size(node)" for name in FIGURE_TYPES
    )
    type_mismatch = " OR ".join(
        f"exists({name}, value -> NOT schema_of_variant(value) RLIKE '^({_JSON_ELEMENT_TYPES[dtype]})')"
        for name, dtype in NODE_TYPES.items()
    )
    return expr(
        f"CASE WHEN NOT is_object THEN 'invalid_json' WHEN {missing_array} THEN 'missing_array'"
        f" WHEN {length_mismatch} THEN 'uneven_arrays' WHEN {type_mismatch} THEN 'wrong_type' END"
    )
