"""Tests for schema validation on read and upload parsing. The corrupted files are synthetic."""

import json
import math
import re

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapscope.columns import COUNT_COLUMNS
from gapscope.execution import collect_bounded, create_small_dataframe
from gapscope.sources.schemas import NODE_TYPES, TABLE_TYPES, to_ddl
from gapscope.sources.tables import (
    SchemaMismatchError,
    nodes_from_columns,
    read_nodes,
    read_table,
)
from gapscope.sources.uploads import accepted_rows, parse_uploads, select_rejected_rows
from tests.awkward_tables import to_csv_text, to_json_text
from tests.support import MONDAY, NOON, node_row

VALID_ROWS = [node_row("A", 1), node_row("B", 2)]
DOCUMENT = to_json_text(VALID_ROWS)


def parse_bodies(spark, file_format, bodies):
    rows = [(i, NOON, MONDAY, file_format, body) for i, body in enumerate(bodies)]
    return parse_uploads(
        create_small_dataframe(spark, rows, to_ddl(TABLE_TYPES["node_uploads"]))
    )


def with_json_entry(key, value):
    return f'{DOCUMENT[:-1]}, "{key}": {value}}}'


@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (lambda pdf: pdf.drop(columns="gap_pct"), "gap_pct is missing"),
        (
            lambda pdf: pdf.astype({"demand_selection": float}),
            "demand_selection is double",
        ),
    ],
)
def test_missing_or_mistyped_column_raises_schema_mismatch(
    spark, tmp_path, spoil, message
):
    spoil(pd.DataFrame(VALID_ROWS)).to_parquet(tmp_path / "fulfilment_nodes.parquet")
    with pytest.raises(SchemaMismatchError, match=message):
        read_table(spark, str(tmp_path), "fulfilment_nodes")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_node_tables_round_trip(spark, tmp_path, file_format):
    nodes_pdf = pd.DataFrame(VALID_ROWS).rename(
        columns={"total_cardinality_oh": "total_cardinality_OH"}
    )
    nodes_from_columns(spark, nodes_pdf).write.save(
        f"{tmp_path}/nodes", format=file_format, header=True
    )
    assert [
        row.asDict()
        for row in read_nodes(spark, f"{tmp_path}/nodes", file_format)
        .sort("node")
        .collect()
    ] == VALID_ROWS


def test_collect_bounded_raises_when_row_limit_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_invalid_csv_lines_are_quarantined_with_raw_text_and_reason(spark):
    lines = [
        to_csv_text([node_row(" ")]),
        "too,few",
        "",
        to_csv_text([node_row("A", gap_pct="74.2%")]).split("\n")[1],
    ]
    rejected = (
        select_rejected_rows(parse_bodies(spark, "csv", ["\n".join(lines)]))
        .sort("row_no")
        .collect()
    )
    expected_reasons = [
        (2, "missing_node"),
        (3, "wrong_field_count"),
        (5, "not_a_number"),
    ]
    assert [(row.row_no, row.reject_reason) for row in rejected] == expected_reasons
    assert rejected[1].rejected_text == "too,few"


def reference_csv_rows(body):
    for line_no, line in enumerate(re.split("\r?\n", body), start=1):
        node, *fields = [field.strip(" ") for field in line.split(",")]
        patterns = ["(-?[0-9]{1,18})?"] * 4 + [r"(-?[0-9]{1,18}(\.[0-9]+)?)?"] * 7
        if (
            line_no > 1
            and node
            and len(fields) == 11
            and all(map(re.fullmatch, patterns, fields))
        ):
            numbers = [
                (int if i < 4 else float)(field) if field else None
                for i, field in enumerate(fields)
            ]
            yield (line_no, node, *numbers)


EDGE_CASE_FIELDS = [
    "1.5",
    "1.",
    ".5",
    "+1",
    "1e3",
    "NaN",
    "\t1",
    "1\r",
    "1 2",
    "٣",
    "9" * 18,
    "9" * 19,
    "-",
    "1,2",
    '"1"',
]
CSV_LINES = st.builds(
    lambda node, fields, position, edge_case: ",".join(
        [node, *fields[:position], edge_case, *fields[position:]]
    ),
    st.sampled_from(["A", " b ", "", "\t", "Ω "]),
    st.lists(st.sampled_from(["", " ", "7", " -007 "]), min_size=10, max_size=10),
    st.integers(0, 10),
    st.sampled_from(EDGE_CASE_FIELDS),
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(CSV_LINES, min_size=80, max_size=80), st.sampled_from(["\n", "\r\n"]))
def test_csv_parsing_matches_python_reference(spark, lines, newline):
    body = newline.join(lines)
    rows = (
        accepted_rows(parse_bodies(spark, "csv", [body]))
        .select("row_no", *NODE_TYPES)
        .sort("row_no")
        .collect()
    )
    assert rows == list(reference_csv_rows(body))


def test_json_documents_are_strictly_validated(spark):
    expected_reasons = {
        f" \n{DOCUMENT}\t": None,
        with_json_entry("extra", '{"a": 1, "a": [true]}'): None,
        with_json_entry("end of upload", "[1]"): None,
        with_json_entry("NODE", "7"): None,
        '{"gap_pct": "replaced later", ' + DOCUMENT[1:]: None,
        DOCUMENT + " x": "invalid_json",
        DOCUMENT + "]": "invalid_json",
        DOCUMENT + DOCUMENT: "invalid_json",
        f"{DOCUMENT},{DOCUMENT}": "invalid_json",
        f"[{DOCUMENT}]": "invalid_json",
        "\ufeff" + DOCUMENT: "invalid_json",
        DOCUMENT.replace('"', "'"): "invalid_json",
        DOCUMENT[:-1]: "invalid_json",
        DOCUMENT[:-1] + ",}": "invalid_json",
        "null": "invalid_json",
        " ": "invalid_json",
        with_json_entry("gap_pct", "[NaN, 1]"): "invalid_json",
        with_json_entry("gap_pct", "[01, 1]"): "invalid_json",
        with_json_entry("extra", "[1, oops]"): "invalid_json",
        DOCUMENT.replace("gap_pct", "Gap_pct"): "missing_array",
        with_json_entry("gap_pct", "null"): "missing_array",
        with_json_entry("gap_pct", '"[1, 2]"'): "missing_array",
        with_json_entry("gap_pct", "[1]"): "uneven_arrays",
        with_json_entry("gap_pct", '["1", 2]'): "wrong_type",
        with_json_entry("gap_pct", "[true, 2]"): "wrong_type",
        with_json_entry("gap_pct", "[[1], 2]"): "wrong_type",
        with_json_entry("node", "[1, 2]"): "wrong_type",
        with_json_entry("demand_selection", "[1.0, 2]"): "wrong_type",
        with_json_entry("demand_selection", "[1e2, 2]"): "wrong_type",
        with_json_entry("demand_selection", f"[{2**63}, 2]"): "wrong_type",
    }
    rows = (
        parse_bodies(spark, "json", expected_reasons)
        .select("upload_id", "reject_reason")
        .distinct()
        .collect()
    )
    assert {
        list(expected_reasons)[upload_id]: reason for upload_id, reason in rows
    } == expected_reasons


def test_json_values_are_parsed_exactly(spark):
    bodies = [
        with_json_entry("node", r'[" Ω\t ", "a\"b"]'),
        with_json_entry("demand_selection", f"[{2**63 - 1}, {-(2**63)}]"),
        with_json_entry("gap_pct", "[74, 7.42e1]"),
        with_json_entry("gap_pct", f"[0.1234567890123456789, {10**30}]"),
        with_json_entry("gap_pct", "[null, 1e999]"),
    ]
    rows = accepted_rows(parse_bodies(spark, "json", bodies)).collect()
    assert len(rows) == 2 * len(bodies)
    for row in rows:
        expected = {
            name: values[row.row_no - 1]
            for name, values in json.loads(bodies[row.upload_id]).items()
        }
        assert row.node == expected["node"].strip(" ")
        assert [row[name] for name in COUNT_COLUMNS] == [
            expected[name] for name in COUNT_COLUMNS
        ]
        assert row.gap_pct == (
            None
            if expected["gap_pct"] in (None, math.inf)
            else float(expected["gap_pct"])
        )
