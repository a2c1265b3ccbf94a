"""Tests for secret scanning and linking of credential parts. All credentials here are fake."""

import random
import re

from gapscope.llm.credentials import (
    COMPLEMENTARY_KINDS,
    MAX_LINK_DISTANCE,
    STRONG_KINDS,
    find_credentials,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    with_conflicting_columns,
)

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "Zq3Lw8Xv1Rt6Yp0Ks5Hd9Fg2Jb7Nm4CaUeWiOxTy"


def strong_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_credentials(spark, texts):
    return sorted(find_credentials(documents(spark, texts)).collect())


def test_strong_findings_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "toKen",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "\n",
        "🙂",
        "abc",
    ]
    parts += ["0123456789ab", ACCESS_ID, ACCESS_ID[:-1], "x/y+z.1"]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(parts, k=25)) for _ in range(500)]
    texts += ["f" * 500_000, "token" + " " * 500_000]
    for row, text in zip(scan_credentials(spark, texts), texts, strict=True):
        assert [
            tuple(span) for span in row.spans if span.kind in STRONG_KINDS
        ] == strong_spans(text or "")


def test_weak_candidates_require_counterpart_in_scope(spark):
    expected = {
        f"{RANDOM_KEY} alone": [],
        "user = alice host = db.example.com": [],
        f"https://example.com/ {RANDOM_KEY}": [],
        f"{ACCESS_ID}\n{RANDOM_KEY}": [("access", ACCESS_ID), ("key", RANDOM_KEY)],
        f"{RANDOM_KEY}{' ' * 256}{ACCESS_ID}": [
            ("key", RANDOM_KEY),
            ("access", ACCESS_ID),
        ],
        f"{RANDOM_KEY}{' ' * 257}{ACCESS_ID}": [
            ("key", RANDOM_KEY),
            ("access", ACCESS_ID),
        ],
        f"{ACCESS_ID}\r\n\r\n{RANDOM_KEY}": [("access", ACCESS_ID)],
        "[one]\nuser = alice\n[two]\npwd = hunter2": [],
        "🙂 login: alice, pwd: h!nter": [("user", "alice"), ("passphrase", "h!nter")],
        "db://bob:open-up@db.test:5432/x": [
            ("user", "bob"),
            ("passphrase", "open-up"),
            ("endpoint", "db.test:5432"),
        ],
        "host=db.example password=made-up": [
            ("endpoint", "db.example"),
            ("assign", "password=made-up"),
        ],
    }
    rows = scan_credentials(spark, list(expected))
    assert {
        t: [(s.kind, t[s.start : s.end]) for s in row.spans]
        for t, row in zip(expected, rows)
    } == expected
    assert [(link.first.kind, link.second.kind) for link in rows[-2].links] == [
        ("passphrase", "endpoint"),
        ("user", "passphrase"),
    ]


def test_detects_secret_key_after_long_session_token(spark):
    prefix = f"[default]\naws_access_key_id = {ACCESS_ID}\naws_session_token = {'MadeUp' * 150}\n"
    texts = [
        f"{prefix}{section}aws_secret_access_key = {RANDOM_KEY}"
        for section in ("", "[other]\n")
    ]
    same_section, other_section = scan_credentials(spark, texts)
    assert tuple(same_section.spans[-1]) == (
        "passphrase",
        len(texts[0]) - len(RANDOM_KEY),
        len(texts[0]),
    )
    assert [(a.kind, b.kind) for a, b in same_section.links] == [
        ("access", "assign"),
        ("access", "passphrase"),
    ]
    assert [span.kind for span in other_section.spans] == ["access", "assign"]


def test_links_match_brute_force(spark):
    rng = random.Random(2)
    prefixes = {
        "user": "user=",
        "passphrase": "pwd=",
        "endpoint": "host=",
        "access": "",
        "key": "",
    }
    complementary_pairs = {
        frozenset((a, b))
        for left, right in COMPLEMENTARY_KINDS
        for a in left
        for b in right
    }
    text, parts = "", []
    for kind in rng.choices(list(prefixes), k=600):
        value = {"access": ACCESS_ID, "key": RANDOM_KEY}.get(kind, "made-up")
        text += prefixes[kind] + value
        parts.append(((kind, len(text) - len(value), len(text)), text.count("\n\n")))
        text += rng.choice(
            [
                " ",
                " ",
                " " * MAX_LINK_DISTANCE,
                " " * (MAX_LINK_DISTANCE + 1),
                " " * 900,
                "\n\n",
            ]
        )
    expected_links = set()
    for a, scope in parts:
        candidates = [
            b
            for b, other_scope in parts
            if other_scope == scope and {a[0], b[0]} in complementary_pairs
        ]
        ranked = sorted(
            (max(b[1] - a[2], a[1] - b[2]), b[1], (a, b) if a[1] < b[1] else (b, a))
            for b in candidates
        )
        expected_links |= {
            link
            for rank, (gap, _, link) in enumerate(ranked)
            if rank == 0 or gap <= MAX_LINK_DISTANCE
        }
    linked_spans = {span for link in expected_links for span in link}
    (row,) = scan_credentials(spark, [text])
    assert row.links == sorted(expected_links)
    assert row.spans == [
        span for span, _ in parts if span in linked_spans or span[0] in STRONG_KINDS
    ]


def test_link_count_is_linear_in_span_count(spark):
    (row,) = scan_credentials(spark, ["user=alice pwd=hunter2\n" * 2000])
    assert len(row.spans) == 4000 and len(row.links) < 12 * 4000


def test_handles_duplicates_null_ids_extra_columns_and_empty_input(spark):
    texts = ["user=alice", "pwd=hunter2", ACCESS_ID, ACCESS_ID]
    docs = with_conflicting_columns(documents(spark, texts, [1, 1, None, None]))
    assert collect_sorted_rows(
        find_credentials(docs).selectExpr("doc_id", "size(spans)")
    ) == [(1, 0), (1, 0), (None, 1), (None, 1)]
    assert scan_credentials(spark, []) == []
