"""Scan for secrets and link the parts of multi-part credentials.

A username, host or high-entropy string is a weak signal on its own, but forms a usable credential together with its
counterpart. These weak candidates are therefore reported only if a complementary part occurs in the same scope: the
same paragraph or configuration file section. An interval join links all nearby counterparts. A part with none in
range is linked to its nearest counterpart in the scope, regardless of distance.
"""

from __future__ import annotations

import math
import re
from bisect import bisect, bisect_left
from collections import Counter, defaultdict
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    inline,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
    when,
)

from gapscope.execution import materialize
from gapscope.llm.batches import with_text_columns
from gapscope.llm.detectors import SPAN_TYPE, Detector, Span, detect

# Within this many code points, a part is linked to all its counterparts, not just the nearest.
MAX_LINK_DISTANCE = 256

_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_SCOPE_BREAK = re.compile(r"\n[ \t\r]*+(?=\n|\[|---)")
_MIN_KEY_ENTROPY = 4.0


def _make_assignment_detector(kind: str, key_regex: str, value_regex: str) -> Detector:
    """Build a detector for values assigned to a key that matches ``key_regex``."""
    return Detector(
        kind,
        f"(?i)(?<![a-z])(?:{key_regex}){_ASSIGNMENT_PATTERN}({value_regex})",
        f"""(?i)({key_regex})["']? *[:=]""",
        group=1,
    )


def _has_high_entropy(match: re.Match) -> bool:
    char_probs = [count / len(match[0]) for count in Counter(match[0]).values()]
    has_all_char_classes = all(
        re.search(char_class, match[0]) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return (
        has_all_char_classes
        and -sum(p * math.log2(p) for p in char_probs) >= _MIN_KEY_ENTROPY
    )


# High-confidence detectors, whose findings are always reported.
STRONG_DETECTORS = (
    Detector(
        "assign",
        f"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        """(?i)(password|passwd|secret|token|api_?key)["']? *[:=]""",
        lambda match: len(match[2]) >= 6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", "AKIA[A-Z0-9]{16}"),
    Detector("hex", "[0-9a-f]{24,}", "[0-9a-f]{24}"),
)
STRONG_KINDS = tuple(detector.kind for detector in STRONG_DETECTORS)

# Candidates that require a counterpart. Any that overlap a strong finding or an earlier candidate are dropped.
WEAK_DETECTORS = (
    Detector("user", r"://([^\s:/@]++):[^\s/@]++@", "://[^/]*@", group=1),
    Detector("passphrase", r"://[^\s:/@]++:([^\s/@]++)@", "://[^/]*@", group=1),
    Detector("endpoint", r"://(?:[^\s/@]++@)?([\w.-]++(?::\d+)?)", "://", group=1),
    _make_assignment_detector(
        "user",
        "user_?(?:name|id)?|uid|login|(?:client|app|key|account)_?id|account_?name",
        r"[\w@+.-]{3,}",
    ),
    _make_assignment_detector(
        "passphrase",
        "pwd|pass(?:word|wd|phrase)?|pin|auth|(?:access|account|secret)_?key",
        r"""[^\s"',;]{4,}""",
    ),
    _make_assignment_detector(
        "endpoint", "host(?:name)?|server|endpoint", r"[\w.-]++(?!://)(?::\d+)?"
    ),
    Detector(
        "key",
        r"(?<![\w+/.-])[\w+/-]{32,}+={0,2}",
        "[A-Za-z0-9_+/-]{32}",
        _has_high_entropy,
    ),
)

# Kinds that form a credential together: an identifier with any secret, or an endpoint with an explicitly named secret.
COMPLEMENTARY_KINDS = (
    (("access", "user"), ("assign", "hex", "passphrase", "key")),
    (("endpoint",), ("assign", "passphrase")),
)
_SYMMETRIC_KIND_PAIRS = [
    pair for kinds in COMPLEMENTARY_KINDS for pair in (kinds, kinds[::-1])
]

_LINK_TYPE = f"struct<first: {SPAN_TYPE}, second: {SPAN_TYPE}, first_number: int, second_number: int>"
_PARTS_SCHEMA = (
    f"parts array<struct<span: {SPAN_TYPE}, scope: int>>, nearest array<{_LINK_TYPE}>"
)


def find_credentials(
    docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Scan documents for credentials and return ``doc_id, spans, links`` for every row.

    ``spans`` contains all strong findings and any linked weak ones as ``kind, start, end`` in code points, sorted by
    start and then by detector order. ``links`` contains ``first, second`` pairs of complementary spans in the same
    scope that are at most ``max_distance`` apart, or where one is the other's nearest counterpart in that scope.
    Both are empty for null or empty text. Rows are processed independently, even with duplicate or null ids, and
    texts are scanned in full. Empty input returns no rows, and other columns are ignored.
    """
    scanned_df = with_text_columns(
        docs.select("doc_id", "text"), _extract_credential_parts, _PARTS_SCHEMA
    )
    scanned_df = materialize(
        scanned_df.select(
            "doc_id", "parts", "nearest", monotonically_increasing_id().alias("row")
        )
    )
    parts_df = scanned_df.select(
        "row", posexplode("parts").alias("number", "part")
    ).select("row", "number", "part.*")
    distant_links_df = scanned_df.select("row", inline("nearest")).filter(
        f"second.start - first.end > {max_distance}"
    )
    links_df = (
        _link_nearby_parts(parts_df, max_distance)
        .select(distant_links_df.columns)
        .union(distant_links_df)
        .groupBy("row")
        .agg(
            array_sort(collect_list(struct("first", "second"))).alias("links"),
            concat(collect_set("first_number"), collect_set("second_number")).alias(
                "linked"
            ),
        )
    )
    strong_indices = array_compact(
        transform(
            "parts", lambda part, i: when(part["span"]["kind"].isin(*STRONG_KINDS), i)
        )
    )
    reported_indices = array_sort(
        array_union(strong_indices, coalesce("linked", array()))
    )
    return scanned_df.join(links_df.hint("merge"), "row", "left").select(
        "doc_id",
        transform(reported_indices, lambda i: col("parts")[i]["span"]).alias("spans"),
        coalesce("links", array()).alias("links"),
    )


def _link_nearby_parts(parts_df: DataFrame, max_distance: int) -> DataFrame:
    """Join each part to the complementary parts that start within ``max_distance`` after its end.

    Offsets are binned and each bin holds a bounded number of parts, so the join stays linear even with dense matches.
    """
    bins = expr(
        f"explode(sequence(span.end div {max_distance + 1}, (span.end + {max_distance}L) div {max_distance + 1})) AS bin"
    )
    left_df = parts_df.select(
        "row",
        "scope",
        bins,
        col("span").alias("first"),
        col("number").alias("first_number"),
    )
    right_df = parts_df.selectExpr(
        "row",
        "scope",
        f"span.start div {max_distance + 1} AS bin",
        "span AS second",
        "number AS second_number",
    )
    pairs_df = left_df.join(right_df.hint("merge"), ["row", "scope", "bin"])
    return pairs_df.filter(
        f"second.start - first.end BETWEEN 0 AND {max_distance}"
    ).filter(_is_complementary())


def _is_complementary() -> Column:
    return reduce(
        or_,
        (
            col("first.kind").isin(*left) & col("second.kind").isin(*right)
            for left, right in _SYMMETRIC_KIND_PAIRS
        ),
    )


def _extract_credential_parts(texts: pa.Array) -> dict:
    spans_by_row = detect(texts, STRONG_DETECTORS + WEAK_DETECTORS)
    parts = [
        _assign_scopes(texts[row].as_py(), spans) if spans else []
        for row, spans in enumerate(spans_by_row)
    ]
    return {
        "parts": parts,
        "nearest": [_find_nearest_links(row_parts) for row_parts in parts],
    }


def _assign_scopes(text: str, spans: list[Span]) -> list[tuple[Span, int]]:
    covered_mask = bytearray(len(text))
    accepted_spans = []
    for kind, start, end in spans:
        if kind in STRONG_KINDS or covered_mask.find(1, start, end) < 0:
            covered_mask[start:end] = b"\x01" * (end - start)
            accepted_spans.append((kind, start, end))
    scope_boundaries = [match.start() for match in _SCOPE_BREAK.finditer(text)]
    return [
        (span, bisect(scope_boundaries, span[1]))
        for span in sorted(accepted_spans, key=lambda span: span[1])
    ]


def _find_nearest_links(
    parts: list[tuple[Span, int]],
) -> list[tuple[Span, Span, int, int]]:
    """Link each part to its nearest preceding or following counterpart in the same scope, preferring the earlier on ties."""
    starts, ends = ([span[field_idx] for span, _ in parts] for field_idx in (1, 2))
    # Parts of the same kind never overlap, so each index list is sorted by both start and end.
    indices_by_scope_kind = defaultdict(list)
    for i, (span, scope) in enumerate(parts):
        indices_by_scope_kind[scope, span[0]].append(i)
    pairs = set()
    for i, ((kind, start, end), scope) in enumerate(parts):
        candidates = []
        for indices in (
            indices_by_scope_kind[scope, other_kind]
            for left, right in _SYMMETRIC_KIND_PAIRS
            if kind in left
            for other_kind in right
        ):
            if n_before := bisect(indices, start, key=ends.__getitem__):
                candidates.append(
                    (start - ends[indices[n_before - 1]], indices[n_before - 1], i)
                )
            if (next_pos := bisect_left(indices, end, key=starts.__getitem__)) < len(
                indices
            ):
                candidates.append(
                    (starts[indices[next_pos]] - end, i, indices[next_pos])
                )
        if candidates:
            pairs.add(min(candidates)[1:])
    return [
        (parts[first][0], parts[second][0], first, second)
        for first, second in sorted(pairs)
    ]
