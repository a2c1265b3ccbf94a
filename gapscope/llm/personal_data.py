"""Detect and mask personal data (PII) with validated regexes and a semi-Markov conditional random field (CRF).

The regexes are precise but rigid: a card number that follows an address is matched together with it and fails
validation. The CRF predicts boundaries and kinds jointly, so it separates such adjacent entities. It also detects
what no regex covers: names, street addresses, birth dates, national ids, local phone numbers and obfuscated email
addresses.
"""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from gapscope.llm.batches import with_text_columns
from gapscope.llm.detectors import (
    SPAN_TYPE,
    Detector,
    Span,
    detect,
    extract_digits,
    passes_luhn,
)
from gapscope.llm.personal_examples import (
    N_EXAMPLES,
    TEMPLATES,
    generate_synthetic_examples,
)
from gapscope.llm.span_tagger import SpanTagger


def _is_ipv4_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


# The first two patterns consume each character run in full from its start, so matching stays linear on long runs.
PATTERN_DETECTORS = (
    Detector(
        "email",
        r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        r"@[A-Za-z0-9-]+\.",
        lambda match: match[1] is not None,
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9](\.[0-9]+){3}",
        _is_ipv4_address,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "[0-9]([ -]?[0-9]){15}",
        lambda match: 16 <= len(extract_digits(match[0])) <= 19
        and passes_luhn(match[0]),
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda match: 8 <= len(extract_digits(match[0])) <= 15,
    ),
)
PATTERN_KINDS = tuple(detector.kind for detector in PATTERN_DETECTORS)


def fit_tagger(docs: DataFrame, n_examples: int = N_EXAMPLES) -> SpanTagger:
    """Train the CRF tagger on ``n_examples`` snippets of ``docs`` injected with synthetic PII."""
    return SpanTagger.fit(
        generate_synthetic_examples(docs, n_examples), tuple(TEMPLATES)
    )


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add ``pattern_spans`` (regex matches) and ``spans`` (those matches plus tagger entities they don't fully cover).

    Spans are ``kind, start, end`` in code points, ordered by kind and then by start offset. All rows are preserved,
    including duplicates, and each is scanned independently on its full text. Null or empty text has no spans, and
    empty input produces no rows. Existing columns with the same names are replaced.
    """
    schema = f"pattern_spans array<{SPAN_TYPE}>, spans array<{SPAN_TYPE}>"
    return with_text_columns(docs, partial(_detect_spans, tagger=tagger), schema)


def mask_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each :func:`find_personal_data` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's kind. Texts without spans, including
    nulls, and all other columns are left unchanged.
    """

    def mask_batch(texts: pa.Array) -> dict:
        findings = _detect_spans(texts, tagger)["spans"]
        return {
            "masked": [
                _mask_spans(texts[i].as_py(), spans) if spans else None
                for i, spans in enumerate(findings)
            ]
        }

    masked_docs = with_text_columns(
        docs.select(struct("*").alias("original"), "text"), mask_batch, "masked string"
    )
    updated_row = col("original").withField("text", coalesce("masked", "original.text"))
    return masked_docs.select(updated_row.alias("changed")).select("changed.*")


def _detect_spans(texts: pa.Array, tagger: SpanTagger) -> dict:
    kinds = [*PATTERN_KINDS, *tagger.kinds]
    regex_spans = detect(texts, PATTERN_DETECTORS)
    combined = (
        spans + _filter_uncovered_spans(tagged, spans)
        for spans, tagged in zip(regex_spans, tagger.tag(texts))
    )
    sorted_spans = [
        sorted(spans, key=lambda span: (kinds.index(span[0]), *span[1:]))
        for spans in combined
    ]
    return {"pattern_spans": regex_spans, "spans": sorted_spans}


def _filter_uncovered_spans(
    spans: list[Span], existing_spans: list[Span]
) -> list[Span]:
    covered = bytearray(max((end for *_, end in spans + existing_spans), default=0))
    for _, start, end in existing_spans:
        covered[start:end] = b"\x01" * (end - start)
    return [
        (kind, start, end)
        for kind, start, end in spans
        if covered.find(0, start, end) >= 0
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
