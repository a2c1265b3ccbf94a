"""Detect benchmark contamination in a corpus using word-level Wu-Manber multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    octet_length,
    size,
    struct,
)

from gapscope.execution import materialize, union_all
from gapscope.llm.batches import (
    distinct_pairs,
    expand_runs,
    group_into_lists,
    sanitized_text,
    with_text_columns,
)
from gapscope.llm.ordering import with_running_total
from gapscope.llm.words import ALPHANUMERIC_TABLE, Words, uint64_windows
from gapscope.llm.wu_manber import PatternSet, spans_equal
from gapscope.operators.joins import join_salted

WINDOW_WORDS = 10

# Maximum benchmark text per batch. Its search index is about ten times larger and is sent to every executor.
BENCHMARK_BATCH_BYTES = 16 << 20

_ITEM_OVERHEAD_BYTES = 32
_FINDINGS_SCHEMA = (
    "n_words bigint, spans array<struct<start: int, end: int>>, item_ids array<string>"
)

_MERGE_SPANS_SQL = """
    aggregate(array_sort({spans}), cast(array() AS array<struct<start: int, end: int>>), (done, span) ->
        CASE WHEN span.start <= try_element_at(done, -1).end
             THEN array_append(slice(done, 1, size(done) - 1), named_struct(
                 'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, span.end)))
             ELSE array_append(done, span) END)
"""


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    portion_bytes: int = BENCHMARK_BATCH_BYTES,
) -> DataFrame:
    """Annotate each document with the spans where ``window_words`` consecutive words match a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An item (``item_id, text``)
    shorter than the window counts as one window; an item with no words is ignored. Adds or replaces the columns
    ``n_words``; ``spans``, the maximal runs of matched words as end-exclusive word offsets; ``n_hit``, the number of
    matched words; ``item_ids``, deduplicated and sorted as strings; and ``contaminated``.

    All rows are preserved, including duplicates, and each is checked independently on its full text. Null text has
    no words. Items with a null id still match but are omitted from ``item_ids``. Empty ``items`` produces no
    matches, and empty ``docs`` produces no rows.

    Documents are not shuffled if the items fit in ``portion_bytes``. A larger benchmark requires one scan per batch
    of items and a join to merge the results.
    """
    item_batches = _iter_item_batches(items, portion_bytes)
    findings = with_text_columns(
        docs, _BenchmarkIndex(next(item_batches), window_words).search, _FINDINGS_SCHEMA
    )
    extra_findings = [
        _find_matches_by_digest(docs, _BenchmarkIndex(batch, window_words))
        for batch in item_batches
    ]
    if extra_findings:
        findings = _merge_findings(findings, union_all(extra_findings))
    n_hit = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return findings.withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    findings = find_contamination(
        docs.select(struct("*").alias("original"), "text"), items, window_words
    )
    return findings.filter(~col("contaminated")).select("original.*")


class _BenchmarkIndex:
    """Search index of the distinct word windows in a batch of items, mapping each to the items that contain it."""

    def __init__(self, items: pa.Table, window_words: int):
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        rows, starts, ends = words.windows(window_words, keep_short=True)
        # Patterns include their surrounding spaces so that they only match whole words.
        offsets = words.spaces[starts]
        lengths = words.spaces[ends] - words.spaces[starts] + 1

        _, first_idx, inverse = np.unique(
            words.window_hashes(starts, ends), return_index=True, return_inverse=True
        )
        data64 = uint64_windows(words.data)
        canonical = first_idx[inverse]
        is_equal = (lengths == lengths[canonical]) & spans_equal(
            data64, offsets, data64, offsets[canonical], lengths
        )
        unique_idx, patterns = np.unique(
            np.where(is_equal, canonical, np.arange(len(canonical))),
            return_inverse=True,
        )
        self.patterns = PatternSet(words.data, offsets[unique_idx], lengths[unique_idx])
        self.pattern_words = (ends - starts)[unique_idx].astype(np.int32)

        self.item_ids = items["item_id"].drop_null().unique().sort()
        item_idx = (
            pc.index_in(items["item_id"], self.item_ids).fill_null(-1).to_numpy()[rows]
        )
        patterns, self.items = distinct_pairs(
            patterns[item_idx >= 0], item_idx[item_idx >= 0]
        )
        self.item_bounds = np.searchsorted(patterns, np.arange(len(unique_idx) + 1))

    def search(self, texts: pa.Array) -> dict:
        """Search a batch of texts and return the ``_FINDINGS_SCHEMA`` columns."""
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        offsets, patterns = self.patterns.find(words.data)
        order = np.argsort(offsets)
        starts, patterns = (
            np.searchsorted(words.spaces, offsets[order]),
            patterns[order],
        )
        ends, rows = (
            starts + self.pattern_words[patterns],
            np.searchsorted(words.bounds, starts, "right") - 1,
        )
        within_doc = ends <= words.bounds[rows + 1]
        rows, starts, ends, patterns = (
            column[within_doc] for column in (rows, starts, ends, patterns)
        )
        return {
            "n_words": words.counts,
            "spans": _merge_overlapping_spans(rows, starts, ends, words.bounds),
            "item_ids": self._items_of(*distinct_pairs(rows, patterns), len(texts)),
        }

    def _items_of(
        self, rows: np.ndarray, patterns: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        match_idx, offsets = expand_runs(
            self.item_bounds[patterns + 1] - self.item_bounds[patterns]
        )
        rows, item_idx = distinct_pairs(
            rows[match_idx], self.items[self.item_bounds[patterns[match_idx]] + offsets]
        )
        return group_into_lists(self.item_ids.take(item_idx), rows, n_texts)


def _merge_overlapping_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent matches within each text. Matches must be sorted by start offset."""
    max_ends = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    doc_offsets = bounds[rows[is_new_span]]
    span_ends = max_ends[np.roll(is_new_span, -1)]
    spans = pa.StructArray.from_arrays(
        [starts[is_new_span] - doc_offsets, span_ends - doc_offsets], ["start", "end"]
    )
    return group_into_lists(spans, rows[is_new_span], len(bounds) - 1)


def _iter_item_batches(items: DataFrame, portion_bytes: int) -> Iterator[pa.Table]:
    """Collect the items in one or more batches, each exceeding ``portion_bytes`` by at most one item."""
    items = items.select(col("item_id").cast("string"), sanitized_text().alias("text"))
    items = items.withColumn("n_bytes", octet_length("text") + _ITEM_OVERHEAD_BYTES)
    if (items.agg(F.sum("n_bytes")).first()[0] or 0) <= portion_bytes:
        yield items.toArrow()
        return
    items_with_offsets, total_bytes = with_running_total(
        items, ["item_id"], "n_bytes", "offset"
    )
    for start in range(0, total_bytes, portion_bytes):
        yield items_with_offsets.filter(
            col("offset").between(start, start + portion_bytes - 1)
        ).toArrow()


def _find_matches_by_digest(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    matches = with_text_columns(
        docs.select("text"), index.search, _FINDINGS_SCHEMA
    ).filter("size(spans) > 0")
    return materialize(
        matches.selectExpr("sha2(text, 256) AS digest", "spans", "item_ids").distinct()
    )


def _merge_findings(findings: DataFrame, matches: DataFrame) -> DataFrame:
    matches = matches.groupBy("digest").agg(
        *(flatten(collect_list(c)).alias(c) for c in ("spans", "item_ids"))
    )
    docs = materialize(
        findings.select(
            struct("*").alias("doc"), expr("sha2(coalesce(text, ''), 256) AS digest")
        )
    )
    spans = expr(
        _MERGE_SPANS_SQL.format(spans="concat(doc.spans, coalesce(spans, array()))")
    )
    item_ids = expr(
        "array_sort(array_union(doc.item_ids, coalesce(item_ids, array())))"
    )
    merged = col("doc").withField("spans", spans).withField("item_ids", item_ids)
    return (
        join_salted(docs, matches, ["digest"], "left")
        .select(merged.alias("doc"))
        .select("doc.*")
    )
