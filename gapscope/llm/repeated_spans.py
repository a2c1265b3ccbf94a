"""Deduplicate long passages across documents by compacting a de Bruijn graph of the corpus.

Every window of k words is an edge from its first k - 1 words to its last k - 1, so each document is a walk in the graph.

1. Drop edges that occur in only one document. This leaves the repeated runs of each walk, and identical runs are
   deduplicated into one path.
2. Find the junctions: nodes that paths traverse differently because they fork, merge, begin or end there
   (Minkin et al., "TwoPaCo", 2017). One aggregation finds the junctions, and one join attaches them to the paths.
3. Split the paths at their junctions into unitigs, the maximal nonbranching paths of the graph. All windows
   of a unitig occur in the same places, so each unitig is evaluated once, regardless of its length.
4. Compare the text of every occurrence of a unitig by SHA-256, and treat the earliest as the original.

Edge and node hashes only determine split points, so a collision adds a split but never removes the wrong word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    monotonically_increasing_id,
    struct,
)

from gapscope.llm.batches import (
    SLICE_BYTES,
    slice_by_size,
    pack_binary,
    group_into_lists,
    lengths_to_offsets,
    run_start_mask,
)
from gapscope.llm.scratch import ScratchTables
from gapscope.llm.text_blocks import BLOCK_BYTES, TextBlocks
from gapscope.llm.words import CASE_SENSITIVE_TABLE, Words, mix64
from gapscope.operators.joins import join_lookup

WINDOW_WORDS = 50

_REPEATED_RUNS_SCHEMA = "block bigint, row bigint, doc_id bigint, start int, end int, digest binary, words string"
_NODE_VISITS_SCHEMA = "path bigint, position int, node bigint, passage bigint"
_UNITIGS_SCHEMA = (
    "digest binary, offset int, n_words int, doc_id bigint, start int, unitig binary"
)
_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed bigint, kept_text string,
    repeats array<struct<start: int, end: int, source_doc_id: bigint, source_start: int>>
"""


def remove_repeated_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word inside a window of ``window_words`` that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input, and repeats
    within one document are kept. Each row produces ``doc_id, n_words, n_removed``; ``kept_text``, the remaining words
    joined by single spaces; and ``repeats``, the removed spans as end-exclusive word positions, each with the
    document and position of its original. Spans with different originals may overlap.

    Null text has no words. Rows with equal ids are not deduplicated against each other, and a row with a null id is
    never a duplicate or an original. Long texts are not truncated. An empty table returns no rows, and other
    columns are ignored.
    """
    if window_words < 2:
        raise ValueError("A window needs at least two words.")
    scratch = ScratchTables.create(docs.sparkSession)
    blocks = TextBlocks.store(docs, scratch, block_bytes)
    hash_edges = partial(_hash_edges, k=window_words)
    find_runs = partial(_find_repeated_runs, k=window_words)
    repeated_runs = blocks.with_document_frequencies(
        hash_edges, find_runs, _REPEATED_RUNS_SCHEMA
    )
    repeated_runs = scratch.store(repeated_runs.filter("doc_id IS NOT NULL"))

    earliest = F.min(struct("doc_id", "start")).alias("earliest")
    paths = repeated_runs.groupBy("digest").agg(
        earliest, F.first("words").alias("words")
    )
    paths = scratch.store(
        paths.select(
            "digest", "earliest.*", "words", monotonically_increasing_id().alias("path")
        )
    )
    unitigs = scratch.store(_compact_paths(paths, window_words))

    originals = unitigs.groupBy("unitig").agg(earliest, F.max("doc_id").alias("latest"))
    originals = originals.filter("earliest.doc_id < latest").selectExpr(
        "unitig", "earliest.doc_id AS source_doc_id", "earliest.start AS source_start"
    )
    duplicate_unitigs = join_lookup(unitigs, originals, ["unitig"]).filter(
        "source_doc_id < doc_id"
    )
    first_occurrences = paths.selectExpr(
        "digest", "doc_id AS source_doc_id", "start AS source_start"
    )
    occurrences = join_lookup(
        repeated_runs.drop("words"), first_occurrences, ["digest"], is_stored=True
    )
    return blocks.apply_with(
        _find_spans_to_remove(occurrences, duplicate_unitigs),
        _remove_block_repeats,
        _RESULT_SCHEMA,
    )


def _find_spans_to_remove(
    occurrences: DataFrame, duplicate_unitigs: DataFrame
) -> DataFrame:
    """Select a whole run if its path occurs in an earlier document, otherwise only those of its unitigs that do."""
    columns = ["block", "row", "start", "end", "source_doc_id", "source_start"]
    first_occurrences = occurrences.filter("source_doc_id = doc_id").selectExpr(
        "digest", "block", "row", "start AS origin"
    )
    unitig_spans = duplicate_unitigs.select(
        "digest", "offset", "n_words", "source_doc_id", "source_start"
    )
    unitig_spans = first_occurrences.join(
        unitig_spans.hint("merge"), "digest"
    ).withColumn("start", expr("origin + offset"))
    unitig_spans = unitig_spans.withColumn("end", expr("start + n_words"))
    return (
        occurrences.filter("source_doc_id < doc_id")
        .select(*columns)
        .union(unitig_spans.select(*columns))
    )


def _compact_paths(paths: DataFrame, k: int) -> DataFrame:
    """Split the paths at the graph's junctions, returning one row per unitig occurrence in a path."""
    visits = paths.select("path", "words").mapInArrow(
        partial(_iter_node_visits, k=k), _NODE_VISITS_SCHEMA
    )
    junctions = (
        visits.groupBy("node")
        .agg(expr("min(passage) != max(passage) AS branches"))
        .filter("branches")
    )
    cuts = join_lookup(visits.drop("passage"), junctions.select("node"), ["node"])
    cuts = cuts.groupBy("path").agg(collect_list("position").alias("cuts"))
    paths_with_cuts = paths.select("path", "digest", "doc_id", "start", "words").join(
        cuts.hint("merge"), "path", "left"
    )
    return paths_with_cuts.mapInArrow(partial(_iter_unitigs, k=k), _UNITIGS_SCHEMA)


def _hash_edges(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, CASE_SENSITIVE_TABLE)
    text_indices, starts, stops = words.windows(k, keep_short=False)
    return text_indices, words.window_hashes(starts, stops)


def _find_repeated_runs(
    block: pa.Table, owners: np.ndarray, _: np.ndarray, magnitudes: np.ndarray, k: int
) -> dict:
    """Return the maximal runs of edges that also occur in other documents, along with their text."""
    words = Words.of(block["text"].combine_chunks(), CASE_SENSITIVE_TABLE)
    is_repeated = magnitudes > 1
    continues_run = is_repeated & np.roll(is_repeated, 1) & ~run_start_mask(owners)
    first_edges = np.flatnonzero(is_repeated & ~continues_run)
    last_edges = np.flatnonzero(is_repeated & ~np.roll(continues_run, -1))
    rows = owners[first_edges]
    starts = first_edges - np.searchsorted(owners, rows)
    ends = starts + last_edges - first_edges + k
    run_texts = list(
        map(words.joined, words.bounds[rows] + starts, words.bounds[rows] + ends)
    )
    keys = {name: block[name].take(rows) for name in ("block", "row", "doc_id")}
    return {
        **keys,
        "start": starts,
        "end": ends,
        "digest": [sha256(s).digest() for s in run_texts],
        "words": run_texts,
    }


def _iter_path_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["words"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice], Words.of(
                batch["words"][row_slice], CASE_SENSITIVE_TABLE
            )


def _iter_node_visits(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per node of each path. ``passage`` hashes the adjacent words, using a sentinel at path boundaries."""
    for paths, words in _iter_path_slices(batches):
        path_indices, starts, stops = words.windows(k - 1, keep_short=False)
        hashes = np.append(words.hashes(), np.uint64(0))
        prev_hashes = hashes[
            np.where(starts > words.bounds[path_indices], starts - 1, -1)
        ]
        next_hashes = hashes[
            np.where(stops < words.bounds[path_indices + 1], stops, -1)
        ]
        yield pa.record_batch(
            {
                "path": paths["path"].take(path_indices),
                "position": (starts - words.bounds[path_indices]).astype(np.int32),
                "node": words.window_hashes(starts, stops).view(np.int64),
                "passage": (mix64(prev_hashes) + next_hashes).view(np.int64),
            }
        )


def _iter_unitigs(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for paths, words in _iter_path_slices(batches):
        last_nodes = (words.counts - k + 1).tolist()
        boundaries = [
            sorted({0, *(cuts or ()), last})
            for cuts, last in zip(paths["cuts"].to_pylist(), last_nodes)
        ]
        spans = [
            (row, first, last - first + k - 1)
            for row, nodes in enumerate(boundaries)
            for first, last in pairwise(nodes)
        ]
        rows, offsets, lengths = np.array(spans, np.int32).T
        starts = words.bounds[rows] + offsets
        yield pa.record_batch(
            {
                "digest": paths["digest"].take(rows),
                "offset": offsets,
                "n_words": lengths,
                "doc_id": paths["doc_id"].take(rows),
                "start": paths["start"].to_numpy()[rows] + offsets,
                "unitig": [
                    sha256(text).digest()
                    for text in map(words.joined, starts, starts + lengths)
                ],
            }
        )


def _remove_block_repeats(block: pa.Table, repeats: pa.Table) -> dict:
    words = Words.of(block["text"].combine_chunks(), CASE_SENSITIVE_TABLE)
    repeats = repeats.sort_by([("row", "ascending"), ("start", "ascending")])
    text_indices = np.searchsorted(block["row"].to_numpy(), repeats["row"].to_numpy())
    start_counts, end_counts = (
        np.bincount(
            words.bounds[text_indices] + repeats[boundary].to_numpy(),
            minlength=len(words.spaces),
        )
        for boundary in ("start", "end")
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    # Copy each word with its preceding space, then strip the leading space from each text.
    widths = np.diff(words.spaces)
    padded_texts = pack_binary(
        words.data[:-1][np.repeat(keep_mask, widths)],
        lengths_to_offsets(widths * keep_mask)[words.bounds],
    )
    spans = repeats.select(["start", "end", "source_doc_id", "source_start"])
    spans = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in spans.columns], spans.column_names
    )
    return {
        "doc_id": block["doc_id"],
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(~keep_mask)[words.bounds]),
        "kept_text": pc.binary_replace_slice(padded_texts, 0, 1, b""),
        "repeats": group_into_lists(spans, text_indices, len(block)),
    }
