"""Test that Python workers, which are reused across stages, retain no excess memory. All text here is synthetic."""

import pickle
import platform
import re
from pathlib import Path

import pyarrow as pa
import pytest

from gapscope.llm import sentence_pieces, span_tagger, text_blocks
from gapscope.llm.batches import with_text_columns
from gapscope.llm.personal_examples import TEMPLATES, generate_synthetic_examples
from gapscope.llm.span_features import Candidates


def test_training_shard_uses_under_50_bytes_per_candidate(spark):
    examples = generate_synthetic_examples(
        spark.sql(
            "SELECT 1L AS doc_id, 'a few plain words to plant things in' AS text"
        ),
        128,
    )
    table = examples.toArrow()
    shard = span_tagger._build_mini_batches(
        table, tuple(TEMPLATES), span_tagger._find_recurring_feature_keys(examples)
    )
    assert len(pickle.dumps(shard)) < 50 * len(
        Candidates.of(table["text"].to_pylist()).text
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="Measures the heap of glibc."
)
def test_freed_memory_is_returned_to_os_between_batches(spark):
    retained_buffers = []

    def fragment_heap(texts):
        resident_kb = int(
            re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
        )
        retained_buffers.extend([bytearray(b"x") * 50_000 for _ in range(4000)][::-100])
        return {"resident_mb": [resident_kb // 1000] * len(texts)}

    n_rows = 2 * int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    docs = spark.range(0, n_rows, 1, 1).selectExpr("string(id) AS text")
    first, *_, last = with_text_columns(
        docs, fragment_heap, "resident_mb int"
    ).collect()
    assert last.resident_mb - first.resident_mb < 50


def test_block_is_copied_only_when_unsorted():
    block = pa.table({"row": [3, 5, 8], "text": ["a", "b", "c"]})
    assert text_blocks._prepare_block(block) is block
    assert text_blocks._prepare_block(block.take([0, 2, 1])).equals(block)


def test_split_into_chunks_stores_each_distinct_chunk_once():
    chunks, counts = sentence_pieces._split_into_chunks(
        ["▁again▁and" * 1000, "", "▁again"]
    )
    assert b"".join(chunks.to_pylist()).decode() == "▁again▁and" * 1000 + "▁again"
    assert counts.tolist() == [2000, 0, 1]
    assert chunks.nbytes < 5 * len(chunks)
