"""Join the words of a corpus with corpus-wide tables without shuffling the texts.

Exploding a corpus into one row per word, joining and regrouping shuffles many times its size, and skews one task
with each hot key such as "the". Instead, texts are stored once in bucketed blocks of bounded size. Each block sends
only its distinct keys to the shards that own them, packed into one request per owner. The owner responds in the
request's key order, and the block matches the results by position. Each key is shuffled once per block,
regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapscope.llm.batches import (
    pack_binary,
    distinct_pairs,
    lengths_to_offsets,
    sanitized_text,
    release_memory,
    run_start_mask,
    unpack_binary,
)
from gapscope.llm.scratch import ScratchTables

BLOCK_BYTES = 8 << 20

# Size counted per row on top of its text, so that a block of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 32
_PACKED_COUNTS_SCHEMA = "block bigint, owner int, content binary"


@dataclass(frozen=True)
class TextBlocks:
    """Documents stored as ``block, row, doc_id, text``. ``row`` is unique even where ``doc_id`` is not."""

    rows: DataFrame
    n_owners: int

    @classmethod
    def store(
        cls, docs: DataFrame, scratch: ScratchTables, block_bytes: int = BLOCK_BYTES
    ) -> TextBlocks:
        """Split each partition into blocks of whole texts and store them. Null text becomes an empty string."""

        def assign_block_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_block_id = TaskContext.get().partitionId() << 32
            bytes_seen = 0
            for batch in batches:
                offsets = bytes_seen + lengths_to_offsets(batch["n_bytes"].to_numpy())
                yield batch.append_column(
                    "block", pa.array(first_block_id + offsets[:-1] // block_bytes)
                )
                bytes_seen = offsets[-1]

        texts = docs.select(
            col("doc_id").cast("bigint"), sanitized_text().alias("text")
        )
        texts = texts.withColumn("n_bytes", octet_length("text") + _ROW_OVERHEAD_BYTES)
        rows = texts.mapInArrow(
            assign_block_ids, "doc_id bigint, text string, n_bytes int, block bigint"
        )
        rows = scratch.store_bucketed(
            rows.withColumn("row", monotonically_increasing_id()), "block"
        )
        n_bytes = rows.agg(F.sum("n_bytes")).first()[0] or 1
        return cls(
            rows.select("block", "row", "doc_id", "text"),
            math.ceil(n_bytes / block_bytes),
        )

    def exchange(
        self,
        request_fn: Callable[[pa.Table], tuple[np.ndarray, pa.Array]],
        response_fn: Callable[[pa.ChunkedArray], pa.Array],
    ) -> DataFrame:
        """Shuffle requests from the blocks to the owners of their keys, and return the responses.

        ``request_fn(block)`` returns owners and a binary request for each. ``response_fn(requests)`` receives all
        requests for one owner and returns a response to each. The result has the columns ``block, owner, content``.
        """

        def build_requests(block: pa.Table) -> pa.Table:
            owners, payloads = request_fn(_prepare_block(block))
            block_ids = pa.repeat(block["block"][0], len(owners))
            return pa.table(
                {
                    "block": block_ids,
                    "owner": owners.astype(np.int32),
                    "content": payloads,
                }
            )

        def build_responses(parcels: pa.Table) -> pa.Table:
            return parcels.select(["block", "owner"]).append_column(
                "content", response_fn(parcels["content"])
            )

        requests = self.rows.groupBy("block").applyInArrow(
            build_requests, _PACKED_COUNTS_SCHEMA
        )
        # Owners have equal load, so assign them to tasks round-robin; hash partitioning would introduce skew.
        n_tasks = min(
            self.n_owners,
            int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        return (
            requests.repartitionById(n_tasks, "owner")
            .groupBy("owner")
            .applyInArrow(build_responses, _PACKED_COUNTS_SCHEMA)
        )

    def apply_with(
        self,
        other: DataFrame,
        transform_fn: Callable[[pa.Table, pa.Table], dict],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``other`` on ``block``, and build each group's columns with ``transform_fn``."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def transform_block(block: pa.Table, other_rows: pa.Table) -> pa.Table:
            return pa.table(
                transform_fn(_prepare_block(block), other_rows), schema=arrow_schema
            )

        # Fresh column ids keep Spark from mistaking this for an ambiguous self-join.
        blocks = self.rows.toDF(*self.rows.columns)
        return (
            blocks.groupBy("block")
            .cogroup(other.groupBy("block"))
            .applyInArrow(transform_block, schema)
        )

    def with_document_frequencies(
        self,
        key_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        transform_fn: Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], dict],
        schema: str,
    ) -> DataFrame:
        """Transform each block using the corpus-wide document frequency of each of its keys.

        ``key_fn(texts)`` returns a text index and a 64-bit hash for every key. ``transform_fn`` receives the block,
        those two arrays and the bit length of each document frequency, where 1 means the key occurs in no other
        document. Keys are counted by fingerprint, so collisions inflate fewer than one count in a thousand. Counts
        are never underestimated, and equal keys always get equal bit lengths.
        """
        n_owners = self.n_owners

        def fingerprint_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            owners = ((keys >> 32) * n_owners) >> 32
            return np.unique((owners << 32) | (keys & 0xFFFFFFFF), return_inverse=True)

        def build_requests(block: pa.Table) -> tuple[np.ndarray, pa.Array]:
            text_idx, keys = key_fn(block["text"].combine_chunks())
            fingerprints, inverse = fingerprint_keys(keys)
            return _pack_counts(
                fingerprints, np.bincount(distinct_pairs(inverse, text_idx)[0])
            )

        def transform_block(block: pa.Table, responses: pa.Table) -> dict:
            text_idx, keys = key_fn(block["text"].combine_chunks())
            bit_lengths, _ = unpack_binary(
                responses.sort_by("owner")["content"], np.uint8
            )
            return transform_fn(
                block, text_idx, keys, bit_lengths[fingerprint_keys(keys)[1]]
            )

        return self.apply_with(
            self.exchange(build_requests, _sum_counts), transform_block, schema
        )


def _prepare_block(block: pa.Table) -> pa.Table:
    """Release memory freed by the previous block and sort this one by ``row``, avoiding a copy if already sorted."""
    release_memory()
    return (
        block.sort_by("row") if (np.diff(block["row"].to_numpy()) < 0).any() else block
    )


def _locate_fingerprints_and_counts(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint and count indices. A request stores its counts last, together, so they compress well."""
    sizes = np.diff(offsets)
    positions = np.arange(offsets[-1])
    return positions + np.repeat(offsets[:-1], sizes), positions + np.repeat(
        offsets[1:], sizes
    )


def _pack_counts(
    fingerprints: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    owners = (fingerprints >> 32).view(np.int64)
    offsets = np.append(np.flatnonzero(run_start_mask(owners)), len(owners))
    fingerprint_idx, count_idx = _locate_fingerprints_and_counts(offsets)
    content = np.empty(2 * len(owners), np.uint32)
    content[fingerprint_idx], content[count_idx] = fingerprints & 0xFFFFFFFF, counts
    return owners[offsets[:-1]], pack_binary(content, 2 * offsets)


def _sum_counts(parcels: pa.ChunkedArray) -> pa.Array:
    content, offsets = unpack_binary(parcels, np.uint32)
    fingerprint_idx, count_idx = _locate_fingerprints_and_counts(offsets // 2)
    _, inverse = np.unique(content[fingerprint_idx], return_inverse=True)
    _, bit_lengths = np.frexp(np.bincount(inverse, content[count_idx]))
    return pack_binary(bit_lengths.astype(np.uint8)[inverse], offsets // 2)
