"""SentencePiece encoding through a lookup table of the corpus's distinct chunks, and decoding.

SentencePiece replaces every space with a marker. If no piece has a marker after another character, no piece can
cross the start of a word, so a text's ids are the concatenation of its chunks' ids. A chunk is a word with all of
its leading markers, because runs of markers can themselves be pieces. Chunks repeat heavily, so they are
deduplicated across the corpus and encoded once, and the ids are joined back to each occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from gapscope.llm.batches import (
    slice_by_size,
    binary_to_bytes,
    pack_binary,
    lengths_to_offsets,
    release_memory,
    run_start_mask,
    iter_text_slices,
    unpack_binary,
)
from gapscope.llm.scratch import ScratchTables
from gapscope.llm.tables import read_vocabulary
from gapscope.llm.text_blocks import TextBlocks
from gapscope.llm.words import hash_spans

WORD_START_MARKER = "▁"
BLOCK_BYTES = 16 << 20

# A serialised normaliser spec with no character map, no leading marker and no whitespace removal. Appending it to
# a model overrides those settings, so that already normalised text is tokenised as is.
_IDENTITY_NORMALIZER_SPEC = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])

_CROSSES_WORD_START = re.compile(f"[^{WORD_START_MARKER}]{WORD_START_MARKER}")

# Maximum number of chunks, chunk bytes or ids to expand at once.
_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class PieceModel:
    """A serialised SentencePiece model that is shipped to the executors with the job."""

    proto: bytes

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PieceModel:
        """Read a ``.model`` file."""
        return cls(read_vocabulary(spark, path))

    def processor(self, verbatim: bool = False) -> SentencePieceProcessor:
        """Create a processor for the model. ``verbatim`` disables text normalisation."""
        return SentencePieceProcessor(
            model_proto=self.proto + _IDENTITY_NORMALIZER_SPEC * verbatim
        )


def encode(
    docs: DataFrame,
    model: PieceModel,
    add_end: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, ids`` for every row, matching SentencePiece's output for the whole text without sampling.

    Null text is treated as empty and gets only the EOS id. Duplicate rows and rows with a null ``doc_id`` are kept,
    empty input returns no rows, and other columns are ignored. A text longer than a block is still encoded in full.
    Raises ``ValueError`` if the model's pieces can cross the start of a word.
    """
    processor = model.processor()
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if WORD_START_MARKER not in pieces or any(map(_CROSSES_WORD_START.search, pieces)):
        raise ValueError(
            "This model's pieces can cross the start of a word, so chunks cannot be encoded alone."
        )
    if add_end and processor.eos_id() < 0:
        raise ValueError("This model has no end id.")
    eos_ids = [processor.eos_id()] * add_end
    id_dtype = np.min_scalar_type(len(pieces))
    separator = np.iinfo(id_dtype).max

    blocks = TextBlocks.store(
        docs, ScratchTables.create(docs.sparkSession), block_bytes
    )
    n_owners = blocks.n_owners

    def build_requests(block: pa.Table) -> tuple[np.ndarray, pa.Array]:
        chunks = _Chunks.of(block["text"], model.processor(), n_owners)
        offsets = np.append(
            np.flatnonzero(run_start_mask(chunks.owners)), len(chunks.owners)
        ).astype(np.int32)
        # 0xFF is a safe delimiter because it never occurs in UTF-8.
        return chunks.owners[offsets[:-1]], pc.binary_join(
            pa.ListArray.from_arrays(offsets, chunks.distinct), b"\xff"
        )

    def encode_requested_chunks(requests: pa.ChunkedArray) -> pa.Array:
        requested = pc.split_pattern(requests.combine_chunks(), b"\xff")
        chunks = requested.flatten().dictionary_encode()
        ids = _encode_chunks(
            chunks.dictionary, model.processor(verbatim=True), separator, id_dtype
        ).take(chunks.indices)
        release_memory()
        return pack_binary(
            ids.values.to_numpy(), ids.offsets.to_numpy()[requested.offsets.to_numpy()]
        )

    def assemble_ids(block: pa.Table, responses: pa.Table) -> dict:
        chunks = _Chunks.of(block["text"], model.processor(), n_owners)
        ids, _ = unpack_binary(responses.sort_by("owner")["content"], id_dtype)
        ends = np.flatnonzero(ids == separator)
        lengths = np.append(np.diff(ends, prepend=-1) - 1, len(eos_ids))
        values = np.concatenate(
            [ids[ids != separator], np.array(eos_ids, id_dtype)]
        ).astype(np.int32)
        id_lookup = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), values
        )
        indices = np.insert(chunks.positions, chunks.bounds[1:], len(id_lookup) - 1)
        doc_offsets = chunks.bounds + np.arange(len(chunks.bounds))
        id_lists = []
        for rows in slice_by_size(np.diff(doc_offsets), _BATCH_SIZE):
            offsets = doc_offsets[rows.start : rows.stop + 1]
            chunk_ids = id_lookup.take(indices[offsets[0] : offsets[-1]])
            id_lists.append(
                pa.ListArray.from_arrays(
                    chunk_ids.offsets.to_numpy()[offsets - offsets[0]], chunk_ids.values
                )
            )
        return {"doc_id": block["doc_id"], "ids": pa.chunked_array(id_lists)}

    return blocks.apply_with(
        blocks.exchange(build_requests, encode_requested_chunks),
        assemble_ids,
        "doc_id bigint, ids array<int>",
    )


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into the text column ``decoded``, replacing any existing column of that name.

    Control ids and null ids are skipped, and a null list decodes to an empty string.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        for id_lists in batches:
            release_memory()
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            slices = slice_by_size(lengths, _BATCH_SIZE)
            yield pa.concat_arrays(
                [
                    pa.array(_decode_ids(id_lists[rows], processor), pa.string())
                    for rows in slices
                ]
            )

    return encoded_df.withColumn("decoded", decode_udf("ids"))


@dataclass(frozen=True)
class _Chunks:
    """A block's distinct chunks, sorted by owner and text, and the index of the chunk at each position."""

    distinct: pa.Array
    owners: np.ndarray
    positions: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.ChunkedArray, processor: SentencePieceProcessor, n_owners: int
    ) -> _Chunks:
        parts, counts = zip(
            *(
                _split_into_chunks(processor.normalize(part.to_pylist()))
                for part in iter_text_slices(texts)
            )
        )
        dict_array = pa.chunked_array(parts).combine_chunks()
        del parts
        release_memory()
        data, offsets = binary_to_bytes(dict_array.dictionary)
        owners = (hash_spans(data, offsets[:-1], np.diff(offsets)) % n_owners).view(
            np.int64
        )
        sort_keys = pa.record_batch({"owner": owners, "chunk": dict_array.dictionary})
        order = pc.sort_indices(
            sort_keys, [("owner", "ascending"), ("chunk", "ascending")]
        ).to_numpy()
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order))
        doc_offsets = lengths_to_offsets(np.concatenate(counts))
        return cls(
            dict_array.dictionary.take(order),
            owners[order],
            ranks[dict_array.indices.to_numpy()],
            doc_offsets,
        )


def _split_into_chunks(
    normalized_texts: list[str],
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before every run of markers; return the dictionary-encoded chunks and the chunk count per text."""
    data, offsets = binary_to_bytes(pa.array(normalized_texts, pa.string()))
    first, second, third = WORD_START_MARKER.encode()
    is_marker = np.zeros(len(data) + 1, bool)
    is_marker[:-3] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    is_boundary = is_marker.copy()
    is_boundary[3:] &= ~is_marker[:-3]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary(data, boundaries).dictionary_encode(), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _encode_chunks(
    chunks: pa.Array,
    processor: SentencePieceProcessor,
    separator: int,
    id_dtype: np.dtype,
) -> pa.ListArray:
    """Return the token ids of each chunk, followed by ``separator``."""
    parts = []
    for rows in slice_by_size(pc.binary_length(chunks).to_numpy(), _BATCH_SIZE):
        id_lists = processor.encode(
            chunks[rows].cast(pa.string()).to_pylist(), num_threads=1
        )
        for ids in id_lists:
            ids.append(separator)
        parts.append(pa.array(id_lists, pa.list_(pa.from_numpy_dtype(id_dtype))))
    return pa.concat_arrays(parts)


def _decode_ids(id_lists: pa.Array, processor: SentencePieceProcessor) -> list[str]:
    return [
        (
            processor.decode(ids.values.drop_null().to_numpy().tolist())
            if ids.is_valid
            else ""
        )
        for ids in id_lists
    ]
