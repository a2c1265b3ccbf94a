"""Write token ids to shard files in training order.

Document tokens are concatenated by ascending ``doc_id`` into one stream and split into fixed-length sequences. A keyed
Feistel permutation assigns each sequence a global slot, and contiguous slot ranges are written as shard files without
headers or separators. Reading the files sequentially gives a global shuffle. The file and byte offset of every slot
are computable, so a trainer only needs the number of sequences it has consumed to resume.

The output folder contains ``shards/shard-<number>.bin``, an ``index-<wave>`` table for each wave (batch of shards), and
``manifest.json``, which records the number of completed waves.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gapscope.execution import materialize, union_all
from gapscope.functions.randomness import DEFAULT_SEED
from gapscope.llm.batches import (
    binary_to_bytes,
    pack_binary,
    expand_runs,
    lengths_to_offsets,
)
from gapscope.llm.feistel import FeistelPermutation
from gapscope.llm.file_systems import resolve_file_system
from gapscope.llm.ordering import with_running_total
from gapscope.llm.scratch import ScratchTables
from gapscope.sources.storage import Folder

SEQUENCE_LENGTH = 2048
SHARD_SEQUENCES = 8192

_MANIFEST = "manifest.json"
_BLOCK_ROWS = 4096
_FRAGMENTS = "slot bigint, position int, tokens binary"
_INDEX = "slot bigint, sequence_no bigint, shard_no bigint, byte_offset bigint, n_tokens bigint, tokens_sha256 string"


@dataclass(frozen=True)
class ShardLayout:
    """Parameters that fully determine the shard contents. ``checksum`` fingerprints the corpus tokens."""

    n_tokens: int
    checksum: str
    id_type: str
    pad_id: int
    sequence_length: int
    shard_sequences: int
    seed: int
    n_waves: int

    @property
    def n_sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files; only the last can be partially filled."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def id_bytes(self) -> int:
        """The size of one token id in bytes."""
        return np.dtype(self.id_type).itemsize

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.id_bytes

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps sequence numbers in the stream to slots."""
        return FeistelPermutation(self.n_sequences, self.seed)

    def shards_of(self, wave: int) -> range:
        """Return the shard numbers written by the given wave."""
        return range(
            wave * self.n_shards // self.n_waves,
            (wave + 1) * self.n_shards // self.n_waves,
        )


@dataclass(frozen=True)
class TrainingShards:
    """A fully written folder of training shards."""

    folder: Folder
    layout: ShardLayout

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TrainingShards:
        """Open a shard folder, raising ``FileNotFoundError`` if it is incomplete."""
        store = Folder(spark, path)
        manifest = store.require_document(_MANIFEST)
        layout = ShardLayout(**manifest["layout"])
        if manifest["n_waves_done"] < layout.n_waves:
            raise FileNotFoundError(f"The shards in {path} are incomplete.")
        return cls(store, layout)

    def index(self) -> DataFrame:
        """Return one row per slot: sequence number, file location, and the count and digest of its unpadded tokens."""
        return union_all(
            self.folder.read_table(f"index-{wave}", _INDEX)
            for wave in range(self.layout.n_waves)
        )

    def read(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Stream the sequences in training order, starting at ``first_slot``."""
        return read_sequences(self.folder.uri("shards"), self.layout, first_slot)


def write_training_shards(
    tokens: DataFrame,
    store: Folder,
    id_type: str,
    pad_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_sequences: int = SHARD_SEQUENCES,
    seed: int = DEFAULT_SEED,
    n_waves: int = 2,
) -> TrainingShards:
    """Write ``doc_id, tokens`` rows as shuffled shards. Tokens are packed ids of type ``id_type``.

    The output depends on the rows and the seed, not on input partitioning or order. Every token is written once, and
    the stream's last sequence is padded with ``pad_id``. Duplicate rows are preserved, null ids sort first, equal ids
    are ordered by token hash, null tokens are treated as empty, and other columns are ignored. A long document spans
    multiple sequences, and an empty input produces no shards.

    Shards are written in ``n_waves`` waves, each shuffling only the tokens for its own shards. A rerun into the same
    folder skips completed waves, and fails if the tokens or settings differ.
    """
    if min(sequence_length, shard_sequences, n_waves) < 1:
        raise ValueError("Sequences, shards and waves need a positive size.")
    docs_df, n_tokens, checksum = _assign_stream_offsets(
        tokens, np.dtype(id_type).itemsize
    )
    layout = ShardLayout(
        n_tokens,
        checksum,
        id_type,
        pad_id,
        sequence_length,
        shard_sequences,
        seed,
        n_waves,
    )
    manifest = store.read_document(_MANIFEST) or {
        "layout": asdict(layout),
        "n_waves_done": 0,
    }
    if manifest["layout"] != asdict(layout):
        raise FileExistsError(
            f"{store.path} holds the shards of other tokens or settings."
        )
    store.claim("shards")
    store.write_document(_MANIFEST, manifest)
    for wave in range(manifest["n_waves_done"], n_waves):
        if shards := layout.shards_of(wave):
            store.write_table(
                f"index-{wave}",
                _write_wave(docs_df, layout, shards, store.uri("shards")),
            )
        store.write_document(_MANIFEST, {**manifest, "n_waves_done": wave + 1})
    return TrainingShards(store, layout)


def read_sequences(
    shard_folder: str, layout: ShardLayout, first_slot: int = 0
) -> Iterator[np.ndarray]:
    """Seek to ``first_slot`` and yield one sequence at a time without Spark, as a data loader would."""
    file_system, path = resolve_file_system(shard_folder)
    first_shard, slot_offset = divmod(first_slot, layout.shard_sequences)
    for shard_no in range(first_shard, layout.n_shards):
        with file_system.open_input_file(_shard_path(path, shard_no)) as file:
            file.seek(slot_offset * layout.stride if shard_no == first_shard else 0)
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.id_type)


def _assign_stream_offsets(
    tokens: DataFrame, id_bytes: int
) -> tuple[DataFrame, int, str]:
    """Stage the tokens and add each row's ``start`` offset in the stream, computed by shuffling only ids and counts."""
    docs_df = tokens.selectExpr(
        "doc_id",
        "coalesce(tokens, X'') AS tokens",
        "monotonically_increasing_id() AS row",
    )
    metadata_exprs = [
        f"length(tokens) div {id_bytes} AS n",
        "xxhash64(doc_id, tokens) AS hash",
    ]
    docs_df = docs_df.selectExpr(
        "*", f"row div {_BLOCK_ROWS} AS block", *metadata_exprs
    )
    docs_df = ScratchTables.create(tokens.sparkSession).store_bucketed(docs_df, "block")
    offsets_df, n_tokens = with_running_total(
        docs_df.drop("tokens"), ["doc_id", "hash", "row"], "n", "start"
    )
    offsets_df = offsets_df.groupBy("block").agg(
        expr("sort_array(collect_list(struct(row, start))).start AS starts")
    )
    joined_df = docs_df.join(materialize(offsets_df).hint("shuffle_hash"), "block")
    checksum = docs_df.agg(F.sum(col("hash").cast("decimal(38)"))).first()[0]
    return (
        joined_df.selectExpr("tokens", f"starts[int(row % {_BLOCK_ROWS})] AS start"),
        n_tokens,
        str(checksum or 0),
    )


def _write_wave(
    docs_df: DataFrame, layout: ShardLayout, shards: range, shard_folder: str
) -> DataFrame:
    fragments = docs_df.mapInArrow(
        partial(_split_into_fragments, layout=layout, shards=shards), _FRAGMENTS
    )
    sharded_df = fragments.repartitionById(
        len(shards), expr(f"int(slot div {layout.shard_sequences} - {shards.start})")
    )
    write_partition = partial(_write_shards, layout=layout, shard_folder=shard_folder)
    written_df = sharded_df.sortWithinPartitions("slot", "position").mapInArrow(
        write_partition, _INDEX
    )
    index_df = materialize(written_df)
    written_df.rdd.cleanShuffleDependencies(blocking=True)
    return index_df


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, shards: range
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and yield the fragments in ``shards`` with their slot and position."""
    seq_len = layout.sequence_length
    for batch in batches:
        data, offsets = binary_to_bytes(batch["tokens"])
        starts = batch["start"].to_numpy()
        counts = np.diff(offsets) // layout.id_bytes
        row_idx, fragment_idx = expand_runs(
            (counts > 0) * ((starts + counts - 1) // seq_len - starts // seq_len + 1)
        )
        sequence_nos = starts[row_idx] // seq_len + fragment_idx
        fragment_starts = np.maximum(starts[row_idx], sequence_nos * seq_len)
        fragment_stops = np.minimum(
            (starts + counts)[row_idx], (sequence_nos + 1) * seq_len
        )
        slots = layout.order.forward(sequence_nos)
        chunks = pack_binary(
            data, lengths_to_offsets(fragment_stops - fragment_starts) * layout.id_bytes
        )
        fragments = pa.record_batch(
            {
                "slot": slots,
                "position": (fragment_starts % seq_len).astype(np.int32),
                "tokens": chunks,
            }
        )
        shard_nos = slots // layout.shard_sequences
        yield fragments.filter((shard_nos >= shards.start) & (shard_nos < shards.stop))


def _write_shards(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, shard_folder: str
) -> Iterator[pa.RecordBatch]:
    """Stream sorted fragments to shard files. Each file is moved into place once complete; retries are idempotent."""
    file_system, path = resolve_file_system(shard_folder)
    padding = np.full(layout.sequence_length, layout.pad_id, layout.id_type).tobytes()
    fragments = (
        row
        for batch in batches
        for row in zip(batch["slot"].to_pylist(), batch["tokens"].to_pylist())
    )
    for shard_no, shard_fragments in groupby(
        fragments, key=lambda fragment: fragment[0] // layout.shard_sequences
    ):
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        index_entries = []
        file_system.create_dir(path)
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            for slot, slot_fragments in groupby(shard_fragments, key=itemgetter(0)):
                sequence = b"".join(map(itemgetter(1), slot_fragments))
                file.write(sequence + padding[len(sequence) :])
                index_entries.append(
                    (
                        slot,
                        len(sequence) // layout.id_bytes,
                        sha256(sequence).hexdigest(),
                    )
                )
        file_system.move(temp_path, _shard_path(path, shard_no))
        slots, n_tokens, digests = map(np.array, zip(*index_entries))
        yield pa.record_batch(
            {
                "slot": slots,
                "sequence_no": layout.order.backward(slots),
                "shard_no": slots // layout.shard_sequences,
                "byte_offset": slots % layout.shard_sequences * layout.stride,
                "n_tokens": n_tokens,
                "tokens_sha256": digests,
            }
        )


def _shard_path(folder: str, shard_no: int) -> str:
    return f"{folder}/shard-{shard_no:08d}.bin"
