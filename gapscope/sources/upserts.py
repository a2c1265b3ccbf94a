"""Crash-safe upserts into Parquet tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from gapscope.execution import collect_bounded, materialize
from gapscope.sources.storage import Folder

MAX_PARTITIONS = 100_000


@dataclass(frozen=True)
class UpsertTable:
    """A copy-on-write table partitioned by ``partition``; an upsert rewrites only the affected partitions.

    Plain Parquet cannot overwrite multiple partitions atomically, so the merged data is first written to a
    staging table and marked as pending. An interrupted publish is replayed from staging before the next
    read. Concurrent writers are not supported.
    """

    folder: Folder
    name: str
    schema: StructType
    partition: str

    def read(self) -> DataFrame:
        """Complete any pending publish and read the table. The result is empty before the first upsert."""
        self._recover()
        return self.folder.read_table(self.name, self.schema)

    def upsert(
        self, changes: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge ``changes`` into the table and return the updated contents of the affected partitions.

        ``deduplicate`` reduces the union of existing and incoming rows to one row per key. The upsert is
        idempotent as long as repeating a change does not alter that result.
        """
        affected_partitions = collect_bounded(
            changes.select(self.partition).distinct(), MAX_PARTITIONS, "partitions"
        )
        partition_filter = col(self.partition).isin(
            affected_partitions[self.partition].to_pylist()
        )
        existing_df = self.read().filter(partition_filter)
        if not existing_df.isEmpty():
            self.folder.write_table(
                self._staging, deduplicate(existing_df.unionByName(changes))
            )
            self.folder.write_document(self._status, {"pending": True})
            self._publish()
        elif affected_partitions.num_rows:
            # New partitions need no staging: nothing is overwritten, so an interrupted write cannot lose data.
            self.folder.write_partitions(
                self.name, deduplicate(changes), self.partition
            )
        return self.folder.read_table(self.name, self.schema).filter(partition_filter)

    def _recover(self) -> None:
        status = self.folder.read_document(self._status)
        if status and status["pending"]:
            self._publish()

    def _publish(self) -> None:
        staged_df = self.folder.read_table(self._staging, self.schema)
        self.folder.write_partitions(self.name, staged_df, self.partition)
        self.folder.write_document(self._status, {"pending": False})

    @property
    def _staging(self) -> str:
        return f"{self.name}_staging"

    @property
    def _status(self) -> str:
        return f"{self.name}_staging.json"


@dataclass(frozen=True)
class ChangeLogTable:
    """A merge-on-read table for updates spread across the key space: upserts append and reads deduplicate.

    The log is compacted once it exceeds twice its row count at the last compaction, keeping the amortized cost
    per change constant. Compaction alternates between two logs, and a JSON state file tracks the active one.
    ``resolve`` deduplicates to one row per key. Concurrent writers are not supported.
    """

    folder: Folder
    name: str
    schema: StructType
    resolve: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read and deduplicate the active log. The result is empty before the first upsert."""
        return self.resolve(self.folder.read_table(self._state()["log"], self.schema))

    def upsert(self, changes: DataFrame, batch_no: int) -> None:
        """Upsert a batch of changes. Batch numbers must increase; replaying a committed batch is a no-op."""
        state = self._state()
        if batch_no <= state["last_batch"]:
            return
        changes = materialize(self.resolve(changes))
        self.folder.write_batch(state["log"], changes, batch_no)
        state.update(last_batch=batch_no, n_rows=state["n_rows"] + changes.count())
        if not state["n_compacted"]:
            state.update(n_compacted=state["n_rows"])
        elif state["n_rows"] > 2 * state["n_compacted"]:
            (target_log,) = set(self._logs) - {state["log"]}
            compacted_df = self.read().withColumn("batch_no", lit(batch_no))
            writer = compacted_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(
                self.folder.claim(target_log), mode="overwrite", partitionBy="batch_no"
            )
            n_rows = self.folder.read_table(target_log, self.schema).count()
            state.update(log=target_log, n_rows=n_rows, n_compacted=n_rows)
        self.folder.write_document(f"{self.name}.json", state)

    def _state(self) -> dict:
        initial_state = {
            "log": self._logs[0],
            "last_batch": -1,
            "n_rows": 0,
            "n_compacted": 0,
        }
        return self.folder.read_document(f"{self.name}.json") or initial_state

    @property
    def _logs(self) -> tuple[str, str]:
        return f"{self.name}_log_a", f"{self.name}_log_b"
