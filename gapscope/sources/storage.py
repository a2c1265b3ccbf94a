"""Artifact storage on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any
from urllib.parse import urlsplit

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gapscope.execution import run_concurrently, create_small_dataframe
from gapscope.session import get_checkpoint_dir

_TOMBSTONE = {"withdrawn": True}


@dataclass(frozen=True)
class Folder:
    """A directory of named Spark tables and small JSON documents, such as models.

    Writing to an existing name overwrites that artifact. Files not written by gapscope are never modified.
    """

    spark: SparkSession
    path: str

    @classmethod
    def for_output(cls, spark: SparkSession, output_dir: str | None) -> Folder:
        """Return a store at ``output_dir``, defaulting to a unique path under the shared checkpoint directory."""
        return cls(
            spark,
            str(output_dir or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"),
        )

    def location(self, name: str) -> str:
        """Return the full path of an artifact."""
        return f"{self.path}/{name}"

    def uri(self, name: str) -> str:
        """Return the absolute URI of an artifact, for non-Spark readers and writers."""
        file_system, path = self._resolve(name)
        return file_system.makeQualified(path).toUri().toASCIIString()

    def child(self, name: str) -> Folder:
        """Return a store rooted at a subdirectory."""
        return Folder(self.spark, self.location(name))

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        file_system, path = self._resolve(name)
        return file_system.exists(path)

    def claim(self, name: str) -> str:
        """Mark a path as owned by gapscope and return it. Fails if it already exists without an ownership marker."""
        file_system, marker_path = self._resolve(f"_outputs/{name}")
        if not file_system.exists(marker_path):
            if self.exists(name):
                raise FileExistsError(
                    f"{self.location(name)} was not written by gapscope and will not be replaced."
                )
            file_system.mkdirs(marker_path)
        return self.location(name)

    def holds(self, df: DataFrame) -> bool:
        """Return whether ``df`` has input files and all of them are under this directory."""
        file_system, path = self._resolve("")
        prefix = f"{file_system.makeQualified(path).toUri().getRawPath()}/"
        files = df.inputFiles()
        return bool(files) and all(
            urlsplit(file).path.startswith(prefix) for file in files
        )

    def write_table(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Create or overwrite a table and return a DataFrame backed by the written files."""
        df.write.save(self.claim(name), format=file_format, mode="overwrite")
        return self.spark.read.load(
            self.location(name), format=file_format, schema=df.schema
        )

    def write_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write Parquet tables concurrently and return DataFrames backed by the written files."""
        write_tasks = [
            partial(self.write_table, name, df) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))

    def write_partitions(
        self, name: str, df: DataFrame, partition_by: str, file_format: str = "parquet"
    ) -> None:
        """Write with dynamic partition overwrite, leaving partitions absent from ``df`` unchanged.

        The rebalance hint splits large partitions across tasks and writes each small one to a single file.
        """
        writer = df.hint("rebalance", partition_by).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(
            self.claim(name),
            format=file_format,
            mode="overwrite",
            partitionBy=partition_by,
        )

    def write_batch(
        self, name: str, df: DataFrame, batch_no: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Append a batch to a log table without a shuffle. Writing the same batch again overwrites it.

        The table is partitioned by the ``partition_by`` columns, then by ``batch_no``.
        """
        batch_df = df.withColumn("batch_no", lit(batch_no).cast("bigint"))
        writer = batch_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.claim(name), mode="overwrite", partitionBy=[*partition_by, "batch_no"]
        )

    def read_table(
        self, name: str, schema: str | StructType, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a table with the given schema, or return an empty DataFrame if it does not exist."""
        empty_df = create_small_dataframe(self.spark, [], schema)
        if not self.exists(name):
            return empty_df
        stored_df = self.spark.read.load(
            self.location(name), format=file_format, schema=schema
        )
        return stored_df.select(*empty_df.columns)

    def write_document(self, name: str, document: dict[str, Any]) -> None:
        """Write a JSON document to a temporary file and rename it, so readers never see a partial write."""
        self.claim(name)
        file_system, temp_path = self._resolve(f"_draft-{uuid.uuid4().hex}")
        stream = file_system.create(temp_path)
        try:
            stream.write(
                json.dumps(document, default=lambda array: array.tolist()).encode()
            )
        finally:
            stream.close()
        options = self.spark.sparkContext._gateway.new_array(
            self._hadoop_class("Options").Rename, 1
        )
        options[0] = self._hadoop_class("Options").Rename.OVERWRITE
        file_context = self._hadoop_class("FileContext").getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        file_context.rename(temp_path, self._resolve(name)[1], options)

    def withdraw_document(self, name: str) -> None:
        """Invalidate a previous run's document, if present, by overwriting it with a tombstone."""
        if self.exists(name):
            self.write_document(name, _TOMBSTONE)

    def read_document(self, name: str) -> dict[str, Any] | None:
        """Read a JSON document, or return None if it is missing or tombstoned."""
        file_system, path = self._resolve(name)
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            document = json.loads(stream.readAllBytes())
        finally:
            stream.close()
        return None if document == _TOMBSTONE else document

    def require_document(self, name: str) -> dict[str, Any]:
        """Read a JSON document, raising ``FileNotFoundError`` if it is missing or tombstoned."""
        document = self.read_document(name)
        if document is None:
            raise FileNotFoundError(self.location(name))
        return document

    def _hadoop_class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def _resolve(self, name: str) -> tuple[JavaObject, JavaObject]:
        path = self._hadoop_class("Path")(self.location(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
