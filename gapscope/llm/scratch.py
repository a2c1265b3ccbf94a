"""Intermediate tables in the cluster's shared storage.

Like checkpoints, they survive executor loss, but they are better compressed and support column pruning.
Each table is written to its own new directory, which is deleted when the application exits.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from gapscope.session import get_checkpoint_dir

_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


@dataclass(frozen=True)
class ScratchTables:
    """Manage the intermediate tables of a single operator call."""

    spark: SparkSession
    path: str

    @classmethod
    def create(cls, spark: SparkSession) -> ScratchTables:
        """Make a new, empty folder under ``spark.checkpoint.dir``."""
        scratch = cls(spark, f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}")
        file_system, hadoop_path = scratch._resolve()
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        return scratch

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *exc_info) -> None:
        """Delete the tables early. Only use this when the step's result no longer reads from them."""
        file_system, hadoop_path = self._resolve()
        file_system.delete(hadoop_path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_bucketed(self, df: DataFrame, bucket_col: str) -> DataFrame:
        """Write ``df`` bucketed by ``bucket_col``, so grouping or joining on that column does not shuffle this table."""
        table_name = f"gapscope_{uuid.uuid4().hex}"
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        writer = df.write.bucketBy(
            min(int(self.spark.conf.get(key)) for key in conf_keys), bucket_col
        )
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=f"{self.path}/{table_name}",
            **_PARQUET_OPTIONS,
        )
        bucketed_df = self.spark.table(table_name)
        # Bucketing requires a catalog table. After the drop, the resolved plan keeps the bucket spec and the files remain.
        self.spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )
