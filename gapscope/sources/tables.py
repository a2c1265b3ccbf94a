"""Read input tables and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gapscope.sources.schemas import NODE_TYPES, TABLE_TYPES, to_ddl


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has an unexpected type."""


def enforce_schema(
    df: DataFrame, expected_types: Mapping[str, str], source: str
) -> DataFrame:
    """Select the declared columns case-insensitively, raising on missing columns or type mismatches.

    Passing a schema to Spark's reader is not enough: it would fill a missing column with nulls.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{source}: {'; '.join(mismatches)}")
    return df.select(*expected_types)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    path = f"{data_dir}/{name}.parquet"
    return enforce_schema(spark.read.parquet(path), TABLE_TYPES[name], path)


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List a table's files as ``path, length, modified_at``, without opening them."""
    files = spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
    return files.selectExpr("path", "length", "modificationTime AS modified_at")


def read_table_files(
    spark: SparkSession, data_dir: str, name: str, paths: Sequence[str]
) -> DataFrame:
    """Read a subset of the files returned by :func:`list_table_files`."""
    table_path = f"{data_dir}/{name}.parquet"
    reader = spark.read
    if not paths[0].endswith(f"/{name}.parquet"):
        reader = reader.option("basePath", table_path)
    return enforce_schema(reader.parquet(*paths), TABLE_TYPES[name], table_path)


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    read_table(spark, data_dir, name)
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single-file path but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_nodes(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a node table from Parquet, ORC, CSV with a header, or JSON Lines. Fails on malformed records."""
    if file_format in ("csv", "json"):
        options = {"mode": "FAILFAST", "header": "true", "enforceSchema": "false"}
        return spark.read.load(
            path, format=file_format, schema=to_ddl(NODE_TYPES), **options
        )
    return enforce_schema(spark.read.load(path, format=file_format), NODE_TYPES, path)


def nodes_from_columns(
    spark: SparkSession, columns: Mapping[str, Sequence] | pd.DataFrame
) -> DataFrame:
    """Build a node table from a pandas DataFrame or a mapping of column names to values."""
    column_values = {name.lower(): values for name, values in columns.items()}
    missing_columns = [name for name in NODE_TYPES if name not in column_values]
    if missing_columns:
        raise SchemaMismatchError(f"Missing columns: {', '.join(missing_columns)}")
    table = pa.table(
        {name: pa.array(column_values[name], from_pandas=True) for name in NODE_TYPES}
    )
    return spark.createDataFrame(table, to_ddl(NODE_TYPES))
