"""Run checkpointed stages over a corpus, so that an interrupted run resumes after its last completed stage.

Each stage writes a Parquet table and then a manifest, ``<stage>.json``, with the table's name and row count. A stage
is complete only once its manifest exists. Nothing is overwritten or deleted: after a failed attempt, the retry writes
to a new path.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from gapscope.llm.tables import corpus_table_path, read_corpus_table
from gapscope.sources.storage import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    store: Folder,
    side_tables: Sequence[str] = (),
) -> DataFrame:
    """Run the named stages on the documents in ``data_dir``, and return the last stage's persisted output.

    Stages with a manifest in ``store`` are skipped. Raises ``FileExistsError`` if a manifest records different upstream
    stages, or if the files of the documents or of the ``side_tables`` that the stages read have since changed.
    """
    spark = store.spark
    docs = read_corpus_table(spark, data_dir, "documents")
    lineage = [_fingerprint_inputs(spark, data_dir, ["documents", *side_tables])]
    for name, stage in stages:
        manifest = store.read_document(f"{name}.json")
        if manifest is None:
            manifest = {
                "origin": lineage,
                **_write_stage_output(stage(spark, docs, data_dir), store, name),
            }
            store.write_document(f"{name}.json", manifest)
        if manifest["origin"] != lineage:
            raise FileExistsError(
                f"{store.path} holds a run over other input, or with other stages."
            )
        docs = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            store.location(manifest["table"])
        )
        lineage = [*lineage, name]
    return docs


def _write_stage_output(df: DataFrame, store: Folder, name: str) -> dict:
    candidate_names = chain([name], (f"{name}-{attempt}" for attempt in count(2)))
    table_name = next(
        candidate for candidate in candidate_names if not store.exists(candidate)
    )
    stored_df = store.write_table(table_name, df)
    return {
        "table": table_name,
        "n_rows": stored_df.count(),
        "schema": stored_df.schema.jsonValue(),
    }


def _fingerprint_inputs(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> str:
    """Return a checksum of the tables' file paths, sizes and modification times, without reading file contents."""
    paths = [corpus_table_path(data_dir, table) for table in tables]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return str(
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )
