"""Paths and readers for corpus tables and vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from gapscope.sources.tables import enforce_schema

# The columns that the jobs read, with their types.
CORPUS_TYPES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
}

# The vocabulary files that the jobs use.
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_PAIR_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def corpus_table_path(data_dir: str, name: str) -> str:
    """Return the path of a corpus table, which is a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, and fail if a column is missing or has the wrong type."""
    path = corpus_table_path(data_dir, name)
    return enforce_schema(spark.read.parquet(path), CORPUS_TYPES[name], path)


def vocabulary_path(file_name: str, tokenizer_dir: str = "") -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {file_name}, or set TOKENIZER_DIR."
        )
    return f"{directory}/{file_name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from a path local to the application, or from any URL that Spark can open."""
    if not urlsplit(path).scheme:
        return Path(path).read_bytes()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])
