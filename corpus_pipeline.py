"""Pipeline that converts raw web documents into token ids for training.

Each stage consumes the previous stage's output. Results are written to Parquet and read back, which avoids
recomputation and lets each stage be inspected. All stages except the last preserve their input columns.
Every stage processes texts without truncation, passes through nulls in other columns, and returns an empty table
for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from gapscope.llm.decontamination import drop_contaminated
from gapscope.llm.jaccard_join import drop_near_duplicates
from gapscope.llm.personal_data import fit_tagger, mask_personal_data
from gapscope.llm.quality import drop_low_quality, fit_quality, get_trusted_doc_ids
from gapscope.llm.sentence_pieces import PieceModel, encode
from gapscope.llm.stages import run_stages
from gapscope.llm.tables import PIECE_MODEL_FILE, read_corpus_table, vocabulary_path
from gapscope.sources.storage import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and their positive labels, then drop low-quality documents.

    Null text is treated as empty, and duplicate rows get the same result. With no positive labels, all rows are kept.
    """
    model, _ = fit_quality(
        docs, get_trusted_doc_ids(read_corpus_table(spark, sf_dir, "labels"))
    )
    return drop_low_quality(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact or near duplicates.

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with its entity type and recompute ``n_chars``.

    No rows are dropped. Null text stays null and has a null length.
    """
    return mask_personal_data(docs, fit_tagger(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, ids, n_tokens`` with each text's SentencePiece ids followed by the EOS id.

    Produces one output row per input row. Null or empty text yields only the EOS id.
    """
    encoded_df = encode(docs, PieceModel.load(spark, vocabulary_path(PIECE_MODEL_FILE)))
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("personal_data", mask_personal),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, write one table per stage, and return the final table.

    Rerunning with the same ``output_dir`` skips completed stages, and fails if the input has changed.
    """
    return run_stages(
        STAGES,
        sf_dir,
        Folder.for_output(spark, output_dir),
        side_tables=["labels", "benchmark"],
    )
