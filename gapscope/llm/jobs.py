"""Jobs that each apply one corpus operator to a directory of tables and return row-level results.

Long outputs are reported as SHA-256 digests, which is enough to compare runs. The operators return the full values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, sha2, size

from gapscope.functions.randomness import DEFAULT_SEED
from gapscope.llm import sentence_pieces
from gapscope.llm.byte_pairs import BytePairVocabulary, tokenize_documents
from gapscope.llm.credentials import MAX_LINK_DISTANCE, STRONG_KINDS, find_credentials
from gapscope.llm.decontamination import find_contamination
from gapscope.llm.jaccard_join import JaccardJoin
from gapscope.llm.personal_data import PATTERN_KINDS, find_personal_data, fit_tagger
from gapscope.llm.quality import (
    MIN_QUALITY_SCORE,
    fit_quality,
    is_held_out,
    get_trusted_doc_ids,
)
from gapscope.llm.repeated_spans import remove_repeated_spans
from gapscope.llm.revisits import resolve_revisits
from gapscope.llm.tables import (
    BYTE_PAIR_RANKS_FILE,
    PIECE_MODEL_FILE,
    read_corpus_table,
    vocabulary_path,
)
from gapscope.llm.top_k import quantise, top_k
from gapscope.llm.training_shards import (
    SEQUENCE_LENGTH,
    SHARD_SEQUENCES,
    write_training_shards,
)
from gapscope.llm.warc import read_warc
from gapscope.sources.storage import Folder


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each not-modified revisit record in a WARC directory to the headers and payload it refers to."""
    return resolve_revisits(read_warc(spark, data_dir))


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode each document with SentencePiece plus an EOS token, decode it, and return digests of both results."""
    model = sentence_pieces.PieceModel.load(
        spark, vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    encoded = sentence_pieces.encode(
        read_corpus_table(spark, data_dir, "documents"), model
    )
    return sentence_pieces.decode(encoded, model).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _hash_parts(col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = 10
) -> DataFrame:
    """Report each document's n-gram overlap with the benchmark as counts of matched words and matched items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _hash_parts(col("item_ids"), ",").alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Label each document with the minimum id in its connected component of the shingle similarity graph."""
    return JaccardJoin.of(
        read_corpus_table(spark, data_dir, "documents"), threshold, shingle_words
    ).components()


def repeated_span_removal(
    spark: SparkSession, data_dir: str, window_words: int = 50
) -> DataFrame:
    """Remove long spans that also occur in a document with a smaller id, and report word counts per document."""
    cleaned = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), window_words
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def secret_scan(
    spark: SparkSession, data_dir: str, reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Scan each document for secrets, including weak credential matches that have a counterpart in the same scope."""
    findings = find_credentials(read_corpus_table(spark, data_dir, "documents"), reach)
    findings = findings.withColumn(
        "strong", F.filter("spans", lambda span: span["kind"].isin(*STRONG_KINDS))
    )
    return findings.select(
        *_span_report_columns("strong", STRONG_KINDS),
        size("links").cast("bigint").alias("n_links"),
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for PII using validated regexes and a conditional random field trained on the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_personal_data(docs, fit_tagger(docs)).select(
        *_span_report_columns("pattern_spans", PATTERN_KINDS)
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by quantised inner product for each embedding id divisible by ``query_every``."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained using only positive labels, excluding the held-out third."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    _, scores = fit_quality(docs, get_trusted_doc_ids(labels))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def shuffled_training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str = "",
    sequence_length: int = SEQUENCE_LENGTH,
    shard_sequences: int = SHARD_SEQUENCES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tokenise all documents, write globally shuffled binary shards, and return an index of sequence locations."""
    vocabulary = BytePairVocabulary.load(
        spark, vocabulary_path(BYTE_PAIR_RANKS_FILE, tokenizer_dir)
    )
    tokens = tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    store = Folder.for_output(spark, output_dir)
    return write_training_shards(
        tokens,
        store,
        vocabulary.id_type,
        vocabulary.end_id,
        sequence_length,
        shard_sequences,
        seed,
    ).index()


def _span_report_columns(base_col: str, kinds: Sequence[str]) -> list[Column]:
    """Build report columns: per-kind counts and a digest of ``base_col``, plus all ``spans`` as ``kind:start:end``."""

    def format_spans(spans_col: str) -> Column:
        return expr(
            f"transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end))"
        )

    return [
        col("doc_id"),
        *(
            expr(
                f"bigint(size(filter({base_col}, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in kinds
        ),
        _hash_parts(format_spans(base_col), ",").alias("base_sha256"),
        array_join(format_spans("spans"), ",").alias("spans"),
    ]


def _hash_parts(parts: Column, separator: str) -> Column:
    return sha2(array_join(parts, separator), 256)
