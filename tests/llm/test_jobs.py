"""Test the corpus jobs and pipeline on the sample tables with their production settings."""

import re
from hashlib import sha256

import duckdb
import pytest

import corpus_pipeline
from gapscope import cli
from gapscope.execution import create_small_dataframe
from gapscope.llm import jobs, jobs_sql
from gapscope.llm.sentence_pieces import PieceModel
from gapscope.llm.tables import CORPUS_TYPES, PIECE_MODEL_FILE, vocabulary_path
from gapscope.sources.schemas import to_ddl
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.llm.test_credentials import strong_spans
from tests.llm.test_personal_data import plain_pattern_spans
from tests.support import assert_same_rows, read_stored_frame, read_stored_rows


@pytest.fixture(scope="module")
def library(spark):
    return PieceModel.load(spark, vocabulary_path(PIECE_MODEL_FILE)).processor()


def digest(text):
    return sha256(text.encode()).hexdigest()


def run_sql(query, data_dir, **path_overrides):
    with duckdb.connect() as connection:
        for table in CORPUS_TYPES:
            path = path_overrides.get(table, f"{data_dir}/{table}.parquet")
            connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{path}')")
        return connection.sql(query).to_arrow_table()


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "near_duplicate_components",
        "repeated_span_removal",
        "embedding_neighbours",
    ],
)
def test_job_matches_reference_sql(spark, medium_dir, name):
    expected = run_sql(getattr(jobs_sql, name.upper()), medium_dir)
    assert_same_rows(getattr(jobs, name)(spark, medium_dir).toArrow(), expected)


def test_round_trip_digests(spark, small_dir, library):
    rows = read_stored_rows(small_dir, "documents.parquet")
    encoded = {row["doc_id"]: library.encode(row["text"], add_eos=True) for row in rows}
    assert collect_sorted_rows(
        jobs.sentence_piece_round_trip(spark, small_dir)
    ) == sort_rows(
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))
        for doc_id, ids in encoded.items()
    )


@pytest.mark.parametrize(
    "job, spans_of, kinds",
    [
        (jobs.secret_scan, strong_spans, ["assign", "access", "hex"]),
        (
            jobs.personal_data_scan,
            plain_pattern_spans,
            ["email", "ip", "card", "phone"],
        ),
    ],
)
def test_span_reports(spark, medium_dir, job, spans_of, kinds):
    expected = {
        row["doc_id"]: spans_of(row["text"])
        for row in read_stored_rows(medium_dir, "documents.parquet")
    }
    report = job(spark, medium_dir).collect()
    assert len(report) == len(expected) and any(expected.values())
    for row in report:
        span_strings = [":".join(map(str, span)) for span in expected[row.doc_id]]
        assert [row[f"n_{kind}"] for kind in kinds] == [
            sum(s.startswith(kind) for s in span_strings) for kind in kinds
        ]
        assert row.base_sha256 == digest(",".join(span_strings))
        assert [
            span for span in row.spans.split(",") if span in span_strings
        ] == span_strings


@pytest.mark.parametrize(
    "job",
    [
        jobs.sentence_piece_round_trip,
        jobs.benchmark_contamination,
        jobs.repeated_span_removal,
        jobs.secret_scan,
        jobs.personal_data_scan,
        jobs.shuffled_training_shards,
    ],
)
def test_invalid_utf8_is_treated_as_replacement_characters(spark, tmp_path, job):
    # The corrupt bytes, email address and password are synthetic test data.
    invalid_utf8 = b"caf\xe9 \xff write to ann@example.com password=hunter22 \xe2\x82"
    for name, content in {
        "broken": invalid_utf8,
        "mended": invalid_utf8.decode(errors="replace").encode(),
    }.items():
        df = spark.range(1).selectExpr(
            "id AS doc_id",
            "id AS item_id",
            f"string(X'{content.hex()}') AS text",
            "'' AS lang",
            "'' AS source",
        )
        for table in ("documents", "benchmark"):
            df.selectExpr("*", "0L AS n_chars").write.parquet(
                f"{tmp_path}/{name}/{table}.parquet"
            )
    assert collect_sorted_rows(job(spark, f"{tmp_path}/broken")) == collect_sorted_rows(
        job(spark, f"{tmp_path}/mended")
    )


def test_cli_writes_shards_matching_index_checksums(spark, small_dir, tmp_path):
    arguments = [
        "shuffled_training_shards",
        "--input",
        small_dir,
        "--output",
        str(tmp_path),
        "--shard-sequences",
        "30",
    ]
    cli.main(arguments, cli.discover_jobs(jobs))
    for entry in read_stored_rows(tmp_path, "index-0") + read_stored_rows(
        tmp_path, "index-1"
    ):
        shard_bytes = (
            tmp_path / f"shards/shard-{entry['shard_no']:08d}.bin"
        ).read_bytes()[entry["byte_offset"] :]
        assert (
            sha256(shard_bytes[: 2 * entry["n_tokens"]]).hexdigest()
            == entry["tokens_sha256"]
        )


def test_each_pipeline_stage_transforms_previous_stage_output(
    spark, medium_dir, library, tmp_path
):
    encoded = corpus_pipeline.run(spark, medium_dir, tmp_path).collect()
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    filtered, deduplicated, decontaminated, masked = (
        read_stored_frame(tmp_path, name, "doc_id").set_index("doc_id")
        for name in stage_names[:4]
    )

    labels = read_stored_frame(medium_dir, "labels.parquet")
    retention_rates = labels.doc_id.isin(filtered.index).groupby(labels.quality).mean()
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1

    def query_stage_output(stage_index, query):
        return run_sql(
            query,
            medium_dir,
            documents=f"{tmp_path}/{stage_names[stage_index]}/*.parquet",
        ).to_pandas()

    assert set(deduplicated.index) == set(
        query_stage_output(0, jobs_sql.NEAR_DUPLICATE_COMPONENTS).component_id
    )
    assert set(decontaminated.index) == set(
        query_stage_output(1, jobs_sql.BENCHMARK_CONTAMINATION)
        .query("not contaminated")
        .doc_id
    )
    assert len(filtered) > len(deduplicated) > len(decontaminated) == len(masked)

    has_personal_data = decontaminated.text.map(
        lambda text: bool(re.search("@|[0-9]{16}|[0-9](.[0-9]+){3}|[+][0-9]", text))
    )
    assert masked[~has_personal_data].equals(decontaminated[~has_personal_data])
    assert any(map(plain_pattern_spans, decontaminated.text)) and not any(
        map(plain_pattern_spans, masked.text)
    )
    assert masked.n_chars.tolist() == masked.text.str.len().tolist()
    expected = {
        doc_id: library.encode(text, add_eos=True)
        for doc_id, text in masked.text.items()
    }
    assert {row.doc_id: row.ids for row in encoded} == expected


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["no rows", "odd rows"])
def test_stages_preserve_edge_case_rows_and_extra_columns(spark, small_dir, texts):
    rows = [
        (-1 - n, text, None, None, None if text is None else len(text))
        for n, text in enumerate(texts)
    ]
    rows += rows[:5] + [(None, *row[1:]) for row in rows[:2]]
    docs = input_docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, to_ddl(CORPUS_TYPES["documents"]))
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, input_docs, small_dir)
        assert docs.dtypes == input_docs.dtypes and collect_sorted_rows(
            docs
        ) == collect_sorted_rows(input_docs)
    assert corpus_pipeline.tokenise(spark, docs, small_dir).count() == len(rows)
