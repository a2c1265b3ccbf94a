"""Test checkpointing and resuming pipeline stages."""

import json

import pytest

from gapscope.execution import create_small_dataframe
from gapscope.llm.stages import run_stages
from gapscope.llm.tables import CORPUS_TYPES
from gapscope.sources.schemas import to_ddl
from gapscope.sources.storage import Folder
from tests.llm.corpus import collect_sorted_rows


def add_documents(spark, data_dir, ids):
    docs = create_small_dataframe(
        spark,
        [(doc_id, "text", "en", "web", 4) for doc_id in ids],
        to_ddl(CORPUS_TYPES["documents"]),
    )
    docs.write.parquet(f"{data_dir}/documents.parquet", mode="append")


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def never_run(spark, docs, data_dir):
    pytest.fail("A finished stage was run again.")


@pytest.fixture
def data_dir(spark, tmp_path):
    add_documents(spark, tmp_path / "input", range(10))
    return str(tmp_path / "input")


@pytest.fixture
def output(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))


def test_interrupted_run_resumes_after_last_completed_stage(data_dir, output, tmp_path):
    failing_stage = make_filter_stage("assert_true(doc_id < 8, 'stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            [("even", make_filter_stage("doc_id % 2 = 0")), ("small", failing_stage)],
            data_dir,
            output,
        )
    partial_file = tmp_path / "output/small/half-written.parquet"
    partial_file.parent.mkdir(exist_ok=True)
    partial_file.write_bytes(b"PAR1")

    resumed = run_stages(
        [("even", never_run), ("small", make_filter_stage("doc_id < 5"))],
        data_dir,
        output,
    )
    rerun = run_stages([("even", never_run), ("small", never_run)], data_dir, output)
    assert (
        collect_sorted_rows(resumed, "doc_id")
        == collect_sorted_rows(rerun, "doc_id")
        == [(0,), (2,), (4,)]
    )
    manifests = [
        json.loads((tmp_path / f"output/{name}.json").read_text())
        for name in ("even", "small")
    ]
    assert [(manifest["table"], manifest["n_rows"]) for manifest in manifests] == [
        ("even", 5),
        ("small-2", 3),
    ]
    assert partial_file.read_bytes() == b"PAR1"


def test_rejects_checkpoints_when_stages_or_input_change(spark, data_dir, output):
    run_stages(
        [("first", make_filter_stage("true")), ("second", make_filter_stage("true"))],
        data_dir,
        output,
    )
    with pytest.raises(FileExistsError):
        run_stages([("second", never_run)], data_dir, output)
    add_documents(spark, data_dir, [10])
    with pytest.raises(FileExistsError):
        run_stages([("first", never_run)], data_dir, output)


def test_empty_stage_output_preserves_columns(data_dir, output):
    result = run_stages(
        [("none", make_filter_stage("false")), ("all", make_filter_stage("true"))],
        data_dir,
        output,
    )
    assert result.columns == list(CORPUS_TYPES["documents"]) and result.isEmpty()
