"""Test the Feistel permutation and the write/read round trip for shuffled training shards."""

from pathlib import Path

import numpy as np
import pytest
import tiktoken

from gapscope.llm import training_shards
from gapscope.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairVocabulary,
    tokenize_documents,
)
from gapscope.llm.feistel import FeistelPermutation
from gapscope.llm.tables import BYTE_PAIR_RANKS_FILE, vocabulary_path
from gapscope.llm.training_shards import TrainingShards, write_training_shards
from gapscope.sources.storage import Folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import SimulatedCrash, inject_crash

TEXTS = (
    [" ".join(generate_words(seed, seed * 7)) for seed in range(30)]
    + EDGE_CASE_TEXTS
    + ["<|endoftext|>"]
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return BytePairVocabulary.load(spark, vocabulary_path(BYTE_PAIR_RANKS_FILE))


def write(docs, path, vocabulary, **options):
    tokens = with_conflicting_columns(tokenize_documents(docs, vocabulary))
    store = Folder(docs.sparkSession, str(path))
    return write_training_shards(
        tokens, store, vocabulary.id_type, vocabulary.end_id, 64, 40, **options
    )


def read_shard_files(path):
    return {file.name: file.read_bytes() for file in Path(path, "shards").glob("*")}


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, key=7)
    indices = np.arange(size)
    assert np.array_equal(np.sort(permutation.forward(indices)), indices)
    assert np.array_equal(permutation.backward(permutation.forward(indices)), indices)


def test_permutation_is_pseudorandom_and_key_dependent():
    indices = np.arange(20_000)
    shuffled_a, shuffled_b = (
        FeistelPermutation(len(indices), key).forward(indices) for key in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([indices, shuffled_a, shuffled_b, np.roll(shuffled_a, 1)])
            - np.eye(4)
        ).max()
        < 0.03
    )
    large_permutation = FeistelPermutation(10**15, key=1)
    assert np.array_equal(
        large_permutation.backward(large_permutation.forward(indices)), indices
    )


def test_shards_contain_each_token_once_and_are_readable_from_any_slot(
    spark, vocabulary, tmp_path
):
    write(documents(spark, TEXTS), tmp_path / "with space", vocabulary)
    shards = TrainingShards.open(spark, str(tmp_path / "with space"))
    index = shards.index().sort("slot").toPandas()
    sequences = np.stack(list(shards.read()))
    assert (
        index.slot.tolist() == list(range(len(sequences))) != index.sequence_no.tolist()
    )

    encoding = vocabulary.encoding()
    expected = [
        token
        for text in TEXTS
        for token in [*encoding.encode_ordinary(text or ""), vocabulary.end_id]
    ]
    stream = sequences[np.argsort(index.sequence_no)].ravel().tolist()
    assert stream == expected + [vocabulary.end_id] * (
        -len(expected) % 64
    ) and index.n_tokens.sum() == len(expected)
    assert np.array_equal(np.stack(list(shards.read(first_slot=57))), sequences[57:])
    second_shard = read_shard_files(tmp_path / "with space")["shard-00000001.bin"]
    assert second_shard[index.byte_offset[57] :][:128] == sequences[57].tobytes()


def test_resumed_run_writes_identical_shards_with_different_partitioning(
    spark, vocabulary, tmp_path, monkeypatch
):
    texts = TEXTS + TEXTS[:9]
    ids = [None, None, *range(len(TEXTS) - 2), *range(9)]
    write(documents(spark, texts, ids, n_partitions=1), tmp_path / "whole", vocabulary)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(
            patch,
            training_shards,
            "_write_wave",
            lambda _, __, shards, ___: shards.start > 0,
        )
        write(documents(spark, texts, ids), tmp_path / "stopped", vocabulary)
    with pytest.raises(FileNotFoundError):
        TrainingShards.open(spark, str(tmp_path / "stopped"))
    inject_crash(
        monkeypatch,
        training_shards,
        "_write_wave",
        lambda _, __, shards, ___: shards.start == 0,
    )
    write(
        documents(spark, texts, ids, n_partitions=2), tmp_path / "stopped", vocabulary
    )
    assert read_shard_files(tmp_path / "stopped") == read_shard_files(
        tmp_path / "whole"
    )
    with pytest.raises(FileExistsError):
        write(documents(spark, texts, ids), tmp_path / "whole", vocabulary, seed=1)


def test_empty_table_yields_no_shards(spark, vocabulary, tmp_path):
    shards = write(documents(spark, []), tmp_path, vocabulary)
    assert shards.index().count() == 0 and not list(shards.read())


def test_long_whitespace_runs_match_reference_tokenizer(spark, vocabulary):
    def make_whitespace_texts(n):
        return [
            "a" + " " * n + "b\x1c" + "\n" * n + "c",
            "　 " * (n // 2) + "\x1c",
            "it's" + "\t" * n,
        ]

    encodable_texts = make_whitespace_texts(150_000) + TEXTS
    oversized_texts = make_whitespace_texts(1_200_000)
    rows = tokenize_documents(
        documents(spark, encodable_texts + oversized_texts), vocabulary
    ).collect()
    ids = [
        np.frombuffer(row.tokens, vocabulary.id_type)[:-1].tolist()
        for row in sorted(rows)
    ]
    pattern = SPLIT_PATTERN.replace(r"\s++$|", "")
    reference = tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    assert ids[: len(encodable_texts)] == [
        reference.encode_ordinary(text or "") for text in encodable_texts
    ]
    assert list(map(reference.decode, ids[len(encodable_texts) :])) == oversized_texts
