"""Test that encoding via deduplicated chunks produces the same token IDs as the SentencePiece library."""

import random

import pytest

from gapscope.execution import create_small_dataframe
from gapscope.llm.sentence_pieces import PieceModel, decode, encode
from gapscope.llm.tables import PIECE_MODEL_FILE, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_words,
    collect_sorted_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel.load(spark, vocabulary_path(PIECE_MODEL_FILE))


def encode_with_reference_library(model, ids, texts):
    processor = model.processor()
    encoded = [processor.encode(text or "", add_eos=True) for text in texts]
    return sort_rows(zip(ids, encoded, map(processor.decode, encoded)))


def test_round_trip_matches_sentencepiece_across_blocks(spark, model):
    rng = random.Random(1)
    parts = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "the",
        "é",
        "1",
        "<s>",
        "</s>",
        "🙂",
        ");",
        "ﬁ",
        "�",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)
    ]
    texts.append(" ".join(generate_words(2, 150_000)))
    encoded = encode(documents(spark, texts), model, block_bytes=4000)
    assert collect_sorted_rows(decode(encoded, model)) == encode_with_reference_library(
        model, range(len(texts)), texts
    )


def test_duplicate_rows_null_ids_and_extra_columns(spark, model):
    ids = [1, 1, 1, None]
    texts = ["same text", "same text", "other text", "no id"]
    encoded = encode(with_conflicting_columns(documents(spark, texts, ids)), model)
    assert collect_sorted_rows(decode(encoded, model)) == encode_with_reference_library(
        model, ids, texts
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_text(spark, model, texts):
    assert collect_sorted_rows(
        encode(documents(spark, texts), model, add_end=False)
    ) == [(n, []) for n in range(len(texts))]


def test_decoding_skips_nulls(spark, model):
    encoded = create_small_dataframe(
        spark, [(0, None), (1, []), (2, [264, None, 2])], "doc_id int, ids array<int>"
    )
    assert collect_sorted_rows(decode(encoded, model), "doc_id", "decoded") == [
        (0, ""),
        (1, ""),
        (2, "a"),
    ]


def test_respects_model_whitespace_normalisation(spark, model):
    remove_extra_whitespace = bytes([0x1A, 2, 0x20, 1])
    normalising_model = PieceModel(model.proto + remove_extra_whitespace)
    texts = ["  a   b  ", "   "]
    assert collect_sorted_rows(
        decode(encode(documents(spark, texts), normalising_model), normalising_model)
    ) == encode_with_reference_library(normalising_model, [0, 1], texts)


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, model):
    piece = "of▁the".encode()
    cross_word_model = PieceModel(
        model.proto + bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    )
    with pytest.raises(ValueError, match="cross"):
        encode(documents(spark, ["of the"]), cross_word_model)


def test_loads_model_from_uri_via_spark(spark, model):
    assert (
        PieceModel.load(spark, f"file://{vocabulary_path(PIECE_MODEL_FILE)}") == model
    )
