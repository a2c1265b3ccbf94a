"""Encode texts as packed token ids with a byte-level BPE vocabulary, as input for training shards."""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from gapscope.llm.batches import sanitized_text, iter_text_slices
from gapscope.llm.tables import read_vocabulary

# Pre-tokenization regex for GPT-2-style rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# Runs of Unicode whitespace long enough that matching them with a lookahead could overflow the tokenizer's stack.
_LONG_WHITESPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}+(?!\Z)")


@dataclass(frozen=True)
class BytePairVocabulary:
    """BPE vocabulary that maps token bytes to merge ranks. The id after the highest rank is the EOS id."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BytePairVocabulary:
        """Read a ``.tiktoken`` rank file."""
        lines = map(bytes.split, read_vocabulary(spark, path).splitlines())
        return cls({b64decode(token): int(rank) for token, rank in lines})

    @property
    def end_id(self) -> int:
        """The EOS id appended to every text."""
        return max(self.ranks.values()) + 1

    @property
    def id_type(self) -> str:
        """The little-endian NumPy dtype for token ids: uint16 if all ids fit, otherwise uint32."""
        return "<u2" if self.end_id < 1 << 16 else "<u4"

    def encoding(self) -> tiktoken.Encoding:
        """Build the tiktoken encoding. It defines no special tokens, so their strings are encoded as ordinary text."""
        return tiktoken.Encoding(
            "byte_pairs",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def tokenize_documents(docs: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Return ``doc_id, tokens`` with each full text's ids plus EOS, packed as bytes. Null text is treated as empty."""
    id_dtype = vocabulary.id_type
    eos_bytes = np.array([vocabulary.end_id], id_dtype).tobytes()

    @arrow_udf("binary")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = vocabulary.encoding()

        def encode_text(text: str) -> bytes:
            id_arrays = (
                encoding.encode_to_numpy(part, disallowed_special=())
                for part in _split_at_long_whitespace(text)
            )
            return (
                b"".join(ids.astype(id_dtype).tobytes() for ids in id_arrays)
                + eos_bytes
            )

        for texts in batches:
            yield pa.concat_arrays(
                [
                    pa.array(map(encode_text, chunk.to_pylist()), pa.binary())
                    for chunk in iter_text_slices(texts)
                ]
            )

    return docs.select("doc_id", encode_batches(sanitized_text()).alias("tokens"))


def _split_at_long_whitespace(text: str) -> Iterator[str]:
    """Split before the last character of each long whitespace run.

    ``SPLIT_PATTERN`` also splits there, so the token ids are unchanged.
    """
    split_points = (match.end() - 1 for match in _LONG_WHITESPACE.finditer(text))
    return (text[start:end] for start, end in pairwise([0, *split_points, len(text)]))
