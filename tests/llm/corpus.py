"""Helpers for building small test corpora. All texts are synthetic."""

import random

from gapscope.execution import create_small_dataframe

# Edge cases that every operator must handle without failing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "\x00",
    "  leading and   trailing  ",
    "ÄÖÜ straße İstanbul K ſ",
    "no break spaces\u0085here",
    "日本語のテキスト 🙂🙂 𝒳",
    "line one\r\nline two\n\nline three",
    "x" * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "block",
    "row",
    "spans",
    "ids",
    "size",
    "score",
    "digest",
    "original",
    "doc",
    "n_words",
    "_salt",
]


def documents(spark, texts, ids=None, n_partitions=3):
    """Create a ``doc_id, text`` DataFrame with ``n_partitions`` partitions. IDs are sequential from 0 by default."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(n_partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_words(seed, n_words, n_distinct=5000):
    """Return a list of random words."""
    rng = random.Random(seed)
    return [_make_word(rng.randrange(n_distinct)) for _ in range(n_words)]


def apply_random_edits(words, seed, n_edits, n_distinct=5000):
    """Return a copy of ``words`` with random replacements, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            _make_word(rng.randrange(n_distinct))
        ] * rng.randrange(2)
    return words or ["empty"]


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.select(*columns or df.columns).collect())


def sort_rows(rows):
    return sorted(rows, key=repr)


def _make_word(word_id):
    syllables = ["ka", "lo", "mi", "ne", "ru", "sa", "tho", "vi", "wen", "zu"]
    return "".join(syllables[int(digit)] for digit in str(word_id))
