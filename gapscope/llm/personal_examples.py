"""Generate synthetic training examples for the PII tagger when no annotated data is available.

Synthetic PII and hard negatives such as versions, prices and order numbers are inserted into corpus snippets.
This lets the tagger learn from in-domain context without encoding real personal data in its weights.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapscope.functions.randomness import DEFAULT_SEED, keyed_hash, keyed_uniform
from gapscope.llm.batches import sanitized_text
from gapscope.llm.detectors import SPAN_TYPE, passes_luhn

N_EXAMPLES = 6144

# Maximum number of background snippets to collect, and their length in code points.
N_SNIPPETS = 2000
_SNIPPET_LENGTH = 300
_EXAMPLES_PER_PARTITION = 1024

# Titles and phrases that typically precede a name.
NAME_CUES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Sr",
    "Sra",
    "Dear",
    "Name",
    "name is",
)

# Template syntax: # is a digit, {w} and {W} are a lower-case and a capitalised word, {b} is a number up to 255,
# [a|b] is a choice, ⟦ ⟧ are literal square brackets, and < > mark the PII span (default: the whole value).
TEMPLATES = {
    "email": (
        "{w}[|.{w}|_{w}|.##|##|+{w}]@{w}[|#|-{w}].[|{w}.][com|org|net|de|co.uk]",
        "{w}[|.{w}|##] (at) {w} (dot) [com|org|net]",
        "{w}[|.{w}|##][ |]⟦at⟧[ |]{w}[.| ⟦dot⟧ ][com|org|net]",
    ),
    "ip": ("{b}.{b}.{b}.{b}", "<{b}.{b}.{b}.{b}>[|:####]"),
    "card": (
        "################",
        "[#### #### #### ####|####-####-####-####]",
        "3[4|7][## ###### #####|#############]",
    ),
    "phone": (
        "+[#|##] (###) ###-####",
        "[(###) ###-####|###-###-####|###.###.####]",
        "+##[ ## ### ####| ### #######| # ## ## ## ##|##########]",
        "[tel|phone|Tel|Phone|fax][|:|.] <[0## #### ####|0### #######|0# ## ## ## ##]>",
    ),
    "national_id": ("[|SSN |SSN: ]<###-##-####>",),
    "birth_date": (
        "[born|Born|born on|DOB|DOB:|birth:] <[##/##/19##|##.##.19##|19##-##-##]>",
    ),
    "address": (
        "[#|##|###|####] {W}[| {W}] [Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard]",
    ),
    "person": (
        f"[{'|'.join(NAME_CUES)}][|.|:] <{{W}}[| {{W}}| {{W}}| {{W}}-{{W}}| {{W}} {{W}}]>",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "[#|##|###|####|#####|########|############]",
    "[Version|version|v|release|{W}|{w}] [#|#.#|#.##|#.#.#|#.##.###]",
    "[$|€|][##.##|#,###|#,###,###]",
    "[##%|##:##|##:##:##|##-##|19##-20##|(19##)|+##|#x#|⟦##⟧]",
    "[##/##/20##|##.##.19##|19##-##-##|20##-##-##]",
    "[{b}.{b}.[3|5|9]##.{b}|[3|7]##.{b}.{b}.{b}|{b}.{b}.{b}.[4|8]##]",
    "[## ## ##|### ###|#### ####|# # # # #]",
    "[#|##|###] {W} {W}",
    "{W} {W}[| {W}| {W} {W} {W}]",
    "[@{w}|{w} @ {w}]",
    '{w} = "##a#f###bc##e#d####fa##c#b###de##"',
    "Dear [Customer|Reader|Sir|All]",
)

_FILLER_WORDS = "please find the details of our next meeting and write back to us when you have time".split()
_ENDINGS = [" "] * 8 + [", ", ". ", ".\n", "\n", "! ", "* ", "% ", ") ", " | "]
_PLACEHOLDER = re.compile(r"#|\{\w\}")
_INNERMOST_CHOICE = re.compile(r"\[([^\[\]]*)\]")
_EXAMPLES_SCHEMA = f"text string, spans array<{SPAN_TYPE}>"


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = N_EXAMPLES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text, spans`` from the content of ``docs``, independent of its partitioning."""
    backgrounds = _sample_background_snippets(docs, seed)
    schema = to_arrow_schema(StructType.fromDDL(_EXAMPLES_SCHEMA))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rngs = (
                random.Random(f"{seed}/{example_id}")
                for example_id in batch["id"].to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [_generate_example(rng, backgrounds) for rng in rngs], schema
            )

    n_partitions = max(1, n_examples // _EXAMPLES_PER_PARTITION)
    return docs.sparkSession.range(0, n_examples, 1, n_partitions).mapInArrow(
        generate_batches, _EXAMPLES_SCHEMA
    )


def _sample_background_snippets(docs: DataFrame, seed: int) -> list[list[str]]:
    """Return a bounded sample of snippets as word lists, dropping words that might be real PII."""
    sample = docs.where(
        keyed_uniform(["doc_id"], "background", seed) * docs.count() < N_SNIPPETS
    )
    sample = sample.select(sanitized_text().alias("text")).where("text != ''")
    start = pmod(
        keyed_hash(["text"], "snippet", seed),
        greatest(lit(1), length("text") - _SNIPPET_LENGTH // 2),
    )
    snippets = sample.select(
        substring("text", start + 1, _SNIPPET_LENGTH).alias("snippet")
    )
    rows = snippets.sort(xxhash64("snippet")).limit(N_SNIPPETS).collect()
    pii_pattern = re.compile(rf"[0-9@]|^(?:{'|'.join(NAME_CUES)})\W?$")
    backgrounds = (
        [word for word in row.snippet.split() if not pii_pattern.search(word)]
        for row in rows
    )
    return [*filter(None, backgrounds), _FILLER_WORDS]


def _generate_example(rng: random.Random, backgrounds: list[list[str]]) -> dict:
    background = rng.choice(backgrounds)
    vocab = [
        word.lower()
        for word in rng.choice(backgrounds) + _FILLER_WORDS[:4]
        if word.isalpha() and 1 < len(word) < 16
    ]

    def sample_context(lengths: tuple[int, ...]) -> str:
        start = rng.randrange(len(background))
        return "".join(
            word + rng.choice("         \n")
            for word in background[start : start + rng.choice(lengths)]
        )

    text, spans = sample_context((0, 2, 4, 6)), []
    for _ in range(rng.randint(1, 3)):
        kind, value = _generate_entity(rng, vocab)
        prefix, entity, suffix = (
            re.split("[<>]", value) if "<" in value else ("", value, "")
        )
        if kind:
            spans.append(
                {
                    "kind": kind,
                    "start": len(text + prefix),
                    "end": len(text + prefix + entity),
                }
            )
        text += prefix + entity + suffix + rng.choice(_ENDINGS)
        text += sample_context((0, 2, 3, 5))
    return {"text": text, "spans": spans}


def _generate_entity(rng: random.Random, vocab: list[str]) -> tuple[str | None, str]:
    """Return ``(kind, value)``. The kind is None for hard negatives, including card numbers that fail the Luhn check."""
    if rng.random() < 0.35:
        return None, _fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES), rng, vocab)
    kind = rng.choice([*TEMPLATES, "card", "phone"])
    template = rng.choice(TEMPLATES[kind])
    is_valid = kind != "card" or rng.random() < 0.6
    while True:
        value = _fill_template(template, rng, vocab)
        if kind != "card" or passes_luhn(value) == is_valid:
            return kind if is_valid else None, value


def _fill_template(template: str, rng: random.Random, vocab: list[str]) -> str:
    while "[" in template:
        template = _INNERMOST_CHOICE.sub(
            lambda match: rng.choice(match[1].split("|")), template
        )
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "{b}": lambda: str(rng.randrange(rng.choice([10, 100, 256, 256]))),
        "{w}": lambda: rng.choice(vocab),
        "{W}": lambda: rng.choice(vocab).capitalize(),
    }
    filled = _PLACEHOLDER.sub(lambda match: generators[match[0]](), template)
    return filled.replace("⟦", "[").replace("⟧", "]")
