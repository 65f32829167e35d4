"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcall.llm.tokens import vocabulary_file
from tests.samples import make_df

# Synthetic edge cases that commonly break text processing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "two words",
    "nul\0byte and\x1cseparator\x7f",
    "no\N{NO-BREAK SPACE}break \N{EM SPACE} wide\N{IDEOGRAPHIC SPACE}gap \x85 next",
    "ÉCOLE école e\N{COMBINING ACUTE ACCENT}cole ΟΔΟΣ İstanbul \N{COMBINING ACUTE ACCENT}",
    "日本語のテキスト \N{SLIGHTLY SMILING FACE}",
    "it's  <|endoftext|> 1234 \n\n  they'LL\r\n",
    "x" * 70_000,
    "again " * 5_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "best",
    "chunk",
    "component",
    "component_id",
    "count",
    "digest",
    "draw",
    "fingerprint",
    "host",
    "ids",
    "keep_id",
    "kept",
    "length",
    "offset",
    "original",
    "payload",
    "piece",
    "rejected",
    "rows",
    "rule",
    "score",
    "size",
    "start",
    "threshold",
    "toxic",
    "turn",
    "verdict",
    "_key_doc_id",
    "_key_page_id",
    "odd.name",
)


def random_text(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ne", "ru", "sto"),
) -> str:
    """Generate text from random words of one to four syllables."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named like the operators' internal columns, to expose name collisions."""
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def documents(
    spark: SparkSession,
    texts: dict[int, str | None],
    langs: dict[int, str] | None = None,
) -> DataFrame:
    """The texts by id in no order, with clashing columns, a repeated row and a row without an id."""
    rows = [(doc_id, text, (langs or {}).get(doc_id)) for doc_id, text in texts.items()]
    rows += [rows[-1], (None, "a row without an id", None)] if rows else []
    random.Random(0).shuffle(rows)
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, lang string", rows).repartition(3)
    )


def reference_token_ids(
    vocabulary: str, texts: Sequence[str | None], eos_token_id: int
) -> list[list[int]]:
    """Encode each full text with the tokenizers library and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(vocabulary_file(vocabulary))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_token_id]
        for text in texts
    ]
