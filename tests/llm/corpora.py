"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    " one\n",
    "two words",
    "non breaking   space\x85s and \x1c controls \x00 too",
    "É é İ ß 😀 𝒜 日本語 text",
    "back\\slash 'quote' \"double\" {brace} $dollar %percent",
)


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None], num_partitions: int = 3
) -> DataFrame:
    return make_df(spark, "doc_id BIGINT, text STRING", texts.items()).repartition(
        num_partitions
    )


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 100_000) -> str:
    """Generate text from synthetic words, with a real stop word in every fifth position."""
    stop_words = ("the", "of", "and")
    synthetic_words = (
        "".join("aeioubdknr"[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )
    return " ".join(
        rng.choice(stop_words) if i % 5 == 4 else word
        for i, word in enumerate(synthetic_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with words randomly inserted, replaced or deleted."""
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def assign_random_ids(
    rng: random.Random, texts: list[str | None]
) -> dict[int, str | None]:
    """Return the texts keyed by unique random IDs, which may be negative."""
    return dict(zip(rng.sample(range(-len(texts), 10 * len(texts)), len(texts)), texts))
