"""Tests that byte-level BPE matches tiktoken and round-trips its input."""

from __future__ import annotations

import random

import pytest
import tiktoken
from pyspark.sql.functions import col

from staymart.llm import jobs
from staymart.llm.byte_bpe import decode_ids, encode_documents
from staymart.llm.vocabulary import Vocabulary
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def assert_matches_tiktoken(
    spark, texts: list[str | None], vocabulary: Vocabulary, **kwargs
) -> None:
    reference_tokenizer = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    encoded_df = encode_documents(
        make_documents_df(spark, dict(enumerate(texts))), vocabulary, **kwargs
    )
    assert_same_rows(
        encoded_df.select("doc_id", "ids", decode_ids(spark, col("ids"), vocabulary)),
        [
            (
                doc_id,
                reference_tokenizer.encode_ordinary(text or ""),
                (text or "").encode(),
            )
            for doc_id, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize("common_words", [0, 300, 1_000_000])
def test_token_ids_match_tiktoken_for_any_common_word_limit(spark, common_words):
    rng = random.Random(12)
    fragments = [
        *" \n\r\t\x0b\x1c\x85\xa0 　​\x00'.-",
        " ",
        " ",
        "'s",
        "'LL",
        "é",
        "é",
        "©",
        "…",
        "²",
    ]
    fragments += [
        "the",
        "ing",
        "A",
        "1984",
        "Ⅷ",
        "日本語",
        "ไทย",
        "😀",
        "𝒜",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1000)]
    pathological_texts = [
        char * count for char in "a =é\n" for count in (2, 3, 255, 256, 257, 5000)
    ]
    pathological_texts.append("".join(rng.choices("etaoinshr", k=20_000)))
    texts = [*EDGE_CASE_TEXTS, *texts, *pathological_texts, generate_text(rng, 3000)]
    assert_matches_tiktoken(
        spark, texts, jobs.load_vocabulary(), common_words=common_words
    )


def test_supports_arbitrary_merge_ranks(spark):
    rng = random.Random(13)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)
    )
    single_bytes = (bytes([byte]) for byte in range(256))
    vocabulary = Vocabulary(
        {token: 3 * rank for rank, token in enumerate([*tokens, *single_bytes])}
    )
    assert vocabulary.whole_words
    texts = [
        "".join(rng.choices("ab", k=length))
        for length in [*range(1, 12)] * 60 + [100, 400]
    ]
    assert_matches_tiktoken(spark, texts, vocabulary, common_words=20)


def test_decoding_keeps_partial_characters_and_skips_unknown_ids(spark):
    vocabulary = jobs.load_vocabulary()
    lead_byte_id = vocabulary.ranks[b"\xf0"]
    ids_df = make_df(
        spark,
        "ids ARRAY<INT>",
        [([lead_byte_id, -1, None, 10**7, lead_byte_id],), ([],), (None,)],
    )
    assert collect_rows(ids_df.select(decode_ids(spark, col("ids"), vocabulary))) == [
        (b"\xf0\xf0",),
        (b"",),
        (None,),
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
