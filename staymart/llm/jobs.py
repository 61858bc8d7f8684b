"""Jobs that run the corpus operators on the tables in a data directory, each returning one row per document."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size
from pyspark.sql.pandas.types import to_arrow_schema

from staymart.functions.expressions import named_columns
from staymart.llm import byte_bpe, chat, inputs, personal_data
from staymart.llm.exact_dedup import copy_groups
from staymart.llm.jaccard_join import Similarity, with_components
from staymart.llm.mixing import MixConfig, with_mix_copies
from staymart.llm.quality_classifier import with_quality_score
from staymart.llm.quality_rules import with_quality_verdict
from staymart.llm.sharding import with_shards
from staymart.llm.substring_dedup import without_repeated_passages
from staymart.llm.tasks import digests
from staymart.llm.text import SPACES, TEXT
from staymart.llm.vocabulary import Vocabulary, read_vocabulary

MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_copies=2)
NEAR_DUPLICATE_SIMILARITY = Similarity(words=3, percent=90)
SHARDS = 24
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    sampled = with_mix_copies(
        inputs.read_documents(spark, data_dir, "source"), MIX_CONFIG
    )
    return sampled.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a checksum of those matched by a seed format."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = personal_data.SEED_FORMATS
    counts = {
        f"n_{kind}": f"BIGINT(size(filter(spans.kind, kind -> kind = '{kind}')))"
        for kind in kinds
    }
    seed_spans = f"filter(spans, span -> span.kind != '{personal_data.LEARNED_KIND}')"
    annotated = personal_data.with_personal_data(inputs.read_documents(spark, data_dir))
    return annotated.select(
        "doc_id",
        *named_columns(
            **counts,
            base_sha256=f"sha2({serialize_spans(seed_spans)}, 256)",
            spans=serialize_spans("spans"),
        ),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot. Shards are balanced by bytes, so adding one may reassign any document."""
    return with_shards(inputs.read_documents(spark, data_dir), SHARDS).selectExpr(
        "doc_id",
        "size",
        f"crc32({TEXT}) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "INT(NULL) AS grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the hand-labelled documents."""
    docs = inputs.read_documents(spark, data_dir, "source", "lang")
    scored = with_quality_score(docs, inputs.read_quality_labels(spark, data_dir))
    return scored.select("doc_id", "score", "kept", "content_score", "page_score")


def chat_round_trip(
    turns: DataFrame, template: chat.Template = chat.Template()
) -> DataFrame:
    """Format conversations and parse them back, returning checksums of each one's turns and trained text."""
    transcript = "concat_ws('', transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n')))"
    parts = chat.parse_conversations(
        chat.format_conversations(turns, template), template
    ).select(
        "conv_id",
        "part",
        "order_errors",
        *named_columns(
            n_turns="BIGINT(size(turns))",
            transcript=f"BINARY({transcript})",
            loss_chars="BIGINT(length(trained_text))",
            trained_text="BINARY(trained_text)",
            formatted_chars="BIGINT(length(text))",
        ),
    )
    schema = parts.selectExpr(
        "conv_id",
        "n_turns",
        "'' AS turns_sha256",
        "loss_chars",
        "'' AS loss_sha256",
        "formatted_chars",
        "order_errors",
    ).schema
    # Checksums are order-sensitive, so each conversation's parts are sorted and streamed through one task.
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(
        partial(digests.conversation_digests, schema=to_arrow_schema(schema)), schema
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier 20-word passage, and checksum the remaining words."""
    deduplicated = without_repeated_passages(
        inputs.read_documents(spark, data_dir), window=20
    )
    checksum = f"sha2(trim(regexp_replace(text, {SPACES}, ' ')), 256) AS kept_sha256"
    return deduplicated.selectExpr("doc_id", "n_words", "n_removed", checksum)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with checksums of its token ids and their decoded bytes."""
    vocabulary = load_vocabulary(tokenizer_dir)
    return byte_bpe.encode_documents(
        inputs.read_documents(spark, data_dir), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(byte_bpe.pack_ids(spark, col("ids"), vocabulary), 256).alias("ids_sha256"),
        sha2(byte_bpe.decode_ids(spark, col("ids"), vocabulary), 256).alias(
            "decoded_sha256"
        ),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace differences."""
    return copy_groups(inputs.read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its connected component of near-duplicates."""
    return with_components(
        inputs.read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    ).drop("text")


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality metrics and verdict. ``base_failed`` flags those too short or too repetitive."""
    evaluated = with_quality_verdict(inputs.read_documents(spark, data_dir, "lang"))
    base_failed = (
        "arrays_overlap(failed_rules, array('length', 'repeated_words')) AS base_failed"
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.selectExpr(
        "doc_id",
        *metric_cols,
        base_failed,
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    return read_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
