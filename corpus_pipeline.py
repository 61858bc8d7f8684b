"""Pipeline that converts raw documents into the token ids of a training mix.

Each stage takes a session, the previous stage's output, and the data directory. Every stage but the last
preserves the input schema. Mixing upsamples some documents, and the copies keep their ``doc_id``.

The first stage drops null and empty texts and the second drops duplicate rows. Other nulls and extra columns pass
through, and empty input yields empty output. A stage run on its own handles edge cases as its operator documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2, size

from staymart.llm import byte_bpe, jobs
from staymart.llm.exact_dedup import drop_exact_duplicates
from staymart.llm.jaccard_join import Similarity, drop_near_duplicates
from staymart.llm.mixing import mix
from staymart.llm.quality_rules import drop_low_quality
from staymart.llm.text import TEXT
from staymart.sources.storage import materialized


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicates pass or fail together."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace. Null, empty and blank texts form one group."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are all kept.

    Two texts are near-duplicates if their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. A null source is its own group."""
    return mix(docs, jobs.MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, a token count, and a ``lossless`` round-trip flag."""
    vocabulary = jobs.load_vocabulary()
    tokens = byte_bpe.encode_documents(
        docs.withColumn("text_sha256", expr(f"sha2({TEXT}, 256)")), vocabulary
    )
    lossless = sha2(byte_bpe.decode_ids(spark, col("ids"), vocabulary), 256) == col(
        "text_sha256"
    )
    return tokens.withColumns(
        {"n_tokens": size("ids").cast("long"), "lossless": lossless}
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name)
    return docs
