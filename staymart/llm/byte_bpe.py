"""Byte-level BPE implemented with Spark expressions.

Higher-order functions apply the ranked merges to the bytes of each distinct word, looking up pairs in a literal
rank map. Encoding has two stages. The most frequent words in a sample are encoded once and broadcast; each block
of documents then encodes its remaining distinct words and concatenates the token ids for each document. The sample
is only an optimisation and does not affect the ids. Document text and token ids are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    call_function,
    coalesce,
    col,
    desc,
    flatten,
    get,
    inline,
    lit,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
)

from staymart.functions.expressions import named_columns
from staymart.llm.frames import pack_input_row, large_constant, unpack_with_results
from staymart.llm.tasks import pieces
from staymart.llm.text import TEXT
from staymart.llm.vocabulary import ID_BITS, Vocabulary
from staymart.sources import storage

_WORD_ENCODING_TYPE = "STRUCT<ids ARRAY<INT>, merged BOOLEAN>"
_MAX_COMMON_WORD_LENGTH = 32
_WORD_FILES = 64

# While merging, each token is bit-packed into one integer: its merge rank with the next token, position and id.
# The minimum value is therefore the highest-priority merge, with ties going to the leftmost pair.
_ID_MASK = (1 << ID_BITS) - 1
_RANK_SHIFT = 2 * ID_BITS
_NO_MERGE = 1 << ID_BITS


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    common_words: int = 1_000_000,
    sample_documents: int = 40_000,
) -> DataFrame:
    """Replace ``text`` with its token ``ids``, without truncation. Special tokens are encoded as ordinary text.

    Up to ``common_words`` short words, sampled from about ``sample_documents`` documents, are broadcast. Null or
    empty text yields no ids, invalid UTF-8 is read as U+FFFD, and every row is encoded regardless of its id,
    including duplicates. Merges of equal rank are applied leftmost first. Empty input produces empty output, and
    an existing ``ids`` column is replaced.
    """
    packed_docs = pack_input_row(docs, text=TEXT).withColumn(
        "carried", col("carried").dropFields("text")
    )
    rank_map = _build_rank_map(docs.sparkSession, vocabulary)
    word_files = _broadcast_common_words(
        packed_docs, vocabulary, rank_map, common_words, sample_documents
    )
    index_words = partial(
        pieces.blocks, lexicon=_build_lexicon(vocabulary), word_files=word_files
    )
    block_columns = named_columns(
        spellings=f"CAST(NULL AS ARRAY<{_WORD_ENCODING_TYPE}>)",
        docs="array(struct(carried, array(0) AS indexes))",
    )
    blocks = packed_docs.mapInArrow(
        index_words, packed_docs.select(*block_columns).schema.toNullable()
    )

    def assemble_documents(word_ids: Column) -> Column:
        def with_ids(doc: Column) -> Column:
            ids = flatten(transform(doc.indexes, lambda index: word_ids[index]))
            return struct(doc.carried.alias("carried"), ids.alias("ids"))

        return transform("docs", with_ids)

    word_ids = _let(
        rank_map,
        lambda ranks: transform("spellings", lambda word: _apply_merges(word, ranks)),
    )
    return unpack_with_results(
        blocks.select(inline(_let(word_ids, assemble_documents))), ids="ids"
    )


def decode_ids(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null input returns null, and out-of-vocabulary ids are skipped."""
    return _concat_token_bytes(
        spark, ids, {rank: token for token, rank in vocabulary.ranks.items()}
    )


def pack_ids(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """Serialise token ids as little-endian unsigned 32-bit integers, the format used in training files."""
    return _concat_token_bytes(
        spark,
        ids,
        {rank: rank.to_bytes(4, "little") for rank in vocabulary.ranks.values()},
    )


def _concat_token_bytes(
    spark: SparkSession, ids: Column, bytes_by_id: Mapping[int, bytes]
) -> Column:
    lookup = large_constant(
        spark,
        pa.array([bytes_by_id.get(rank, b"") for rank in range(max(bytes_by_id) + 1)]),
    )
    # Spark can only concatenate strings in one pass. Binary/string casts preserve every byte, even invalid UTF-8.
    return array_join(
        transform(ids, lambda token_id: get(lookup, token_id).cast("string")), ""
    ).cast("binary")


def _broadcast_common_words(
    docs: DataFrame,
    vocabulary: Vocabulary,
    rank_map: Column,
    limit: int,
    sample_size: int,
) -> Broadcast:
    """Broadcast the words found in the most sample blocks, with their ids, as Parquet files decoded only in tasks."""
    spark = docs.sparkSession
    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    words = sample.mapInArrow(
        partial(pieces.block_words, pattern=vocabulary.pattern), "word BINARY"
    )
    word_counts = (
        words.filter(f"length(word) <= {_MAX_COMMON_WORD_LENGTH}")
        .groupBy("word")
        .count()
    )
    common_words = word_counts.orderBy(desc("count")).limit(limit).select("word")
    repartitioned = common_words.repartition(
        min(spark.sparkContext.defaultParallelism, _WORD_FILES)
    )
    build_encodings = partial(pieces.spelled_words, lexicon=_build_lexicon(vocabulary))
    initial_encodings = repartitioned.mapInArrow(
        build_encodings, f"word BINARY, spelling {_WORD_ENCODING_TYPE}"
    )
    ids = _let(rank_map, lambda ranks: _apply_merges(col("spelling"), ranks))

    folder = storage.new_scratch_path(spark, "common-words")
    initial_encodings.select("word", ids.alias("ids")).write.parquet(
        folder, compression="zstd"
    )
    files = (
        spark.read.load(storage.escape_glob(folder), "binaryFile")
        .select("content")
        .toLocalIterator()
    )
    return spark.sparkContext.broadcast([file.content for file in files])


def _build_lexicon(vocabulary: Vocabulary) -> pieces.Lexicon:
    return pieces.Lexicon(
        vocabulary.pattern,
        vocabulary.byte_ids,
        vocabulary.merges,
        vocabulary.whole_words,
    )


def _build_rank_map(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Map id pairs to merge ranks, hashed into small buckets because Spark map lookups are linear scans."""
    buckets: list[dict[int, int]] = [{} for _ in range(len(vocabulary.merges) // 3 | 1)]
    for (left, right), rank in vocabulary.merges.items():
        pair = left << ID_BITS | right
        buckets[pair % len(buckets)][pair] = rank
    return large_constant(spark, pa.array(buckets, pa.map_(pa.int64(), pa.int64())))


def _apply_merges(encoding: Column, ranks: Column) -> Column:
    """Return a word's final token ids by applying the best merge until none remain, in at most one step per byte."""

    def with_merge_rank(token: Column, next_token: Column) -> Column:
        """Set the packed ``token``'s rank to that of its merge with ``next_token``, which may be null."""
        pair = shiftleft(token.bitwiseAND(_ID_MASK), ID_BITS).bitwiseOR(
            next_token.bitwiseAND(_ID_MASK)
        )
        rank = _let(pair, lambda key: get(ranks, (key % size(ranks)).cast("int"))[key])
        unranked = token.bitwiseAND((1 << _RANK_SHIFT) - 1)
        return shiftleft(coalesce(rank, lit(_NO_MERGE)), _RANK_SHIFT).bitwiseOR(
            unranked
        )

    def pack_token(token_id: Column, index: Column) -> Column:
        token = shiftleft(index.cast("long"), ID_BITS).bitwiseOR(token_id)
        return with_merge_rank(token, get(encoding.ids, index + 1))

    def merge_pair(tokens: Column, best: Column, right_index: Column) -> Column:
        merged_token = best.bitwiseAND(_ID_MASK << ID_BITS).bitwiseOR(
            shiftright(best, _RANK_SHIFT)
        )

        def update_token(token: Column, index: Column) -> Column:
            neighbour = _if(
                index == right_index - 2, with_merge_rank(token, merged_token), token
            )
            return _if(
                token == best,
                with_merge_rank(merged_token, get(tokens, right_index + 1)),
                neighbour,
            )

        return transform(
            F.filter(tokens, lambda _, index: index != right_index), update_token
        )

    def merge_step(tokens: Column, _: Column) -> Column:
        def apply_best_merge(best: Column) -> Column:
            right_index = array_position(tokens, best).cast("int")
            merged = _let(right_index, lambda index: merge_pair(tokens, best, index))
            return _if(best >= _NO_MERGE << _RANK_SHIFT, tokens, merged)

        return _let(array_min(tokens), apply_best_merge)

    def extract_ids(tokens: Column) -> Column:
        return transform(tokens, lambda token: token.bitwiseAND(_ID_MASK).cast("int"))

    merged_ids = aggregate(
        encoding.ids, transform(encoding.ids, pack_token), merge_step, extract_ids
    )
    return _if(encoding.merged, encoding.ids, merged_ids)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Aggregating an empty array is the cheapest way to bind it."""
    return aggregate(array().cast("ARRAY<INT>"), value, lambda acc, _: acc, body)


def _if(condition: Column, then: Column, otherwise: Column) -> Column:
    return call_function("if", condition, then, otherwise)
