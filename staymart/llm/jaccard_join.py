"""Exact Jaccard similarity self-join on shingle sets, using partition-based filtering.

Similar sets differ in only a few shingles. If shingles are hashed into more segments than there can be differences
(the segment count is fixed per size band), at least one segment matches exactly. More generally, a set can allocate
0, 1 or 2 probes to each segment, where the second probe finds segments one deletion away. No match is missed as
long as the probe count exceeds the maximum number of differences. Each set picks the probes with the shortest
posting lists (Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins",
VLDB 2015). Candidates are then verified against their words. There are enough extra segments for a set to skip its
empty ones, whose posting lists grow with the corpus.

Three optimizations keep large clusters cheap. Identical texts are deduplicated into one set. Deletion signatures
are indexed only for sets that share enough whole segments to have a match. Candidate pairs are never materialized:
similar sets are grouped into a block (the ``shelf`` column), each set is compared with the blocks its probes hit,
and blocks are verified in tiles of bounded size. The index stores blocks rather than sets, so a large cluster's
own posting lists stay cheaper than those shared by unrelated sets. Counts are materialized before being joined
back, so adaptive query execution can still split a skewed posting list.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from staymart.functions.expressions import named_columns, over
from staymart.llm.frames import (
    pack_input_row,
    materialize_for_join,
    unpack_with_results,
)
from staymart.llm.tasks import shingles
from staymart.llm.tasks.shingles import Similarity
from staymart.llm.text import TEXT
from staymart.operators.components import connected_components
from staymart.operators.skew import LookupTable
from staymart.sources.storage import materialized

TILE_SETS = 512

# Sets with more shingles than this occupy more than one slot in a tile.
_SHINGLES_PER_PLACE = 512

_DIGEST = f"unhex(sha2({TEXT}, 256))"
_PLACEMENTS = "ARRAY<STRUCT<home BOOLEAN, equal BIGINT, signatures ARRAY<BIGINT>>>"


def with_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the row's connected component) and a ``kept`` flag.

    Words are compared with A-Z lowercased, and a text shorter than a shingle counts as one shingle. Null texts and
    texts without words match nothing and are kept. Each component keeps the row with the smallest id, along with any
    exact duplicates of that row. Null ids sort last, and different texts with the same id are separate documents.
    Texts are never truncated, empty input gives empty output, and result columns overwrite same-named input columns.
    """
    index = _SimilarityIndex(docs, similarity, tile_sets)
    members = connected_components(index.spanning_links()).withColumnRenamed(
        "node", "set_id"
    )
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, digest)"
    canonical_docs = LookupTable(
        index.sets.join(members, "set_id")
        .groupBy("component")
        .agg(*named_columns(winner=f"min({sort_key})"))
    )
    joined = index.sets.join(
        canonical_docs.attach(members, ["component"], spread_by=["set_id"]),
        "set_id",
        "left",
    )
    results = joined.selectExpr(
        "digest", "n_shingles", f"nvl(winner, {sort_key}) AS winner"
    )

    rows = pack_input_row(docs, doc_id="doc_id", digest=_DIGEST)
    return unpack_with_results(
        LookupTable(results).attach(rows, ["digest"], spread_by=["doc_id"]),
        n_shingles="n_shingles",
        component_id="if(n_shingles = 0, doc_id, winner.doc_id)",
        kept=f"n_shingles = 0 OR winner = {sort_key}",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the input rows that ``with_components`` marks as ``kept``, unchanged."""
    return unpack_with_results(
        with_components(
            pack_input_row(docs, doc_id="doc_id", text="text"), similarity
        ).filter("kept")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return every similar pair of distinct texts, as ``doc_id`` and a greater ``other_id``.

    Each text is represented by its smallest id; use ``with_components`` to find its other rows.
    """
    index = _SimilarityIndex(docs, similarity, tile_sets)
    edges = (
        index.all_links()
        .selectExpr("least(node, other) AS node", "greatest(node, other) AS other")
        .distinct()
    )
    for endpoint in ("node", "other"):
        edges = edges.join(
            index.sets.selectExpr(f"set_id AS {endpoint}", f"doc_id AS {endpoint}_id"),
            endpoint,
        )
    return edges.selectExpr(
        "least(node_id, other_id) AS doc_id", "greatest(node_id, other_id) AS other_id"
    )


def _filter_candidate_placements(placements: DataFrame) -> DataFrame:
    """Keep the placements that share at least ``equal`` segments with other placements.

    Most segments belong to a single placement, which an aggregation can identify. Counting those avoids joining
    every segment to its posting list.
    """
    keyed = placements.selectExpr("*", "2 * set_id + INT(home) AS placement")
    segments = keyed.selectExpr("placement", "explode(signatures) AS signature")
    owners = segments.groupBy("signature").agg(
        *named_columns(placement="min(placement)", last="max(placement)")
    )
    unshared = owners.filter("placement = last").selectExpr("placement", "-1 AS leeway")
    slack = keyed.selectExpr(
        "placement", "size(signatures) - equal AS leeway"
    ).unionByName(unshared)
    candidates = (
        slack.groupBy("placement")
        .agg(*named_columns(leeway="sum(leeway)"))
        .filter("leeway >= 0")
        .select("placement")
    )
    return keyed.join(
        materialize_for_join(candidates, "sharing", 32), "placement", "semi"
    ).drop("placement")


class _SimilarityIndex:
    """Inverted index of a corpus. ``sets`` has one row per distinct text, with a ``set_id`` and its smallest ``doc_id``."""

    def __init__(self, docs: DataFrame, similarity: Similarity, tile_sets: int) -> None:
        if similarity.words < 1 or not 1 <= similarity.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent"
            )
        self._similarity = similarity
        self._tile_sets = tile_sets
        texts = docs.select(*named_columns(doc_id="doc_id", digest=_DIGEST, text=TEXT))
        self.sets, candidates = self._screened(texts)
        join_key = "struct(doc_id, digest) AS key"
        candidate_keys = candidates.join(self.sets, "set_id").selectExpr(
            join_key, "set_id", "n_shingles"
        )
        candidate_texts = texts.selectExpr(join_key, "text").join(
            materialize_for_join(candidate_keys, "suspects", 128), "key"
        )
        self._texts = materialized(
            candidate_texts.drop("key").dropDuplicates(["set_id"]), "suspect-texts"
        )
        self._postings = materialized(self._meeting_postings(candidates), "postings")

    def spanning_links(self) -> DataFrame:
        """Return a subset of edges with the same connected components as the full similarity graph.

        Each set is first compared with its pivot. Those that match form a ``star`` whose members need no pairwise
        comparison, so a cluster of near-duplicates takes linear work regardless of its size.
        """
        pivots = self._pivots()
        pivot_candidates = pivots.filter("set_id != pivot").selectExpr(
            "set_id", "pivot AS shelf"
        )
        centres = pivot_candidates.selectExpr("shelf AS set_id", "shelf").distinct()
        pivot_edges = materialized(
            self._verified(centres, pivot_candidates, spanning=False), "rays"
        )
        in_star = "pivot = set_id OR other IS NOT NULL"
        pivot_results = pivots.join(
            pivot_edges.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        blocks = materialized(
            pivot_results.selectExpr(
                "set_id", f"struct(pivot, {in_star} AS star) AS shelf"
            ),
            "shelves",
        )
        probe_side = self._visits(blocks).join(
            blocks.filter("shelf.star"), ["set_id", "shelf"], "anti"
        )
        return materialized(
            pivot_edges.unionByName(self._verified(blocks, probe_side, spanning=True)),
            "links",
        )

    def all_links(self) -> DataFrame:
        """Return every edge as ``node`` and ``other``, possibly with duplicates."""
        blocks = self._pivots().withColumnRenamed("pivot", "shelf")
        return self._verified(blocks, self._visits(blocks), spanning=False)

    def _screened(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the distinct sets, and the ``popularity`` of the candidates that share enough segments to match."""
        compute_signatures = partial(
            shingles.segment_signatures, similarity=self._similarity
        )
        id_type = texts.schema["doc_id"].dataType.simpleString()
        signatures = texts.mapInArrow(
            compute_signatures,
            f"doc_id {id_type}, digest BINARY, n_shingles BIGINT, placements {_PLACEMENTS}",
        )
        signatures = materialized(
            signatures.selectExpr("*", "monotonically_increasing_id() AS set_id"),
            "signatures",
        )
        min_aggs = named_columns(
            **{name: f"min({name})" for name in ("set_id", "doc_id", "n_shingles")}
        )
        sets = materialized(signatures.groupBy("digest").agg(*min_aggs), "sets")

        duplicates = materialize_for_join(
            signatures.select("set_id").join(sets, "set_id", "anti"), "copies", 32
        )
        placements = _filter_candidate_placements(
            signatures.join(duplicates, "set_id", "anti").selectExpr(
                "set_id", "inline(placements)"
            )
        )
        segments = placements.selectExpr(
            "set_id", "home", "equal", "explode(signatures) AS signature"
        )
        shared = materialized(
            segments.groupBy("signature").count().filter("count > 1"), "shared-segments"
        )
        candidates = (
            segments.join(shared, "signature")
            .groupBy("set_id", "home", "equal")
            .agg(*named_columns(shared="count(*)", popularity="sum(count)"))
            .filter("shared >= equal")
            .groupBy("set_id")
            .agg(*named_columns(popularity="max(popularity)"))
        )
        return sets, materialized(candidates, "popularity")

    def _meeting_postings(self, candidates: DataFrame) -> DataFrame:
        """Return the postings whose signature matches a whole segment.

        A posting list's ``leader`` is its most popular set. In a cluster of edited copies, that is the one closest
        to the original.
        """
        build_postings = partial(shingles.postings, similarity=self._similarity)
        schema = "signature BIGINT, set_id BIGINT, home BOOLEAN, segment BIGINT, whole BOOLEAN, probes BIGINT"
        postings = self._texts.select("set_id", "text").mapInArrow(
            build_postings, schema
        )
        leader_score = "popularity + pmod(xxhash64(set_id), 1048576) / 1048576"
        leader = f"if(count(*) > 1, max_by(set_id, {leader_score}), NULL)"
        whole_segments = (
            postings.filter("whole").join(candidates, "set_id").groupBy("signature")
        )
        return postings.join(
            materialized(whole_segments.agg(*named_columns(leader=leader)), "lists"),
            "signature",
        )

    def _pivots(self) -> DataFrame:
        """Select each set's ``pivot``: the most frequent leader across its posting lists."""
        pivots = (
            self._postings.filter("whole")
            .groupBy("set_id")
            .agg(*named_columns(pivot="nvl(mode(leader, true), set_id)"))
        )
        return materialized(pivots, "pivots")

    def _probes(self, index: DataFrame) -> DataFrame:
        """Select the posting lists each set probes, identified by ``signature`` and the ``whole`` segment flag.

        A list's cost is its block count, excluding the entry from the set itself. Zero-cost lists are skipped.
        The cost of a segment's second probe includes the first, so the second is never selected on its own.
        """
        lengths = index.groupBy("signature").agg(
            *named_columns(wholes="count_if(whole)", deletions="count_if(NOT whole)")
        )
        lookups = (
            "struct(if(whole, 1, 2) AS level, true AS sought, wholes - INT(whole AND home) AS cost)",
            "struct(2 AS level, false AS sought, if(whole, deletions, NULL) AS cost)",
        )
        return (
            self._postings.join(
                materialized(lengths, "list-lengths"), "signature", "left"
            )
            .fillna({"wholes": 0, "deletions": 0})
            .repartition("set_id", "home")
            .selectExpr(
                "set_id",
                "home",
                "segment",
                "probes",
                "signature",
                f"inline(array({', '.join(lookups)}))",
            )
            .filter("cost IS NOT NULL")
            .selectExpr(
                "*",
                f"sum(cost) {over(['set_id', 'home', 'segment'], 'level')} AS price",
            )
            .selectExpr(
                "*",
                f"dense_rank() {over(['set_id', 'home'], 'price, level, segment')} AS choice",
            )
            .filter("choice <= probes AND cost > 0")
            .selectExpr("set_id", "signature", "sought AS whole")
        )

    def _visits(self, blocks: DataFrame) -> DataFrame:
        """Pair each set with its own block (``shelf``) and with every block its probes hit."""
        index = (
            self._postings.filter("home")
            .join(blocks, "set_id")
            .select("signature", "whole", "shelf")
            .distinct()
        )
        index = materialized(index, "shelf-index")
        hits = self._probes(index).join(index, ["signature", "whole"])
        return hits.select("set_id", "shelf").unionByName(blocks).distinct()

    def _verified(
        self, build_side: DataFrame, probe_side: DataFrame, *, spanning: bool
    ) -> DataFrame:
        """Return the verified edges between each block's members and the sets that probe it.

        Each side is hashed into as many buckets as its load requires, and each build/probe bucket pair is one tile.
        """
        sides = build_side.selectExpr("*", "false AS visiting").unionByName(
            probe_side.selectExpr("*", "true AS visiting")
        )
        load = f"greatest(n_shingles / {_SHINGLES_PER_PLACE}, 1) / {self._tile_sets} AS load"
        sides = materialized(
            sides.join(self._texts.selectExpr("set_id", load), "set_id"), "sides"
        )
        bucket_counts = named_columns(
            lanes="INT(ceil(sum(if(visiting, load, 0))))",
            rows="INT(ceil(sum(if(visiting, 0, load))))",
        )
        grids = materialized(
            sides.groupBy("shelf").agg(*bucket_counts).filter("lanes > 0"), "grids"
        )
        bucketed = sides.join(grids, "shelf").selectExpr(
            "set_id",
            "shelf",
            "visiting",
            "INT(pmod(xxhash64(set_id), if(visiting, lanes, rows))) AS own",
            "if(visiting, rows, lanes) AS across",
        )
        tiles = (
            bucketed.join(self._texts.select("set_id", "text"), "set_id")
            .selectExpr("*", "explode(sequence(0, across - 1)) AS met")
            .selectExpr(
                "set_id",
                "visiting",
                "text",
                "shelf",
                "if(visiting, array(own, met), array(met, own)) AS tile",
            )
        )
        verify = partial(
            shingles.tile_links, similarity=self._similarity, spanning=spanning
        )
        return tiles.groupBy("shelf", "tile").applyInArrow(
            lambda tile: verify(tile), "node BIGINT, other BIGINT"
        )
