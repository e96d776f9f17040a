"""Exact top-k BM25 search, with upper-bound pruning to skip scoring most documents.

Within a shard, each query term has a document bitmap and a maximum score contribution. Documents
are grouped by the bitmask of query terms they contain, and the sum of those terms' maximum
contributions is an upper bound for the whole group. Groups are scored in descending order of upper
bound until the bound falls below the current top-k threshold. Scores are integers, so they do not
depend on summation order.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.arrays import lengths_to_offsets, concat_ranges
from logkiln.llm.lexical_index import LexicalIndex, Shard, read_shards, extract_terms
from logkiln.llm.ranking import top_k_per_query
from logkiln.operators.skew import lookup
from logkiln.storage.scratch import Stored, store

MATCHES_PER_ITEM = 20

# Fixed-point BM25 parameters: k1 = 1.2 in tenths and b = 0.25 in hundredths.
BM25_K1 = 12
BM25_B = 25

# Query sets up to this size are broadcast. Larger sets are split into blocks, and each block is
# cogrouped with the index a few shards at a time.
QUERY_BLOCK_BYTES = 4 * 1024 * 1024
SHARDS_PER_TILE = 8

_MASK_BITS = 64
_DOCS_PER_STEP = 64
_MATCH_SCHEMA = "item_id long, wording long, doc_id long, score long"


@dataclass(frozen=True)
class _Bm25Scorer:
    doc_count: int
    total_length: int
    saturation: int
    length_effect: int
    limit: int

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """Return length normalization factors, scaled so that an average-length document is 100.

        Uses Python integers because the intermediate product can exceed 64 bits.
        """
        scaled_lengths = (
            lengths.astype(object)
            * self.length_effect
            * self.doc_count
            // self.total_length
        )
        return 100 - self.length_effect + scaled_lengths.astype(np.int64)

    def gains(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency (TF) scores, in millionths of the term weight."""
        return 1_000_000_000 * counts // (1000 * counts + self.saturation * norms)


def search(
    index: LexicalIndex,
    items: DataFrame,
    limit: int = MATCHES_PER_ITEM,
    saturation: int = BM25_K1,
    length_effect: int = BM25_B,
) -> DataFrame:
    """Return `rank`, `doc_id` and `score` of the top `limit` documents per `item_id` and `text`.

    A term's weight is its IDF, floor(1000 ln((2N + 2) / (2 df + 1))), times its count in the item.
    Only positive scores are returned, and ties are broken by ascending `doc_id`. Items with null or
    empty text yield no rows, and the result is empty if the index or `items` is empty. Items are
    deduplicated. Different texts with the same id, which may be null, are ranked separately. Other
    columns are ignored. A task holds one block of items and one shard, plus one bit per document
    for each term that the shard shares with the block.
    """
    scorer = _Bm25Scorer(
        index.doc_count, index.total_length, saturation, length_effect, limit
    )
    queries = _build_weighted_queries(index, items)
    num_blocks = math.ceil((queries.metrics["bytes"] or 0) / QUERY_BLOCK_BYTES)
    if num_blocks <= 1:
        broadcast_queries = items.sparkSession.sparkContext.broadcast(
            queries.rows.toArrow()
        )
        matches_df = index.shards.rows.mapInArrow(
            lambda batches: iter(
                _find_top_matches(batches, broadcast_queries.value, scorer).to_batches()
            ),
            _MATCH_SCHEMA,
        )
    else:
        matches_df = _search_in_tiles(index.shards, queries.rows, num_blocks, scorer)
    ranked_df = top_k_per_query(
        matches_df, ["item_id", "wording"], "doc_id", limit, index.shards.row_count
    )
    return ranked_df.select("item_id", "rank", "doc_id", "score")


def _build_weighted_queries(index: LexicalIndex, items: DataFrame) -> Stored:
    """Store each item's distinct positive-weight `terms` and record their total size in `bytes`."""
    query_terms_df = (
        items.select(F.col("item_id").cast("long"), "text")
        .distinct()
        .select(
            "item_id",
            F.xxhash64("text").alias("wording"),
            F.explode(extract_terms(F.col("text"))).alias("term"),
        )
        .groupBy("item_id", "wording", "term")
        .count()
    )
    idf_ratio = F.lit(2.0 * index.doc_count + 2) / (2 * F.sum("docs") + 1)
    weights_df = (
        lookup(
            index.shard_frequencies(),
            query_terms_df.select("term").distinct(),
            ["term"],
            "left_semi",
        )
        .groupBy("term")
        .agg(F.floor(1000 * F.log(idf_ratio)).alias("weight"))
        .filter(F.col("weight") > 0)
    )
    weighted_term = F.struct("term", (F.col("weight") * F.col("count")).alias("weight"))
    queries_df = (
        lookup(query_terms_df, weights_df, ["term"], "inner")
        .groupBy("item_id", "wording")
        .agg(
            F.collect_list(weighted_term).alias("terms"),
            F.sum(F.length("term") + 32).alias("bytes"),
        )
    )
    return store(queries_df, "lexical-queries", F.sum("bytes").alias("bytes"))


def _search_in_tiles(
    shards: Stored, queries_df: DataFrame, num_blocks: int, scorer: _Bm25Scorer
) -> DataFrame:
    num_shard_groups = shards.row_count // SHARDS_PER_TILE + 1
    shard_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    tiled_shards_df = shards.rows.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("block"),
        F.pmod(shard_hash, F.lit(num_shard_groups)).cast("int").alias("lane"),
    )
    tiled_queries_df = queries_df.select(
        "*",
        F.pmod(F.xxhash64("item_id", "wording"), F.lit(num_blocks))
        .cast("int")
        .alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(num_shard_groups - 1))).alias("lane"),
    )
    tiles = tiled_shards_df.groupBy("block", "lane").cogroup(
        tiled_queries_df.groupBy("block", "lane")
    )
    return tiles.applyInArrow(
        lambda shard_group, query_block: _find_top_matches(
            shard_group.to_batches(), query_block, scorer
        ),
        _MATCH_SCHEMA,
    )


def _find_top_matches(
    shard_batches: Iterable[pa.RecordBatch], queries: pa.Table, scorer: _Bm25Scorer
) -> pa.Table:
    """Return each query's top documents, carrying its pruning threshold from shard to shard."""
    term_lists = queries["terms"].combine_chunks()
    offsets = lengths_to_offsets(term_lists.value_lengths().to_numpy())
    encoded = term_lists.flatten().field("term").dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    weights = term_lists.flatten().field("weight").to_numpy()
    results = [_TopK(scorer.limit) for _ in range(queries.num_rows)]
    for shard in read_shards(iter(shard_batches)):
        postings = _Postings(shard, encoded.dictionary, scorer)
        for top_k, start, end in zip(results, offsets, offsets[1:]):
            term_rows = postings.rows[term_ids[start:end]]
            _search_shard(
                postings,
                term_rows[term_rows >= 0],
                weights[start:end][term_rows >= 0],
                top_k,
            )

    empty = np.empty(0, np.int64)
    query_indices = np.concatenate(
        [empty, *(np.full(len(result.ids), i) for i, result in enumerate(results))]
    )
    return (
        queries.select(["item_id", "wording"])
        .take(query_indices)
        .append_column(
            "doc_id", [np.concatenate([empty, *(top_k.ids for top_k in results)])]
        )
        .append_column(
            "score", [np.concatenate([empty, *(top_k.scores for top_k in results)])]
        )
    )


class _TopK:
    """The running top-k documents for a query. `bar` is the minimum score needed to qualify."""

    def __init__(self, limit: int) -> None:
        self._limit, self.bar = limit, 1
        self.ids = self.scores = np.empty(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if (is_candidate := scores >= self.bar).any():
            ids = np.append(self.ids, ids[is_candidate])
            scores = np.append(self.scores, scores[is_candidate])
            top_indices = np.lexsort((ids, -scores))[: self._limit]
            self.ids, self.scores = ids[top_indices], scores[top_indices]
            if len(top_indices) == self._limit > 0:
                self.bar = self.scores[-1]


class _Postings:
    """A shard's document bitmaps and TF scores for the terms in a vocabulary.

    `rows` maps each term to its row in `bitmaps` and `peaks` (the maximum TF scores), or to -1 if
    the shard does not contain it.
    """

    def __init__(self, shard: Shard, vocabulary: pa.Array, scorer: _Bm25Scorer) -> None:
        term_ids = pc.index_in(shard.terms, vocabulary).fill_null(-1).to_numpy()
        matched_terms = np.flatnonzero(term_ids >= 0)
        doc_freqs = shard.doc_counts[matched_terms]
        posting_indices = concat_ranges(
            lengths_to_offsets(shard.doc_counts)[matched_terms], doc_freqs
        )
        term_rows = np.repeat(np.arange(len(matched_terms)), doc_freqs)
        doc_indices = shard.places[posting_indices]
        term_freqs = shard.counts[posting_indices].astype(np.int64)
        norms = scorer.norms(shard.lengths)
        self._keys = term_rows << 32 | doc_indices
        self._gains = scorer.gains(term_freqs, norms[doc_indices])

        self.doc_ids = shard.doc_ids
        self.rows = np.full(len(vocabulary), -1)
        self.rows[term_ids[matched_terms]] = np.arange(len(matched_terms))
        self.peaks = np.maximum.reduceat(
            self._gains, lengths_to_offsets(doc_freqs)[:-1]
        )
        self.bitmaps = np.zeros(
            (len(matched_terms), len(shard.doc_ids) // 8 + 1), np.uint8
        )
        byte_offsets = term_rows * self.bitmaps.shape[1] + (doc_indices >> 3)
        np.add.at(
            self.bitmaps.reshape(-1),
            byte_offsets,
            (128 >> (doc_indices & 7)).astype(np.uint8),
        )

    def gains(self, term_rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Look up the TF score of each (term, document) pair. The document must contain the term."""
        return self._gains[np.searchsorted(self._keys, term_rows << 32 | places)]


def _search_shard(
    postings: _Postings, term_rows: np.ndarray, weights: np.ndarray, top_k: _TopK
) -> None:
    """Score one query's document groups by descending upper bound until none can make the top k."""
    max_scores = weights * postings.peaks[term_rows]
    for doc_indices, masks, upper_bound in _iter_groups_by_upper_bound(
        postings.bitmaps[term_rows], max_scores, top_k.bar
    ):
        if upper_bound < top_k.bar:
            return
        hit_docs, hit_terms = np.nonzero(np.unpackbits(masks, axis=1))
        scores = np.zeros(len(doc_indices), np.int64)
        np.add.at(
            scores,
            hit_docs,
            weights[hit_terms]
            * postings.gains(term_rows[hit_terms], doc_indices[hit_docs]),
        )
        top_k.offer(postings.doc_ids[doc_indices], scores)


def _iter_groups_by_upper_bound(
    bitmaps: np.ndarray, max_scores: np.ndarray, bar: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield small batches of documents as (document indices, term masks, highest upper bound).

    No masks are built for documents that contain only non-essential terms: the lowest-scoring
    terms, whose maximum scores sum to less than the threshold `bar`.
    """
    term_order = np.argsort(max_scores)
    essential_terms = term_order[np.cumsum(max_scores[term_order]) >= bar]
    if not len(essential_terms):
        return
    doc_indices = np.flatnonzero(
        np.unpackbits(np.bitwise_or.reduce(bitmaps[essential_terms]))
    )
    term_slices = [
        slice(start, start + _MASK_BITS)
        for start in range(0, len(max_scores), _MASK_BITS)
    ]
    masks = np.zeros((len(doc_indices), len(term_slices), _MASK_BITS // 8), np.uint8)
    for i, term_slice in enumerate(term_slices):
        transposed = np.packbits(
            np.unpackbits(bitmaps[term_slice], axis=1).T[doc_indices], axis=1
        )
        masks[:, i, : transposed.shape[1]] = transposed

    flat_masks = masks.reshape(len(doc_indices), -1)
    keys = flat_masks.view(
        np.uint64 if len(term_slices) == 1 else f"V{flat_masks.shape[1]}"
    ).ravel()
    _, first_indices, group_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    upper_bounds = sum(
        np.unpackbits(
            masks[first_indices, i], axis=1, count=len(max_scores[term_slice])
        )
        @ max_scores[term_slice]
        for i, term_slice in enumerate(term_slices)
    )[group_ids]
    candidates = np.flatnonzero(upper_bounds >= bar)
    order = candidates[np.lexsort((group_ids[candidates], -upper_bounds[candidates]))]
    for start in range(0, len(order), _DOCS_PER_STEP):
        batch = order[start : start + _DOCS_PER_STEP]
        yield doc_indices[batch], flat_masks[batch], upper_bounds[batch[0]]
