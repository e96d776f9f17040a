"""Near-duplicate detection by Jaccard similarity of word shingles, with no false negatives.

Shingle sets are compared in bounded-size batches (tiles): a `CountTree` prunes the pairs, and the
remaining candidates are verified. A tile emits only edges between merged groups, not every pair.

1. Compute shingle frequencies. Skip documents with too many unique shingles to have a match.
2. Hash the rest into buckets (pages) by one of their frequent shingles, so that most duplicates
   are co-located, and compare each page as one tile. A large cluster is salted across many pages,
   using two independent assignments so that its pages overlap.
3. Any similar documents not yet grouped share one of their rarest shingles (the prefix filter of
   Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Hash pages into
   partitions (volumes). Each pair of volumes forms a tile from the pages that share such a shingle.
4. Shuffle only count vectors to these tiles. Join the shingles back for documents that still have
   a candidate match, so texts that merely share a template are not replicated across tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.arrays import lengths_to_offsets, rolling_hashes, run_bounds, mix64
from logkiln.llm.blocks import DocumentBlock, BlockedCorpus, lookup_key_counts
from logkiln.llm.count_tree import find_candidate_pairs, pack_counts, unpack_counts
from logkiln.llm.frames import materialize_step
from logkiln.llm.words import LOWER_CASE, split_words
from logkiln.operators.components import connected_components
from logkiln.operators.skew import top_n_per_key, lookup
from logkiln.storage.scratch import Stored

# Approximate limits on the number of shingles and documents per page (hash bucket).
PAGE_SHINGLES = 500_000
PAGE_DOCUMENTS = 500

# Approximate limits per volume (partition of pages).
VOLUME_SHINGLES = 2_000_000
VOLUME_DOCUMENTS = 4000

# Size at which a cluster gets a second page assignment, or a group gets its own sub-buckets.
LARGE_GROUP_SIZE = 32

_TILES_PER_CORE = 4

_PROFILE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("shingles", pa.binary()),
        ("counts", pa.binary()),
        ("pages", pa.list_(pa.int64())),
        ("prefix", pa.list_(pa.int64())),
        ("n_leading", pa.int64()),
    ]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: two shingle sets match if their Jaccard similarity is at least `percent`%."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and the percentage is from 1 to 100"
            )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row.

    `component_id` is the minimum id in the row's connected component of near-duplicates.

    Shingles are word n-grams, with A-Z lowercased, and are compared by 64-bit hash. A text shorter
    than one shingle counts as a single shingle. A null or blank text has no shingles or matches.
    Rows with the same id are always in the same group. A row with a null id has no matches and a
    null group. Columns other than `doc_id` and `text` are ignored, and empty input returns no rows.
    A task holds one block of documents or one tile, so its memory grows with the longest text.
    """
    profile_rows = BlockedCorpus(docs).with_counts(
        lambda block: np.concatenate(_shingle_sets(block, similarity)),
        lambda block, counts: _profile_documents(block, counts, similarity),
        _PROFILE_SCHEMA,
    )
    profiles = materialize_step(profile_rows, "profiles").rows
    candidates = profiles.filter(
        F.col("shingles").isNotNull() & F.col("doc_id").isNotNull()
    )

    page_tiles = candidates.select(
        F.explode("pages").alias("tile"),
        F.col("doc_id").alias("side"),
        F.col("doc_id").alias("group"),
        "shingles",
    )
    initial_groups = _groups(_join_tiles(page_tiles, similarity.percent))
    prefiltered = _prefilter_tiles(
        _build_cross_page_tiles(candidates, initial_groups), similarity.percent
    )
    with_shingles = prefiltered.join(candidates.select("doc_id", "shingles"), "doc_id")
    cross_page_edges = _join_tiles(with_shingles, similarity.percent)
    initial_edges = initial_groups.rows.select(
        F.col("doc_id").alias("a"), F.col("group").alias("b")
    )
    groups = _groups(initial_edges.unionByName(cross_page_edges))

    with_groups = lookup(profiles.select("doc_id", "n_shingles"), groups, ["doc_id"])
    return with_groups.select(
        "doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each near-duplicate group, ordered by id and then by text.

    All columns are preserved. Rows with a null id belong to no group and are always kept.
    """
    id_stats = (
        group_near_duplicates(docs, similarity)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.count("*").alias("rows"), F.min("component_id").alias("least"))
    )
    is_canonical = F.col("doc_id") == F.col("least")
    duplicate_ids = materialize_step(
        id_stats.filter(~is_canonical | (F.col("rows") > 1)).select(
            "doc_id", is_canonical.alias("leads")
        ),
        "dropped",
    )
    unique_docs = lookup(docs, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti")
    repeated_ids = duplicate_ids.rows.filter("leads").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = lookup(docs, repeated_ids, ["doc_id"], "left_semi")
    packed_rows = repeated_docs.select("doc_id", "text", F.struct("*").alias("row"))
    return unique_docs.union(
        top_n_per_key(packed_rows, ["doc_id"], ["text"]).select("row.*")
    )


def _shingle_sets(
    block: DocumentBlock, similarity: SimilarityConfig
) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(block.texts, LOWER_CASE)
    width = similarity.shingle_words
    hashes = words.hashes()
    offsets = words.bounds.tolist()
    shingles = rolling_hashes(hashes, width)
    shingle_sets = []
    for start, end in zip(offsets, offsets[1:]):
        if end - start < width:
            shingle_sets.append(rolling_hashes(hashes[start:end], end - start))
        else:
            doc_shingles = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(doc_shingles[run_bounds(doc_shingles)[:-1]])
    return shingle_sets


def _profile_documents(
    block: DocumentBlock, distinct_counts: np.ndarray, similarity: SimilarityConfig
) -> pa.Table:
    """Build one profile row per document. Those that cannot match get only their id and size.

    If two sets are similar, the larger set's `prefix` shares a shingle with the first `n_leading`
    entries of the smaller set's. Shingles unique to one document are excluded from both.
    """
    shingle_sets = _shingle_sets(block, similarity)
    percent = similarity.percent
    all_counts = lookup_key_counts(np.concatenate(shingle_sets), distinct_counts)
    offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
    n_unique = np.diff(lengths_to_offsets(all_counts == 1)[offsets]).tolist()
    rows = []
    for i, (doc_id, shingles) in enumerate(zip(block.ids.to_pylist(), shingle_sets)):
        size = len(shingles)
        rows.append({"doc_id": doc_id, "n_shingles": size})
        prefix_end = size * (100 - percent) // 100 + 1
        if size and n_unique[i] < prefix_end:
            counts = all_counts[offsets[i] : offsets[i + 1]]
            rarest_first = np.argsort(counts, kind="stable")
            is_frequent = counts >= counts[rarest_first[size // 2]]
            rows[-1] |= {
                "shingles": shingles.tobytes(),
                "counts": pack_counts(shingles),
                "pages": list(
                    _assign_pages(
                        doc_id or 0, shingles[is_frequent], counts[is_frequent], size
                    )
                ),
                "prefix": shingles[rarest_first[n_unique[i] : prefix_end]].view(
                    np.int64
                ),
                "n_leading": size * (100 - percent) // (100 + percent)
                + 1
                - n_unique[i],
            }
    return pa.Table.from_pylist(rows, _PROFILE_SCHEMA)


def _assign_pages(
    doc_id: int, frequent_shingles: np.ndarray, counts: np.ndarray, size: int
) -> Iterator[int]:
    """Yield a document's page ids, each a salted MinHash of its frequent shingles.

    The chosen shingle's document frequency is an upper bound on the size of its cluster.
    """
    for seed in range(2):
        hashes = mix64(frequent_shingles + np.uint64(seed))
        min_index = hashes.argmin()
        members = int(counts[min_index])
        full_pages = max(members * size // PAGE_SHINGLES, members // PAGE_DOCUMENTS)
        salt = mix64(mix64(np.array([doc_id])) + np.uint64(seed))
        yield int(
            (hashes[[min_index]] + salt % np.uint64(2 ** full_pages.bit_length())).view(
                np.int64
            )[0]
        )
        if members < LARGE_GROUP_SIZE:
            return


def _build_cross_page_tiles(candidates: DataFrame, initial_groups: Stored) -> DataFrame:
    """Replicate each count vector once per volume in which its sheet could match another group.

    A sheet is a sub-bucket of a page: one per large group, and one for all other documents.
    """
    with_groups = lookup(candidates, initial_groups, ["doc_id"]).withColumns(
        {
            "page": F.col("pages")[0],
            "large_group": F.when(F.col("members") >= LARGE_GROUP_SIZE, F.col("group")),
            "group": F.coalesce("group", "doc_id"),
        }
    )
    with_sheets = with_groups.withColumn("sheet", F.xxhash64("page", "large_group"))
    postings = materialize_step(
        _find_cross_group_postings(with_sheets), "contested"
    ).rows
    vectors = with_sheets.select(
        "sheet", "page", "doc_id", "group", "n_shingles", "counts"
    )
    candidate_vectors = materialize_step(
        lookup(vectors, postings.select("sheet").distinct(), ["sheet"], "left_semi"),
        "contenders",
        F.sum("n_shingles").alias("shingles"),
    )
    n_cores = candidates.sparkSession.sparkContext.defaultParallelism
    n_volumes = max(
        math.ceil(candidate_vectors.row_count / VOLUME_DOCUMENTS),
        math.ceil((candidate_vectors.metrics["shingles"] or 0) / VOLUME_SHINGLES),
        math.isqrt(2 * _TILES_PER_CORE * n_cores),
    )
    volume = F.pmod(F.xxhash64("page"), F.lit(n_volumes))
    other_volume = F.col("other_volume")
    candidate_volumes = materialize_step(
        _find_candidate_volumes(postings.withColumn("volume", volume)), "visits"
    )
    members = candidate_vectors.rows.join(candidate_volumes.rows, "sheet").select(
        (
            F.least(volume, other_volume) * n_volumes + F.greatest(volume, other_volume)
        ).alias("tile"),
        F.when(volume == other_volume, F.col("page")).otherwise(volume).alias("side"),
        "doc_id",
        "group",
        "counts",
    )
    # Vectors are small but CPU-intensive, so AQE must not coalesce their partitions by size.
    return members.repartition(max(n_volumes, n_cores), "tile")


def _find_cross_group_postings(with_sheets: DataFrame) -> DataFrame:
    """Return (shingle, sheet) postings for prefix shingles that could link groups across pages.

    `is_dominant` flags the large group that has the most sheets for that shingle.
    """
    postings = (
        with_sheets.select("*", F.posexplode("prefix").alias("place", "shingle"))
        .groupBy("shingle", "sheet", "page", "large_group")
        .agg(
            F.max(F.col("place") < F.col("n_leading")).alias("leading"),
            F.min("group").alias("least"),
            F.max("group").alias("most"),
        )
    )
    postings = materialize_step(postings, "postings").rows
    can_link_groups = (
        (F.min("least") < F.max("most"))
        & (F.min("page") < F.max("page"))
        & F.max("leading")
    )
    dominant_group = F.mode("large_group", deterministic=True).alias("dominant")
    cross_group_shingles = (
        postings.groupBy("shingle")
        .agg(dominant_group, can_link_groups.alias("open"))
        .filter("open")
    )
    return lookup(
        postings, cross_group_shingles.drop("open"), ["shingle"], "inner"
    ).withColumn(
        "is_dominant", (F.col("large_group") == F.col("dominant")).eqNullSafe(True)
    )


def _find_candidate_volumes(postings: DataFrame) -> DataFrame:
    """Pair each `sheet` with every `other_volume`, including its own, that may contain a match.

    Sheets of a shingle's dominant group are never joined to each other, however many there are.
    """
    dominant_join_keys = F.array_distinct(F.array(F.lit(False), ~F.col("is_dominant")))
    volume_stats = (
        postings.withColumn("is_dominant", F.explode(dominant_join_keys))
        .groupBy("shingle", "is_dominant", F.col("volume").alias("other_volume"))
        .agg(
            F.when(F.min("page") == F.max("page"), F.min("page")).alias("only_page"),
            F.min("least").alias("other_least"),
            F.max("most").alias("other_most"),
            F.max("leading").alias("other_leading"),
        )
    )
    pairs = postings.join(volume_stats, ["shingle", "is_dominant"]).filter(
        ~F.col("page").eqNullSafe(F.col("only_page"))
        & (F.least("least", "other_least") < F.greatest("most", "other_most"))
        & (F.col("leading") | F.col("other_leading"))
    )
    return pairs.select("sheet", "other_volume").distinct()


def _prefilter_tiles(vectors: DataFrame, percent: int) -> DataFrame:
    """Keep the members of each tile that have a candidate match according to the count vectors."""
    output_schema = vectors.drop("counts").schema

    def filter_tile(tile: pa.Table) -> pa.Table:
        unpacked_counts = [
            unpack_counts(counts) for counts in tile["counts"].to_pylist()
        ]
        sides = tile["side"].to_numpy()
        groups = tile["group"].to_numpy()
        has_candidate = np.zeros(len(unpacked_counts), bool)
        for i, candidates in find_candidate_pairs(
            unpacked_counts, sides, groups, percent
        ):
            has_candidate[i] = has_candidate[candidates] = True
        return tile.filter(has_candidate).group_by(output_schema.names).aggregate([])

    return materialize_step(
        vectors.groupBy("tile").applyInArrow(filter_tile, output_schema), "survivors"
    ).rows


def _join_tiles(members: DataFrame, percent: int) -> DataFrame:
    return members.groupBy("tile").applyInArrow(
        lambda tile: _join_tile(tile, percent), "a long, b long"
    )


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Merge a tile's matching groups and return edges from each to its component's minimum id.

    Pairs with the same `side` are skipped because they are compared in another tile.
    """
    original_groups = tile["group"].to_numpy()
    sides = tile["side"].to_numpy()
    groups = original_groups.copy()
    if groups.min() < groups.max():
        shingle_sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in tile["shingles"].to_pylist()
        ]
        for i, candidates in find_candidate_pairs(shingle_sets, sides, groups, percent):
            while len(candidates):
                j, candidates = candidates[0], candidates[1:]
                overlap = len(
                    np.intersect1d(shingle_sets[i], shingle_sets[j], assume_unique=True)
                )
                if 100 * overlap >= percent * (
                    len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
                ):
                    min_group, max_group = sorted((groups[i], groups[j]))
                    groups[groups == max_group] = min_group
                    candidates = candidates[groups[candidates] != min_group]
    return pa.table(
        {
            "a": original_groups[groups < original_groups],
            "b": groups[groups < original_groups],
        }
    )


def _groups(edges: DataFrame) -> Stored:
    """Label each `doc_id` in `edges` with its component's minimum id (`group`) and size (`members`)."""
    labels = connected_components(materialize_step(edges, "links").rows)
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("group"), F.count("*").alias("members")
    )
    with_groups = lookup(labels, component_stats, ["component"], "inner")
    return materialize_step(
        with_groups.select(F.col("node").alias("doc_id"), "group", "members"), "groups"
    )
