"""Searching documents for a benchmark that is too large to be sent to every task.

A copy can lack only so many words of an item, so it has one of the item's *anchors*: the shingles
that touch a stretch one word longer. The items are cut into shards, and a join on anchors tells
which shards a text could match. Only such texts are shuffled, to tiles of bounded size. However
large the benchmark is, the corpus is scanned once for anchors and once to fetch those texts.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logkiln.llm.arrays import rolling_hashes
from logkiln.llm.frames import (
    add_text_metrics,
    to_record_batch,
    materialize_step,
    slice_text_batches,
)
from logkiln.llm.item_index import MATCHES_SCHEMA, ItemIndex, MatchConfig, word_hashes
from logkiln.operators.skew import lookup
from logkiln.storage.scratch import Stored

# Approximate document bytes per tile. Each tile also holds one item shard.
TILE_BYTES = 32 * 1024 * 1024

# Log2 of the anchor filter's maximum size in bits, which caps it at 32 MB.
_MAX_FILTER_BITS = 28

_ANCHORS_SCHEMA = pa.schema([("anchors", pa.list_(pa.int64()))])
_DOC_MATCHES_SCHEMA = MATCHES_SCHEMA.insert(0, pa.field("doc_id", pa.int64()))


def search_in_tiles(
    docs: DataFrame, items: DataFrame, num_shards: int, config: MatchConfig
) -> DataFrame:
    """Return a `doc_id` and `matches` row for each document and each shard it could match."""
    items = items.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    )
    docs = docs.withColumn("digest", F.xxhash64("text"))
    routes_df = _route_to_shards(docs, _build_anchor_table(items, config))
    routed_df = lookup(docs, routes_df, ["digest"], "inner").select(
        F.explode("shards").alias("shard"), "doc_id", "text"
    )
    routed_df = materialize_step(routed_df, "routed").rows
    num_tiles = F.ceil(F.sum(F.octet_length("text") + 64) / TILE_BYTES).alias("tiles")
    tile_counts = materialize_step(routed_df.groupBy("shard").agg(num_tiles), "tiles")
    tiled_docs_df = lookup(routed_df, tile_counts, ["shard"], "inner").select(
        "shard",
        F.pmod(F.xxhash64("doc_id", "text"), "tiles").alias("tile"),
        "doc_id",
        "text",
    )
    tile_col = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    replicated_items_df = lookup(items, tile_counts, ["shard"], "inner").select(
        "shard", tile_col, "item_id", "text"
    )

    def search_tile(tile_docs: pa.Table, shard_items: pa.Table) -> pa.Table:
        index = ItemIndex(shard_items, config)
        match_batches = (
            to_record_batch(
                {"doc_id": batch["doc_id"], **index.search(batch["text"])},
                _DOC_MATCHES_SCHEMA,
            )
            for batch in slice_text_batches(tile_docs.to_batches())
        )
        return pa.Table.from_batches(match_batches, _DOC_MATCHES_SCHEMA)

    cogrouped = tiled_docs_df.groupBy("shard", "tile").cogroup(
        replicated_items_df.groupBy("shard", "tile")
    )
    return cogrouped.applyInArrow(search_tile, from_arrow_schema(_DOC_MATCHES_SCHEMA))


def _build_anchor_table(items: DataFrame, config: MatchConfig) -> Stored:
    """Map each `anchor` to the `shards` that contain it, and record shingle `widths` as a metric.

    Anchors are taken from the middle of an item, since its start and end are often template text.
    """

    def extract_anchors(texts: pa.Array) -> dict[str, list]:
        words, bounds = word_hashes(texts)
        anchors, widths = [], []
        for item in np.split(words, bounds[1:-1]):
            width = min(len(item), config.shingle_words)
            num_excluded = config.least_shared(len(item)) - 1
            start = num_excluded // 2
            end = num_excluded // 2 + len(item) - num_excluded
            shingles = rolling_hashes(item, width).view(np.int64)
            anchors.append(shingles[max(start - width + 1, 0) : end])
            widths.append(width)
        return {"anchors": anchors, "width": widths}

    metrics_schema = _ANCHORS_SCHEMA.append(pa.field("width", pa.int32()))
    anchors_df = (
        add_text_metrics(
            items, F.col("text"), extract_anchors, metrics_schema, ["shard"]
        )
        .select("shard", "width", F.explode("anchors").alias("anchor"))
        .groupBy("anchor")
        .agg(F.collect_set("shard").alias("shards"), F.min("width").alias("width"))
    )
    widths_metric = F.array_join(
        F.collect_set(F.col("width").cast("string")), " "
    ).alias("widths")
    return materialize_step(anchors_df, "anchors", widths_metric)


def _route_to_shards(docs: DataFrame, anchors: Stored) -> DataFrame:
    """Return the candidate `shards` for each text that contains an anchor, keyed by `digest`."""
    widths = [int(width) for width in anchors.metrics["widths"].split()]
    filter_shingles = _AnchorFilter(anchors, widths).passing
    probes_df = add_text_metrics(
        docs, F.col("text"), filter_shingles, _ANCHORS_SCHEMA, ["digest"]
    )
    probes_df = probes_df.select(
        "digest", F.explode(F.array_distinct("anchors")).alias("anchor")
    )
    return (
        lookup(materialize_step(probes_df, "probes").rows, anchors, ["anchor"], "inner")
        .select("digest", F.explode("shards").alias("shard"))
        .groupBy("digest")
        .agg(F.collect_set("shard").alias("shards"))
    )


class _AnchorFilter:
    """A size-bounded, single-hash Bloom filter: accepts every anchor, with few false positives."""

    def __init__(self, anchors: Stored, widths: Sequence[int]) -> None:
        log2_size = min(anchors.row_count.bit_length() + 10, _MAX_FILTER_BITS)
        self._shift = np.uint64(64 - log2_size)
        self._widths = widths
        cells = (
            anchors.rows.select(
                F.shiftrightunsigned("anchor", 64 - log2_size).alias("slot")
            )
            .groupBy(F.shiftright("slot", 6).alias("cell"))
            .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits"))
            .toArrow()
        )
        self._bits = np.zeros(2 ** (log2_size - 6), np.int64)
        self._bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()

    def passing(self, texts: pa.Array) -> dict[str, list]:
        """Return each text's shingles that pass the filter, as the `anchors` column."""
        words, bounds = word_hashes(texts)
        anchors: list[list[int]] = [[] for _ in range(len(texts))]
        for width in self._widths:
            shingles = rolling_hashes(words, width)
            slots = (shingles >> self._shift).view(np.int64)
            positions = np.flatnonzero(self._bits[slots >> 6] >> (slots & 63) & 1)
            hits_by_text = np.split(
                shingles[positions].view(np.int64),
                np.searchsorted(positions, bounds[1:-1]),
            )
            for text_anchors, hits in zip(anchors, hits_by_text):
                text_anchors += hits.tolist()
        return {"anchors": anchors}
