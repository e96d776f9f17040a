"""Partition documents into size-bounded blocks and count their keys across the corpus.

A block emits each distinct key once, regardless of its frequency. Its output depends only on its
rows, so a retried task emits the same records and responses can refer to positions in a block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logkiln.llm.exchange import (
    PACKET_SCHEMA,
    Exchange,
    MessageBatch,
    map_nodes,
    build_records,
)

BLOCK_BYTES = 4 * 1024 * 1024
_BYTES_PER_ROW = 64

_KEY_COUNT_DTYPE = np.dtype([("key", np.uint32), ("count", np.uint32)])
_RESPONSE_DTYPE = np.dtype([("answer", np.uint32)])


@dataclass(frozen=True)
class DocumentBlock:
    """The documents in one block, in deterministic order."""

    number: int
    ids: pa.Array
    texts: pa.Array


class BlockedCorpus:
    """The `doc_id` and `text` columns of a corpus, hash-partitioned into `count` blocks.

    Keys use the same number of buckets. Spark shuffles the texts once for all steps of a query.
    """

    def __init__(self, docs: DataFrame) -> None:
        text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
        total_bytes = docs.agg(F.sum(F.length(text) + _BYTES_PER_ROW)).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(math.ceil(total_bytes / BLOCK_BYTES), parallelism)
        doc_hash = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), text))
        self._rows = docs.select(
            F.pmod(doc_hash, F.lit(self.count)).cast("int").alias("block"),
            F.col("doc_id").cast("long").alias("doc_id"),
            text.alias("text"),
        )

    def deliver(
        self,
        exchange: Exchange,
        packets: DataFrame,
        block_fn: Callable[[DocumentBlock, MessageBatch], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply `block_fn` to each block and the messages addressed to it."""
        cogrouped = self._rows.groupBy("block").cogroup(
            exchange.route(packets).groupBy("node")
        )
        return cogrouped.applyInArrow(
            lambda rows, received: block_fn(
                _read_block(rows), exchange.receive(received)
            ),
            from_arrow_schema(schema),
        )

    def with_answers(
        self,
        layout: np.dtype,
        request_fn: Callable[[DocumentBlock], tuple[np.ndarray, np.ndarray]],
        response_fn: Callable[[MessageBatch], np.ndarray],
        block_fn: Callable[[DocumentBlock, np.ndarray], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply `block_fn` to each block and the responses for its keys.

        `request_fn` returns a block's distinct 64-bit keys in ascending order, plus one record of
        dtype `layout` per key. All records for a key are shuffled to the same bucket, where
        `response_fn` returns a 32-bit value for each record.
        """
        num_buckets = self.count
        requests = Exchange(num_buckets, layout)
        responses = Exchange(num_buckets, _RESPONSE_DTYPE)

        def send_requests(rows: pa.Table) -> pa.Table:
            block = _read_block(rows)
            keys, records = request_fn(block)
            return requests.send(
                block.number, assign_buckets(keys, num_buckets), records
            )

        def send_responses(bucket: int, received: pa.Table) -> pa.Table:
            batch = requests.receive(received)
            return responses.send(
                bucket,
                batch.senders,
                build_records(_RESPONSE_DTYPE, response_fn(batch)),
            )

        def apply_responses(block: DocumentBlock, batch: MessageBatch) -> pa.Table:
            return block_fn(
                block, batch.records["answer"][np.argsort(batch.senders, kind="stable")]
            )

        packets = self._rows.groupBy("block").applyInArrow(
            send_requests, from_arrow_schema(PACKET_SCHEMA)
        )
        return self.deliver(
            responses,
            map_nodes(requests.route(packets), send_responses),
            apply_responses,
            schema,
        )

    def with_counts(
        self,
        key_fn: Callable[[DocumentBlock], np.ndarray],
        block_fn: Callable[[DocumentBlock, np.ndarray], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply `block_fn` to each block and the corpus-wide counts of its keys.

        `block_fn` receives one count per distinct 64-bit key, in ascending key order; see
        `lookup_key_counts`. Only 32 bits of a key are compared within a bucket, so collisions may
        inflate a count, by the same amount in every block, but it is never too low.
        """

        def count_keys(block: DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
            keys, counts = np.unique(key_fn(block), return_counts=True)
            return keys, build_records(_KEY_COUNT_DTYPE, keys, counts)

        def sum_counts(batch: MessageBatch) -> np.ndarray:
            key_idx = np.unique(batch.records["key"], return_inverse=True)[1]
            return np.minimum(
                np.bincount(key_idx, batch.records["count"]), 2**32 - 1
            )[key_idx]

        return self.with_answers(
            _KEY_COUNT_DTYPE, count_keys, sum_counts, block_fn, schema
        )


def lookup_key_counts(keys: np.ndarray, distinct_counts: np.ndarray) -> np.ndarray:
    """Return the count for each element of `keys`, given the counts of its sorted distinct keys."""
    return distinct_counts[np.unique(keys, return_inverse=True)[1]]


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition uniformly distributed 64-bit keys into buckets, preserving key order."""
    return ((keys >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).astype(
        np.int32
    )


def _read_block(rows: pa.Table) -> DocumentBlock:
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids, texts = (rows[name].combine_chunks() for name in ("doc_id", "text"))
    return DocumentBlock(rows["block"][0].as_py(), ids, texts)
