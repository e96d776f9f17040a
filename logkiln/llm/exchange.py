"""Shuffle numpy records in compressed packets instead of one row per record.

A corpus has a key for nearly every word, far too many for one row each, so a task batches all its
records for a destination into a single row. With very many destinations those packets would become
tiny again, so records are then routed over several hops, each resolving one digit of the
destination id.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from logkiln.llm.arrays import (
    buffers_to_texts,
    texts_to_buffers,
    lengths_to_offsets,
    run_bounds,
)

# Maximum number of packets that one node's records are split into.
MAX_FANOUT = 2048

PACKET_SCHEMA = pa.schema(
    [
        ("node", pa.int32()),
        ("count", pa.int32()),
        ("size", pa.int64()),
        ("content", pa.binary()),
    ]
)


@dataclass(frozen=True)
class MessageBatch:
    """A batch of records, each with a destination node (`to`), a sender and optional text."""

    records: np.ndarray
    to: np.ndarray
    senders: np.ndarray
    texts: pa.Array | None


class Exchange:
    """Shuffles records of dtype `layout` between `num_nodes` nodes."""

    def __init__(
        self, num_nodes: int, layout: np.dtype, with_texts: bool = False
    ) -> None:
        self._layout = layout
        self._with_texts = with_texts
        self._hops = max(1, math.ceil(math.log(num_nodes, MAX_FANOUT)))
        self._radix = math.floor(num_nodes ** (1 / self._hops)) + 1

    def send(
        self,
        sender: int,
        destinations: np.ndarray,
        records: np.ndarray,
        texts: pa.Array | None = None,
    ) -> pa.Table:
        """Serialize records into packets for the first hop."""
        return self._pack(
            MessageBatch(
                records, destinations, np.full(len(destinations), sender), texts
            ),
            sender,
            hop=0,
        )

    def route(self, packets: DataFrame) -> DataFrame:
        """Forward packets through the remaining hops, so `node` is their final destination."""
        for hop in range(1, self._hops):
            packets = map_nodes(packets, partial(self._forward, hop=hop))
        return packets

    def receive(self, packets: pa.Table) -> MessageBatch:
        """Deserialize packets. Records sent to one node in a single `send` keep their order."""
        dtypes = [self._layout[name] for name in self._layout.names]
        dtypes += [np.dtype(np.uint32)] * (3 if self._with_texts else 2)
        column_chunks = [[] for _ in range(len(dtypes) + 1)]
        codec = pa.Codec("zstd")
        for packet in packets.to_pylist():
            payload = memoryview(codec.decompress(packet["content"], packet["size"]))
            offset = 0
            for dtype, chunks in zip(dtypes, column_chunks):
                chunks.append(
                    payload[offset : offset + packet["count"] * dtype.itemsize]
                )
                offset += len(chunks[-1])
            column_chunks[-1].append(payload[offset:])
        columns = [
            np.frombuffer(b"".join(chunks), dtype)
            for dtype, chunks in zip([*dtypes, np.uint8], column_chunks)
        ]
        num_fields = len(self._layout)
        texts = (
            buffers_to_texts(columns[-1], lengths_to_offsets(columns[-2]))
            if self._with_texts
            else None
        )
        return MessageBatch(
            build_records(self._layout, *columns[:num_fields]),
            *columns[num_fields : num_fields + 2],
            texts
        )

    def _forward(self, node: int, packets: pa.Table, hop: int) -> pa.Table:
        return self._pack(self.receive(packets), node, hop)

    def _pack(self, batch: MessageBatch, node: int, hop: int) -> pa.Table:
        stride = self._radix ** (self._hops - hop - 1)
        next_nodes = batch.to.astype(np.int32) // stride * stride + node % stride
        order = np.argsort(next_nodes, kind="stable")
        columns = [batch.records[name][order] for name in self._layout.names]
        columns += [
            node_ids[order].astype(np.uint32) for node_ids in (batch.to, batch.senders)
        ]
        if self._with_texts:
            data, offsets = texts_to_buffers(batch.texts.take(order))
            columns.append(np.diff(offsets).astype(np.uint32))
        bounds = run_bounds(next_nodes[order])
        codec = pa.Codec("zstd")
        sizes, payloads = [], []
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            chunks = [column[start:end] for column in columns]
            if self._with_texts:
                chunks.append(data[offsets[start] : offsets[end]])
            payload = b"".join(chunk.tobytes() for chunk in chunks)
            sizes.append(len(payload))
            payloads.append(codec.compress(payload, asbytes=True))
        packet_columns = [
            next_nodes[order][bounds[:-1]],
            np.diff(bounds),
            sizes,
            payloads,
        ]
        return pa.table(packet_columns, PACKET_SCHEMA.names).cast(PACKET_SCHEMA)


def map_nodes(
    packets: DataFrame, node_fn: Callable[[int, pa.Table], pa.Table]
) -> DataFrame:
    """Apply `node_fn` to each node's id and incoming packets, and return the outgoing packets."""
    return packets.groupBy("node").applyInArrow(
        lambda received: node_fn(received["node"][0].as_py(), received),
        from_arrow_schema(PACKET_SCHEMA),
    )


def build_records(layout: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array from `columns`, truncating values to the width of each field."""
    records = np.empty(len(columns[0]), layout)
    for name, column in zip(layout.names, columns, strict=True):
        records[name] = column
    return records
