"""Deduplicate passages by shuffling spans that may share a window to the same bucket.

Each window has an anchor, its n-gram with the minimum hash (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003), so identical windows have identical anchors.

1. Count the anchors. A window whose anchor occurs once has no duplicate and is not shuffled.
2. Assign every other anchor a partition key (its "home") based on its first occurrence. Adjacent
   anchors usually share a key, so a duplicated passage is shuffled as one span. Very frequent
   anchors get no key; their windows are hash-partitioned individually to avoid skew.
3. In each bucket, the matcher compares windows by their text. Hashes are used only for routing.
4. Send the decisions back to the source blocks, which remove the duplicate passages.

Each group of identical spans has one representative (role `_MODEL`) that carries the group's count.
The other spans reuse its decisions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logkiln.llm.arrays import (
    GOLDEN_GAMMA,
    buffers_to_texts,
    batch_bounds,
    expand_segments,
    factorize_texts,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    run_bounds,
    mix64,
)
from logkiln.llm.blocks import DocumentBlock, BlockedCorpus
from logkiln.llm.exchange import (
    PACKET_SCHEMA,
    Exchange,
    MessageBatch,
    map_nodes,
    build_records,
)

# Anchors with more occurrences than this are hot keys that would overload a single bucket.
COMMON_ANCHOR = 10_000

# Anchors are tiered by count: up to 16, up to 256, and more. Within a tier, anchors share a
# partition key if they first occur in the same token range of the size below. This limits each key
# to roughly 2**18 windows, regardless of the number of duplicates.
_HOME_COUNT_THRESHOLDS = np.array([16, 256])
_HOME_RANGE_SIZES = np.array([16_384, 1024, 64])
_UNIQUE, _HOMELESS = 0, 1

_POSITION_BITS = 16
_WINDOW_BATCH_SIZE = 2**15
_TOKENS_PER_MATCH = 2**16
_TOKEN_BATCH_SIZE = 2**21
_MAX_DOC_ID = np.iinfo(np.int64).max

# Record roles, in the order in which decisions are propagated.
_ROLES = _MODEL, _WINDOW_COPY, _STRETCH_COPY = range(3)

_ANCHOR_OCCURRENCE_DTYPE = np.dtype(
    [("key", np.uint32), ("count", np.uint32), ("place", np.uint32)]
)
_LOCATION_FIELDS = [("start", np.uint32), ("windows", np.uint16)]
_SPAN_DTYPE = np.dtype(
    [
        *_LOCATION_FIELDS,
        ("key", np.uint32),
        ("count", np.uint32),
        ("role", np.uint8),
        ("owner", np.int64),
    ]
)
_DECISION_DTYPE = np.dtype(
    [
        *_LOCATION_FIELDS,
        ("role", np.uint8),
        ("distance", np.uint32),
        ("keeper", np.int64),
    ]
)

_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("length", pa.int64()),
        ("n_removed", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("kept", pa.binary()),
    ]
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts stored as one flat sequence of tokens, such as words or bytes.

    `values` holds an integer per token, and `bounds` holds the start of each text. Token `i` is
    `data[offsets[i]:offsets[i + 1]]`, or the single byte `data[i]` if `offsets` is None.
    """

    values: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray | None = None

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each token range."""
        if self.offsets is not None:
            starts = self.offsets[starts]
            ends = self.offsets[ends]
        lengths, chunks = ends - starts, [self.data[:0]]
        for lo, hi in batch_bounds(lengths_to_offsets(lengths), 2**18):
            chunks.append(self.data[concat_ranges(starts[lo:hi], lengths[lo:hi])])
        return buffers_to_texts(np.concatenate(chunks), lengths_to_offsets(lengths))


@dataclass(frozen=True)
class Matcher:
    """Strategy for defining duplicates and finding them among the spans in a bucket.

    `find_keepers` takes distinct spans, with the minimum document id and occurrence count of each.
    For every window, in span order, it returns the highest document id that retains the window.
    Unless `spares_first` is set to keep first occurrences, all documents are treated as id 0.
    """

    window: int
    anchor: int
    spares_first: bool
    units_of: Callable[[pa.Array], TokenizedTexts]
    find_keepers: Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window <= _WINDOW_BATCH_SIZE:
            raise ValueError(f"a window must have from 1 to {_WINDOW_BATCH_SIZE} units")

    def owners(self, block: DocumentBlock) -> np.ndarray:
        """Return the effective id of each document in the block. The ids are non-decreasing."""
        return block.ids.fill_null(_MAX_DOC_ID).to_numpy() * self.spares_first


class _Stretches(NamedTuple):
    """Ordered spans of consecutive windows in a block, each with a key and a count."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    def take(self, selector: np.ndarray | slice) -> "_Stretches":
        return _Stretches(*(column[selector] for column in self))

    def counted_once(self) -> "_Stretches":
        return self._replace(counts=np.ones_like(self.starts))

    def joined(self, tokens: TokenizedTexts) -> "_Stretches":
        """Merge adjacent spans that share a document and key, up to `_WINDOW_BATCH_SIZE` windows."""
        chunk_ids = (
            np.searchsorted(tokens.bounds, self.starts, "right")
            + self.starts // _WINDOW_BATCH_SIZE
        )
        is_boundary = np.ones(len(chunk_ids) + 1, bool)
        is_boundary[1:-1] = (chunk_ids[1:] != chunk_ids[:-1]) | (
            self.keys[1:] != self.keys[:-1]
        )
        is_boundary[1:-1] |= np.diff(self.starts) != self.windows[:-1]
        bounds = np.flatnonzero(is_boundary)
        return self.take(bounds[:-1])._replace(
            windows=np.diff(lengths_to_offsets(self.windows)[bounds]),
            counts=np.diff(lengths_to_offsets(self.counts)[bounds]),
        )


def remove_passages(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """Remove duplicate passages from each document.

    Returns one row per input row, with `doc_id`, `length`, `n_removed` and `spans` (the last three
    in tokens), and the remaining bytes in `kept`.
    """
    blocks = BlockedCorpus(docs)
    num_buckets = blocks.count
    span_exchange = Exchange(num_buckets, _SPAN_DTYPE, with_texts=True)
    decision_exchange = Exchange(num_buckets, _DECISION_DTYPE)

    def send_spans(block: DocumentBlock, partition_keys: np.ndarray) -> pa.Table:
        batches = _iter_shared_spans(block, partition_keys, matcher, num_buckets)
        packets = (span_exchange.send(block.number, *batch) for batch in batches)
        return pa.concat_tables([PACKET_SCHEMA.empty_table(), *packets])

    def send_decisions(bucket: int, received: pa.Table) -> pa.Table:
        batches = _iter_bucket_decisions(span_exchange.receive(received), matcher)
        return decision_exchange.send(bucket, *map(np.concatenate, zip(*batches)))

    collect_anchors = partial(_collect_anchor_occurrences, matcher)
    spans = blocks.with_answers(
        _ANCHOR_OCCURRENCE_DTYPE,
        collect_anchors,
        _assign_anchor_homes,
        send_spans,
        PACKET_SCHEMA,
    )
    decisions = map_nodes(span_exchange.route(spans), send_decisions)
    return blocks.deliver(
        decision_exchange,
        decisions,
        partial(_remove_duplicate_spans, matcher),
        _RESULT_SCHEMA,
    )


def _find_anchor_segments(tokens: TokenizedTexts, matcher: Matcher) -> _Stretches:
    """Return runs of windows with equal anchors, with each anchor's key and occurrence count."""
    empty = np.empty(0, np.int64)
    segments = [_Stretches(empty, empty, empty.astype(np.uint64), empty)]
    for batch_start in range(
        0, len(tokens.values) - matcher.window + 1, _WINDOW_BATCH_SIZE
    ):
        segments.append(
            _find_anchor_segments_from(batch_start, tokens, matcher).joined(tokens)
        )
    return _Stretches(*map(np.concatenate, zip(*segments)))


def _find_anchor_segments_from(
    batch_start: int, tokens: TokenizedTexts, matcher: Matcher
) -> _Stretches:
    window = matcher.window
    ngrams_per_window = matcher.window - matcher.anchor + 1
    batch = tokens.values[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1]
    hashes = rolling_hashes(batch, matcher.anchor) * np.uint64(GOLDEN_GAMMA)
    # Pack the position into the low bits so that ties resolve to the leftmost minimum hash.
    bits = np.uint64(_POSITION_BITS)
    minima = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    anchors = minima.astype(np.uint16).astype(np.int32)

    lo, hi = np.searchsorted(tokens.bounds, [batch_start + 1, batch_start + len(batch)])
    text_ends = tokens.bounds[lo:hi] - batch_start
    crossing_counts = np.minimum(np.diff(text_ends, prepend=0), window - 1)
    crossing_starts = concat_ranges(text_ends - crossing_counts, crossing_counts)
    anchors[crossing_starts[crossing_starts < len(anchors)]] = -1

    bounds = run_bounds(anchors)
    is_valid = anchors[bounds[:-1]] >= 0
    starts = bounds[:-1][is_valid]
    keys = mix64(hashes[anchors[starts]])
    return _Stretches(
        batch_start + starts, np.diff(bounds)[is_valid], keys, np.ones_like(starts)
    )


def _collect_anchor_occurrences(
    matcher: Matcher, block: DocumentBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct anchors with their counts and approximate first positions."""
    segments = _find_anchor_segments(matcher.units_of(block.texts), matcher)
    keys, group_ids = np.unique(segments.keys, return_inverse=True)
    first_positions = (
        _min_per_group(group_ids, segments.starts) // _HOME_RANGE_SIZES[-1]
    )
    return keys, build_records(
        _ANCHOR_OCCURRENCE_DTYPE,
        keys,
        np.bincount(group_ids, segments.counts),
        first_positions,
    )


def _assign_anchor_homes(mail: MessageBatch) -> np.ndarray:
    """Return a partition key for each anchor record, or the sentinel `_UNIQUE` or `_HOMELESS`."""
    group_ids = np.unique(mail.records["key"], return_inverse=True)[1]
    counts = np.bincount(group_ids, mail.records["count"])
    first_positions = _min_per_group(
        group_ids, mail.senders.astype(np.int64) << 32 | mail.records["place"]
    )
    range_sizes = (
        _HOME_RANGE_SIZES[np.searchsorted(_HOME_COUNT_THRESHOLDS, counts)]
        // _HOME_RANGE_SIZES[-1]
    )
    range_hashes = mix64(
        mix64(first_positions // range_sizes) + range_sizes.astype(np.uint64)
    ).astype(np.uint32)
    partition_keys = np.maximum(range_hashes, _HOMELESS + 1)
    partition_keys[counts == 1], partition_keys[counts > COMMON_ANCHOR] = (
        _UNIQUE,
        _HOMELESS,
    )
    return partition_keys[group_ids]


def _min_per_group(kind: np.ndarray, values: np.ndarray) -> np.ndarray:
    minima = np.full(kind.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, kind, values)
    return minima


def _is_first_occurrence(kind: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(kind), prepend=-1) > 0


def _iter_shared_spans(
    block: DocumentBlock, partition_keys: np.ndarray, matcher: Matcher, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Yield (buckets, records, texts) batches for the spans with non-unique anchors.

    Duplicates carry no text and only pass through the bucket matching their block number.
    """
    tokens = matcher.units_of(block.texts)
    doc_ids = matcher.owners(block)
    segments = _find_anchor_segments(tokens, matcher)
    partition_keys = partition_keys[np.unique(segments.keys, return_inverse=True)[1]]

    def iter_batches(
        spans: _Stretches, role: int, split_windows: bool = False
    ) -> Iterator[tuple]:
        for representatives, texts, duplicates in _group_identical_spans(
            tokens, spans, matcher.window
        ):
            null_texts = pa.nulls(len(duplicates.starts), pa.large_binary())
            passthrough = build_records(_SPAN_DTYPE, *duplicates, role, 0)
            yield np.full(len(passthrough), block.number), passthrough, null_texts
            if split_windows:
                yield from iter_batches(
                    _split_into_windows(tokens, representatives, matcher.window),
                    _WINDOW_COPY,
                )
            else:
                span_doc_ids = doc_ids[
                    np.searchsorted(tokens.bounds, representatives.starts, "right") - 1
                ]
                yield representatives.keys % num_buckets, build_records(
                    _SPAN_DTYPE, *representatives, _MODEL, span_doc_ids
                ), texts

    keyed_spans = (
        segments._replace(keys=partition_keys)
        .take(partition_keys > _HOMELESS)
        .joined(tokens)
    )
    hot_key_spans = segments.take(partition_keys == _HOMELESS)
    yield from iter_batches(keyed_spans.counted_once(), _STRETCH_COPY)
    yield from iter_batches(
        hot_key_spans.counted_once(), _STRETCH_COPY, split_windows=True
    )


def _group_identical_spans(
    tokens: TokenizedTexts, spans: _Stretches, window: int
) -> Iterator[tuple[_Stretches, pa.Array, _Stretches]]:
    """Group spans by text and yield batches of (representatives, their texts, duplicates).

    A representative is the first span in its group and carries the group's total count. A
    duplicate's key is its distance from the representative.
    """
    lengths = spans.windows + window - 1
    for lo, hi in batch_bounds(lengths_to_offsets(lengths), _TOKEN_BATCH_SIZE):
        batch = spans.take(slice(lo, hi))
        texts = tokens.cut(batch.starts, batch.starts + lengths[lo:hi])
        group_ids = factorize_texts(texts)
        is_first = _is_first_occurrence(group_ids)
        representatives = batch.take(is_first)._replace(
            counts=np.bincount(group_ids, batch.counts).astype(int)
        )
        duplicates = batch._replace(
            keys=batch.starts - representatives.starts[group_ids]
        ).take(~is_first)
        yield representatives, texts.filter(is_first), duplicates.joined(tokens)


def _split_into_windows(
    tokens: TokenizedTexts, spans: _Stretches, window: int
) -> _Stretches:
    """Split spans into individual windows, each keyed by the hash of the full window."""
    starts, windows, _, counts = spans
    lengths = windows + window - 1
    hashes = rolling_hashes(tokens.values[concat_ranges(starts, lengths)], window)
    keys = mix64(
        hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], windows)]
    ).astype(np.uint32)
    window_starts = concat_ranges(starts, windows)
    return _Stretches(
        window_starts, np.ones_like(window_starts), keys, counts.repeat(windows)
    )


def _iter_bucket_decisions(
    mail: MessageBatch, matcher: Matcher
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a bucket's output in batches: target blocks and their decision or duplicate records."""
    records = mail.records
    is_duplicate = mail.records["role"] != _MODEL
    passthrough = (
        records[name][is_duplicate] for name in ("start", "windows", "role", "key")
    )
    yield mail.senders[is_duplicate], build_records(_DECISION_DTYPE, *passthrough, 0)

    candidates = np.flatnonzero(~is_duplicate)
    candidates = candidates[
        np.lexsort((records["owner"][candidates], records["key"][candidates]))
    ]
    # Skip keys with only one window, since there is nothing to match it against.
    bounds = run_bounds(records["key"][candidates])
    window_counts = (
        records["count"][candidates].astype(np.int64) * records["windows"][candidates]
    )
    candidates = candidates[
        np.repeat(
            np.diff(lengths_to_offsets(window_counts)[bounds]) > 1, np.diff(bounds)
        )
    ]

    bounds = run_bounds(records["key"][candidates])
    lengths = records["windows"][candidates].astype(np.int64) + matcher.window
    for lo, hi in batch_bounds(lengths_to_offsets(lengths)[bounds], _TOKENS_PER_MATCH):
        batch_idx = candidates[bounds[lo] : bounds[hi]]
        span_idx, decisions = _match_spans(
            records[batch_idx], mail.texts.take(batch_idx), matcher
        )
        yield mail.senders[batch_idx[span_idx]], decisions


def _match_spans(
    records: np.ndarray, texts: pa.Array, matcher: Matcher
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span index and decision for each run of windows that may need to be removed."""
    group_ids = factorize_texts(texts)
    is_first = _is_first_occurrence(group_ids)
    counts = np.bincount(group_ids, records["count"])
    keeper_ids = matcher.find_keepers(
        texts.filter(is_first), records["owner"][is_first], counts
    )

    offsets = lengths_to_offsets(records["windows"][is_first])
    edges = np.union1d(run_bounds(keeper_ids), offsets)
    first_runs = np.searchsorted(edges, offsets)
    span_idx, run_offsets = expand_segments(np.diff(first_runs)[group_ids])
    run_idx = first_runs[group_ids[span_idx]] + run_offsets
    span_records = records[span_idx]
    starts = span_records["start"] + edges[run_idx] - offsets[group_ids[span_idx]]
    decisions = build_records(
        _DECISION_DTYPE,
        starts,
        np.diff(edges)[run_idx],
        _MODEL,
        0,
        keeper_ids[edges[run_idx]],
    )
    may_remove = (decisions["keeper"] < span_records["owner"]) | (
        span_records["count"] > 1
    )
    return span_idx[may_remove], decisions[may_remove]


def _build_removal_mask(
    tokens: TokenizedTexts, doc_ids: np.ndarray, decisions: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the tokens covered by a window that is removed from its document."""
    # For each window, the index of the first document in the block that would have it removed.
    cutoffs = np.full(
        len(tokens.values), len(doc_ids), np.min_scalar_type(len(doc_ids))
    )
    for role in _ROLES:
        role_decisions = decisions[decisions["role"] == role]
        for lo, hi in batch_bounds(
            lengths_to_offsets(role_decisions["windows"]), _TOKENS_PER_MATCH
        ):
            batch = role_decisions[lo:hi]
            windows = role_decisions["windows"][lo:hi]
            positions = concat_ranges(batch["start"], windows)
            if role == _MODEL:
                batch_cutoffs = np.searchsorted(doc_ids, batch["keeper"], "right")
                cutoffs[positions] = batch_cutoffs.repeat(windows)
            else:
                cutoffs[positions] = cutoffs[
                    positions - batch["distance"].repeat(windows)
                ]

    doc_idx = np.arange(len(doc_ids), dtype=cutoffs.dtype)
    is_removed = cutoffs <= doc_idx.repeat(np.diff(tokens.bounds))
    width = 1
    while width < window:
        step = min(width, window - width)
        is_removed[step:], width = is_removed[step:] | is_removed[:-step], width + step
    return is_removed


def _remove_duplicate_spans(
    matcher: Matcher, block: DocumentBlock, mail: MessageBatch
) -> pa.Table:
    tokens = matcher.units_of(block.texts)
    is_removed = _build_removal_mask(
        tokens, matcher.owners(block), mail.records, matcher.window
    )
    edges = np.union1d(run_bounds(is_removed), tokens.bounds)
    starts = edges[:-1][is_removed[edges[:-1]]]
    ends = edges[1:][is_removed[edges[:-1]]]
    doc_idx = np.searchsorted(tokens.bounds, starts, "right") - 1

    def to_byte_offsets(positions: np.ndarray) -> np.ndarray:
        return positions if tokens.offsets is None else tokens.offsets[positions]

    cut_points = to_byte_offsets(np.column_stack([starts, ends]).ravel())
    is_kept = np.repeat(
        np.arange(len(cut_points) + 1) % 2 == 0,
        np.diff(cut_points, prepend=0, append=len(tokens.data)),
    )
    span_bounds = np.searchsorted(doc_idx, np.arange(len(tokens.bounds)))
    kept_offsets = (
        to_byte_offsets(tokens.bounds)
        - lengths_to_offsets(cut_points[1::2] - cut_points[::2])[span_bounds]
    )
    doc_starts = tokens.bounds[doc_idx]
    relative_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    columns = [
        block.ids,
        np.diff(tokens.bounds),
        np.diff(lengths_to_offsets(ends - starts)[span_bounds]),
        pa.ListArray.from_arrays(span_bounds.astype(np.int32), relative_spans),
        buffers_to_texts(tokens.data[is_kept], kept_offsets),
    ]
    return pa.table(columns, _RESULT_SCHEMA.names).cast(_RESULT_SCHEMA)
