"""A sharded inverted index of a corpus. Tasks build and search shards independently."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logkiln.llm.arrays import buffers_to_texts, texts_to_buffers
from logkiln.llm.frames import slice_text_batches
from logkiln.llm.words import split_words
from logkiln.storage.scratch import Stored, store

# A shard is flushed once it reaches either the text size or the document count threshold.
SHARD_BYTES = 16 * 1024 * 1024
DOCS_PER_SHARD = 8192

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()

# `postings` holds the shard-local document indices, then the term frequencies, both in term order.
_SHARD_SCHEMA = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("total_length", pa.int64()),
        ("terms", pa.list_(pa.binary())),
        ("doc_counts", pa.list_(pa.int32())),
        ("postings", pa.binary()),
    ]
)


@dataclass(frozen=True)
class LexicalIndex:
    """The stored `shards`, the number of indexed documents and their total length in terms."""

    shards: Stored
    doc_count: int
    total_length: int

    def shard_frequencies(self) -> DataFrame:
        """Return one row per shard and `term`, with its document frequency in `docs`."""
        pairs = F.arrays_zip(
            F.col("terms").alias("term"), F.col("doc_counts").alias("docs")
        )
        return self.shards.rows.select(F.inline(pairs))


@dataclass(frozen=True)
class Shard:
    """A subset of the documents and their posting lists.

    `places` holds shard-local document indices and `counts` term frequencies, both in term order.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    doc_counts: np.ndarray
    places: np.ndarray
    counts: np.ndarray


def extract_terms(text: Column) -> Column:
    """Tokenize a text with the same normalization as the index, keeping duplicate terms."""
    lowered = F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    return F.regexp_extract_all(lowered, F.lit(TERM_PATTERN), 0).cast("array<binary>")


def build_index(docs: DataFrame) -> LexicalIndex:
    """Index every term of every `text` in one scan, without a shuffle. Only A-Z are lowercased.

    Rows with a null `doc_id` or no terms (including null texts) are dropped. Duplicate rows are
    indexed as separate documents. Other columns are ignored, and empty input yields an empty index.
    A task holds one shard and needs about 15 times the size of its longest text in memory.
    """
    df = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    ).dropna()
    shards = store(
        df.mapInArrow(_index_partition, from_arrow_schema(_SHARD_SCHEMA)),
        "lexical-index",
        F.sum(F.size("doc_ids")).alias("docs"),
        F.sum("total_length").alias("length"),
    )
    return LexicalIndex(
        shards, shards.metrics["docs"] or 0, shards.metrics["length"] or 0
    )


def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Deserialize stored shards one at a time."""
    for batch in batches:
        for row in range(batch.num_rows):
            doc_ids, lengths, doc_counts = (
                batch[name][row].values.to_numpy()
                for name in ("doc_ids", "lengths", "doc_counts")
            )
            compressed = batch["postings"][row].as_buffer()
            postings = pa.decompress(compressed, 8 * int(doc_counts.sum()), "zstd")
            doc_indices, term_freqs = np.frombuffer(postings, np.int32).reshape(2, -1)
            yield Shard(
                doc_ids,
                lengths,
                batch["terms"][row].values,
                doc_counts,
                doc_indices,
                term_freqs,
            )


def _index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments, buffered_bytes = [], 0
    for batch in slice_text_batches(batches):
        segment = _index_slice(batch)
        if len(segment.doc_ids):
            segments.append(segment)
            buffered_bytes += batch["text"].nbytes
        if (
            buffered_bytes >= SHARD_BYTES
            or sum(len(s.doc_ids) for s in segments) >= DOCS_PER_SHARD
        ):
            yield _merge_shards(segments)
            segments, buffered_bytes = [], 0
    if segments:
        yield _merge_shards(segments)


def _index_slice(batch: pa.RecordBatch) -> Shard:
    words = split_words(batch["text"], _NORMALIZATION_TABLE)
    lengths = np.diff(words.bounds)
    doc_ids = batch["doc_id"].to_numpy()[lengths > 0]
    lengths = lengths[lengths > 0]
    encoded = buffers_to_texts(words.data, words.offsets).dictionary_encode()
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    term_doc_keys = encoded.indices.to_numpy().astype(np.int64) << 32 | doc_indices
    term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    delimited, offsets = texts_to_buffers(encoded.dictionary)
    terms = buffers_to_texts(
        np.delete(delimited, offsets[1:] - 1), offsets - np.arange(len(offsets))
    )
    postings = term_doc_keys.astype(np.int32), term_freqs.astype(np.int32)
    return Shard(doc_ids, lengths, terms, np.bincount(term_doc_keys >> 32), *postings)


def _merge_shards(segments: list[Shard]) -> pa.RecordBatch:
    def concat_field(field: str) -> np.ndarray:
        return np.concatenate([getattr(segment, field) for segment in segments])

    def to_list_array(values: np.ndarray | pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    encoded = pa.concat_arrays(
        [segment.terms for segment in segments]
    ).dictionary_encode()
    term_ids = np.repeat(
        encoded.indices.to_numpy().astype(np.int64), concat_field("doc_counts")
    )
    doc_offsets = np.cumsum(
        [0, *(len(segment.doc_ids) for segment in segments)], dtype=np.int32
    )
    doc_indices = np.concatenate(
        [segment.places + offset for segment, offset in zip(segments, doc_offsets)]
    )
    order = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
    postings = np.concatenate([doc_indices[order], concat_field("counts")[order]])
    columns = [
        to_list_array(concat_field("doc_ids")),
        to_list_array(concat_field("lengths")),
        [concat_field("lengths").sum()],
        to_list_array(encoded.dictionary),
        to_list_array(np.bincount(term_ids)),
        [pa.compress(postings.tobytes(), "zstd", asbytes=True)],
    ]
    return pa.record_batch(columns, names=_SHARD_SCHEMA.names).cast(_SHARD_SCHEMA)
