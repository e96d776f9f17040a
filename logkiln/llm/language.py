"""Language identification with a string kernel and kernel ridge regression.

The kernel is the cosine similarity of two texts' character n-gram sets, with all n-gram lengths
combined (Ionescu, Popescu and Cahill, "Can characters reveal your native language?", 2014). The
one-vs-rest regression only evaluates the kernel against a set of landmark texts (Williams and
Seeger, "Using the Nyström method to speed up kernel machines", 2001).

Texts are split into chunks, and chunk scores are weighted by length. Otherwise a long text would
contain nearly every n-gram, and one quoted sentence would count as much as the rest of the text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.arrays import GOLDEN_GAMMA, expand_segments, lengths_to_offsets
from logkiln.llm.frames import add_text_metrics, materialize_step, slice_text_batches
from logkiln.operators.skew import top_n_per_key, lookup

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 13
_CHUNK_CHARS = 400
_CHUNK_BATCH_SIZE = 128
_SOLVER_TASKS = 8
_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    `weights` has one column per language: the landmark n-gram features times their coefficients.
    """

    languages: Sequence[str]
    weights: np.ndarray


def train_language_model(
    labelled_df: DataFrame,
    docs_per_language: int = 1000,
    num_landmarks: int = 512,
    ridge: float = 0.1,
) -> LanguageModel:
    """Train on `text` and `lang`, using up to roughly `docs_per_language` rows per language.

    Rows are sampled by text hash and deduplicated, and texts are not truncated. Rows with a null
    `lang` or no letters are ignored, and empty input yields an empty model. Any number of languages
    is supported: `num_landmarks` is split between them, with at least one landmark each.
    """
    df = labelled_df.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
    df = df.withColumn("draw", F.xxhash64("text"))
    sample_df = materialize_step(
        _sample_per_language(df, docs_per_language), "language-sample"
    ).rows
    languages = sorted(
        row.lang for row in sample_df.select("lang").distinct().collect()
    )
    if not languages:
        return LanguageModel([], np.zeros((2**_FEATURE_BITS, 0), np.float32))

    # Each landmark is a single chunk taken from the middle of a text.
    chunk_start = F.greatest(
        F.lit(1), ((F.length("text") - _CHUNK_CHARS) / 2).cast("int")
    )
    chunks_df = sample_df.select(
        "lang", "draw", F.substring("text", chunk_start, _CHUNK_CHARS).alias("text")
    )
    landmarks_df = top_n_per_key(
        chunks_df, ["lang"], ["draw"], max(1, num_landmarks // len(languages))
    )
    landmark_texts = (
        landmarks_df.orderBy("lang", "draw")
        .select("text")
        .toArrow()["text"]
        .combine_chunks()
    )
    basis = np.concatenate(
        [
            features * inv_norms
            for _, _, features, inv_norms in _iter_chunk_batches(landmark_texts)
        ]
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield this partition's contribution to the normal equations, one row per landmark."""
        partial_sums = np.zeros((len(basis), len(basis) + len(languages)))
        for batch in slice_text_batches(batches):
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for text_indices, lengths, features, inv_norms in _iter_chunk_batches(
                batch["text"]
            ):
                kernel = (features @ basis.T * inv_norms).astype(np.float64)
                augmented = np.hstack(
                    [kernel, np.eye(len(languages))[labels[text_indices]]]
                )
                partial_sums += (kernel * lengths[:, None] / _CHUNK_CHARS).T @ augmented
        yield pa.record_batch(
            {"landmark": np.arange(len(basis)), "sums": list(partial_sums)}
        )

    # Every task returns a full matrix, so use a fixed partition count instead of hash partitioning.
    partitioned_df = sample_df.select("lang", "text").repartition(_SOLVER_TASKS)
    equations = np.zeros((len(basis), len(basis) + len(languages)))
    for sums_batch in (
        partitioned_df.mapInArrow(
            compute_partial_sums, "landmark long, sums array<double>"
        )
        .toArrow()
        .to_batches()
    ):
        np.add.at(
            equations,
            sums_batch["landmark"].to_numpy(),
            sums_batch["sums"].flatten().to_numpy().reshape(-1, equations.shape[1]),
        )
    gram, targets = np.hsplit(equations, [len(basis)])
    penalty = ridge * (basis @ basis.T + 1e-4 * np.eye(len(basis)))
    return LanguageModel(
        languages, basis.T @ np.linalg.solve(gram + penalty, targets).astype(np.float32)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1, based only on the full `text`. Does not shuffle.

    The prediction is `und` with a score of 0 if the text is null or has no letters, or if the model
    is empty. Ties are broken alphabetically. Columns in `keep` (default: all) are passed through
    unless their names collide with an output column. Empty input yields an empty result. Task
    memory is about ten times the size of the task's longest text.
    """
    lang_codes = np.array([*model.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> dict[str, np.ndarray]:
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if not model.languages:
            return {
                "lang_pred": lang_codes[[-1] * len(texts)],
                "score": np.zeros(len(texts)),
            }
        score_sums = np.zeros((len(texts), len(model.languages)))
        char_counts = np.zeros(len(texts))
        for text_indices, lengths, features, inv_norms in _iter_chunk_batches(texts):
            np.add.at(
                score_sums,
                text_indices,
                features @ model.weights * inv_norms * lengths[:, None],
            )
            np.add.at(char_counts, text_indices, lengths)
        score = np.clip(
            score_sums.max(axis=1) / np.maximum(char_counts, 1), 0, 1
        ).round(5)
        return {
            "lang_pred": lang_codes[
                np.where(has_letter, score_sums.argmax(axis=1), -1)
            ],
            "score": score * has_letter,
        }

    return add_text_metrics(
        docs, F.make_valid_utf8("text"), predict, _PREDICTION_SCHEMA, keep
    )


def _sample_per_language(df: DataFrame, docs_per_language: int) -> DataFrame:
    """Sample distinct texts per language by hash threshold. Only sampled rows are shuffled."""
    fraction = docs_per_language / F.greatest(F.approx_count_distinct("draw"), F.lit(1))
    joined_df = lookup(
        df, df.groupBy("lang").agg(fraction.alias("share")), ["lang"], "inner"
    )
    sample_df = joined_df.filter(F.pmod("draw", F.lit(2**40)) / 2**40 < F.col("share"))
    return sample_df.drop("share").distinct()


def _iter_chunk_batches(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunk batches as (text indices, lengths, binary n-gram features, inverse L2 norms)."""
    lowered = pc.utf8_lower(texts.fill_null(""))
    code_points = np.frombuffer(
        "".join(lowered.to_pylist()).encode("utf-32-le"), np.uint32
    )
    text_lengths = pc.utf8_length(lowered).to_numpy().astype(np.int64)
    chunk_counts = -(-text_lengths // _CHUNK_CHARS)
    text_indices, positions = expand_segments(chunk_counts)
    ends = (
        lengths_to_offsets(text_lengths)[text_indices]
        + text_lengths[text_indices] * (positions + 1) // chunk_counts[text_indices]
    )
    offsets = np.concatenate([[0], ends])
    for start in range(0, len(text_indices), _CHUNK_BATCH_SIZE):
        batch_offsets = offsets[start : start + _CHUNK_BATCH_SIZE + 1]
        lengths = np.diff(batch_offsets)
        chars = code_points[batch_offsets[0] : batch_offsets[-1]]
        chunk_ids = np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)
        # N-grams that cross a chunk boundary go to an extra row, which is dropped below.
        features = np.zeros((len(lengths) + 1, 2**_FEATURE_BITS), np.float32)
        hashes = np.zeros(len(chars) + 1, np.uint32)
        for n in range(min(_MAX_NGRAM_LENGTH, len(chars))):
            hashes = (hashes[:-1] >> 7 ^ hashes[:-1] ^ chars[n:]) * np.uint32(
                GOLDEN_GAMMA >> 32
            )
            rows = np.where(
                chunk_ids[n:] == chunk_ids[: len(hashes)], chunk_ids[n:], len(lengths)
            )
            features.ravel()[rows << _FEATURE_BITS | hashes >> (32 - _FEATURE_BITS)] = 1
        features = features[:-1]
        norms = np.sqrt(features @ np.ones((features.shape[1], 1), np.float32))
        yield text_indices[
            start : start + _CHUNK_BATCH_SIZE
        ], lengths, features, 1 / norms
