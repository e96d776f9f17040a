"""Quality filters based on the fraction of a text covered by duplicate n-grams and lines.

The thresholds for lines, symbols and n-grams of five or more words come from Rae et al., "Scaling
Language Models: Methods, Analysis & Insights from Training Gopher" (2021).
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.arrays import (
    GOLDEN_GAMMA,
    texts_to_buffers,
    factorize_texts,
    lengths_to_offsets,
    mix64,
)
from logkiln.llm.frames import add_text_metrics
from logkiln.llm.words import WORD_PATTERN, TokenizedTexts, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5

# Maximum fraction of characters in duplicate n-grams (excluding first occurrences), keyed by n.
NGRAM_LIMITS = {3: 0.40, 4: 0.25, 5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _COUNT_COLUMNS),
        ("dup_line_share", pa.float64()),
        ("dup_ngram_shares", pa.list_(pa.float64())),
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two are the base rules; the rest are additional filters."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.2
    max_ngram_shares: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Compute repetition metrics for each `text` and flag whether it passes the quality rules.

    Adds the following to the columns in `keep` (default: all), overwriting any with the same name:

    - `n_words`, `word_chars` (code points in words) and `n_symbols`;
    - `n_dup_lines`, the number of non-blank lines that duplicate an earlier line, and
      `dup_line_share`, their fraction of the characters in non-blank lines;
    - `n_repeat_words`, the number of words in repeated 5-grams, including first occurrences;
    - `dup_ngram_shares`, for each configured n in ascending order, the fraction of `word_chars` in
      n-grams that occurred earlier in the text;
    - `base_failed`, `rejected_by` (the first failed rule, or null) and `kept`.

    Rows are evaluated independently, including duplicate rows. Null or empty texts have no words
    and are rejected. N-grams are compared by 64-bit hash. Empty input gives empty output, and a
    task's memory use scales with its longest text.
    """
    ngram_sizes = sorted(rules.max_ngram_shares)
    metrics_df = add_text_metrics(
        docs,
        F.col("text"),
        lambda texts: _compute_metrics(texts, ngram_sizes),
        _METRICS_SCHEMA,
        keep,
    )
    n_words = F.col("n_words")
    base_violations = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
    }
    violations = {
        **base_violations,
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
        "repeated_lines": F.col("dup_line_share") > rules.max_dup_line_share,
        **{
            f"repeated_{n}_grams": F.col("dup_ngram_shares")[i]
            > rules.max_ngram_shares[n]
            for i, n in enumerate(ngram_sizes)
        },
    }
    rejected_by = F.coalesce(
        *(F.when(condition, name) for name, condition in violations.items())
    )
    return metrics_df.withColumns(
        {
            "base_failed": rejected_by.isin(*base_violations).eqNullSafe(True),
            "rejected_by": rejected_by,
            "kept": rejected_by.isNull(),
        }
    )


def _compute_metrics(
    texts: pa.Array, ngram_sizes: Sequence[int]
) -> dict[str, Sequence]:
    words = split_words(texts)
    doc_idx = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    word_offsets = np.arange(len(words.offsets))
    char_offsets = (
        lengths_to_offsets(words.data & 0xC0 != 0x80)[words.offsets] - word_offsets
    )
    word_chars = np.diff(char_offsets[words.bounds])

    def compute_coverage(starts: np.ndarray, n: int, offsets: np.ndarray) -> np.ndarray:
        """Return the per-text coverage of the n-grams at `starts`, in the units of `offsets`."""
        uncovered_starts = np.maximum(starts, np.concatenate([[0], starts + n])[:-1])
        return np.bincount(
            doc_idx[starts], offsets[starts + n] - offsets[uncovered_starts], len(texts)
        )

    dup_ngrams = dict(
        _find_duplicate_ngrams(words, doc_idx, sorted({*ngram_sizes, REPEAT_WORDS}))
    )
    shares = np.zeros((len(texts), len(ngram_sizes)))
    for i, n in enumerate(ngram_sizes):
        shares[:, i] = compute_coverage(dup_ngrams[n][1], n, char_offsets) / np.maximum(
            word_chars, 1
        )
    symbol_positions = np.flatnonzero(np.isin(words.data, list(SYMBOLS), kind="table"))
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(symbol_positions, words.offsets[words.bounds])
        ),
        "n_repeat_words": compute_coverage(
            dup_ngrams[REPEAT_WORDS][0], REPEAT_WORDS, word_offsets
        ),
        "dup_ngram_shares": shares.tolist(),
        **_compute_duplicate_line_metrics(texts),
    }


def _find_duplicate_ngrams(
    words: TokenizedTexts, doc_idx: np.ndarray, ngram_sizes: Sequence[int]
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """For each n, yield the starts of n-grams repeated within a text, with and without the first.

    Hashes are extended one word at a time, and only where the shorter n-gram was repeated.
    """
    hashes = words.hashes()
    text_ends = words.bounds[1:][doc_idx]
    starts = np.arange(len(hashes))
    keys = mix64(doc_idx)
    for n in range(1, ngram_sizes[-1] + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        keys = keys[in_bounds] * np.uint64(GOLDEN_GAMMA) + hashes[starts + n - 1]
        if n in ngram_sizes:
            _, first_idx, group_ids, counts = np.unique(
                keys, return_index=True, return_inverse=True, return_counts=True
            )
            is_repeated = counts[group_ids] > 1
            dup_starts = np.delete(starts, first_idx)
            starts = starts[is_repeated]
            keys = keys[is_repeated]
            yield n, (starts, dup_starts)


def _compute_duplicate_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_doc = pc.split_pattern(texts.cast(pa.large_binary()).fill_null(b""), b"\n")
    lines = lines_by_doc.flatten()
    doc_idx = lines_by_doc.value_parent_indices().to_numpy()
    has_word = pc.match_substring_regex(
        lines, "^[ \t-\r]*" + WORD_PATTERN.removesuffix("+")
    )
    lines = lines.filter(has_word)
    doc_idx = doc_idx[has_word.to_numpy(zero_copy_only=False)]
    data, offsets = texts_to_buffers(lines)
    line_chars = np.diff(lengths_to_offsets(data & 0xC0 != 0x80)[offsets])
    _, first_idx = np.unique(
        doc_idx * len(lines) + factorize_texts(lines), return_index=True
    )
    dup_idx = np.delete(np.arange(len(lines)), first_idx)
    total_chars = np.maximum(np.bincount(doc_idx, line_chars, len(texts)), 1)
    return {
        "n_dup_lines": np.bincount(doc_idx[dup_idx], minlength=len(texts)),
        "dup_line_share": np.bincount(doc_idx[dup_idx], line_chars[dup_idx], len(texts))
        / total_chars,
    }
