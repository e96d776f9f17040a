"""Brute-force reference implementations used to verify the text operators."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, size: int) -> list[tuple]:
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def remove_duplicate_word_spans(texts: list[str | None], size: int) -> list[str]:
    documents = [split_words(text) for text in texts]
    counts = Counter(
        window for words in documents for window in sliding_windows(words, size)
    )
    deduped_texts = []
    for words in documents:
        starts = [
            i
            for i, window in enumerate(sliding_windows(words, size))
            if counts[window] > 1
        ]
        removed = {i + offset for i in starts for offset in range(size)}
        deduped_texts.append(
            " ".join(word for i, word in enumerate(words) if i not in removed)
        )
    return deduped_texts


def remove_duplicate_byte_spans(
    docs: list[tuple], size: int
) -> list[tuple[bytes, int]]:
    """Return the remaining bytes and the number of removed spans for each (id, text) pair."""
    encoded_docs = [
        (float("inf") if id_ is None else id_, (text or "").encode())
        for id_, text in docs
    ]
    first_doc_ids: dict[bytes, float] = {}
    for doc_id, data in sorted(encoded_docs):
        for i in range(len(data) - size + 1):
            first_doc_ids.setdefault(data[i : i + size], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        removed_mask = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if first_doc_ids[data[i : i + size]] < doc_id:
                removed_mask[i : i + size] = b"\1" * size
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append((remaining, len(re.findall(b"\1+", removed_mask))))
    return results


def near_duplicate_groups(
    docs: list[tuple], threshold_pct: int = 75
) -> dict[int, tuple[int, int]]:
    """Map each document ID to its shingle count and near-duplicate group ID."""
    shingles, postings = {}, defaultdict(list)
    for doc_id, text in docs:
        words = split_words((text or "").translate(_LOWER))
        shingles[doc_id] = (
            set(sliding_windows(words, min(5, len(words)))) if words else set()
        )
        for shingle in shingles[doc_id]:
            postings[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in {
        pair
        for ids in set(map(tuple, postings.values()))
        for pair in combinations(ids, 2)
    }:
        if 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return {doc_id: (len(shingles[doc_id]), min(groups[doc_id])) for doc_id in shingles}


def repetition_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(windows := sliding_windows(words, 5))
    covered = {
        i + offset
        for i, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def base_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def digits(match: str) -> list[int]:
        return [int(char) for char in match if char in string.digits]

    def is_card(match: str) -> bool:
        luhn_terms = (
            digit * (1 + i % 2) for i, digit in enumerate(digits(match)[::-1])
        )
        return (
            16 <= len(digits(match)) <= 19
            and sum(sum(divmod(x, 10)) for x in luhn_terms) % 10 == 0
        )

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def max_window_similarity(text: str, item: str) -> float:
    """Return the item's highest similarity to any text window. Both must be plain lowercase words."""

    def index_ngrams(words: list[str]) -> dict[tuple, int]:
        ngrams = sliding_windows(words, ngram_size)
        return {(ngram, ngrams[:i].count(ngram)): i for i, ngram in enumerate(ngrams)}

    def similarity(window: list[str]) -> float:
        window_ngrams = index_ngrams(window)
        common = window_ngrams.keys() & item_ngrams.keys()
        overlap = min(
            len(
                {
                    positions[key] + offset
                    for key in common
                    for offset in range(ngram_size)
                }
            )
            for positions in (window_ngrams, item_ngrams)
        )
        return overlap / (len(window) + item_length - overlap)

    text_words = split_words(text)
    item_length = len(split_words(item))
    ngram_size = min(item_length, 5)
    item_ngrams = index_ngrams(split_words(item))
    if item_ngrams.keys().isdisjoint(index_ngrams(text_words)):
        return 0.0
    return max(
        map(similarity, sliding_windows(text_words, min(len(text_words), item_length)))
    )


def periodic_runs(
    words: list[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return (start, length, period) for each periodic run by trying every period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        is_match = np.concatenate(
            [[False], word_ids[:-period] == word_ids[period:], [False]]
        )
        for start, end in (
            np.flatnonzero(is_match[1:] != is_match[:-1]).reshape(-1, 2).tolist()
        ):
            if end - start + period >= max(min_words, min_repeats * period):
                min_periods.setdefault((start, end - start + period), period)
    runs = [(*span, period) for span, period in min_periods.items()]
    return sorted(runs, key=lambda run: run[::2])


def collapse_runs(words: list[str], runs: list[tuple]) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def bm25_ranking(docs: list[tuple], items: list[tuple], limit: int = 20) -> list[tuple]:
    """Return (item_id, rank, doc_id, score) for each item's top matches by scoring every pair."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[a-z0-9\x80-\U0010FFFF]+", (text or "").translate(_LOWER))

    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if doc_id is not None
    ]
    term_freqs = [(doc_id, counts) for doc_id, counts in term_freqs if counts]
    total_terms = sum(counts.total() for _, counts in term_freqs)
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freq + 1))
        )
        for term, doc_freq in Counter(
            term for _, counts in term_freqs for term in counts
        ).items()
    }
    ranking = []
    for item_id, text in set(items):
        query_terms, scored = tokenize(text), []
        for doc_id, tf in term_freqs:
            length_norm = 75 + 25 * tf.total() * len(term_freqs) // total_terms
            tf_weights = {
                t: 10**9 * tf[t] // (1000 * tf[t] + 12 * length_norm)
                for t in query_terms
            }
            scored.append(
                (-sum(idf.get(t, 0) * tf_weights[t] for t in query_terms), doc_id)
            )
        top_k = enumerate(sorted(scored)[:limit], 1)
        ranking += [
            (item_id, rank, doc_id, -score) for rank, (score, doc_id) in top_k if score
        ]
    return ranking


def top_k_dot_products(
    queries: list[tuple], vectors: list[tuple], limit: int = 5, skip_own: bool = True
) -> list[tuple]:
    """Return (query_id, rank, vec_id, score) for each query's top matches by scoring every pair."""
    ranking = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id or not skip_own
        )
        top_k = enumerate(scored[:limit], 1)
        ranking += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(ranking)
