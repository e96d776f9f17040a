"""Builders for small tables of synthetic text."""

import random

from pyspark.sql import DataFrame, SparkSession

# Rows that every operator must handle: nulls, blanks, non-ASCII text and a duplicate row.
EDGE_CASE_DOCS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\v\f "),
    (904, "one"),
    (905, "naïve 東京 🙂 text\u00a0with\x00odd characters"),
    (905, "naïve 東京 🙂 text\u00a0with\x00odd characters"),
    (None, "a row without any id at all"),
]


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random nonsense words. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aeiouklmné")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digit_to_letter)
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_templated_docs(count: int, paragraphs: int) -> list[tuple[int, str]]:
    """Build (doc_id, text) rows of eight paragraphs sampled from a shared pool, in pool order."""
    pool = [random_text(1000 + n, 50) for n in range(paragraphs)]
    rng = random.Random(0)
    samples = (sorted(rng.sample(range(paragraphs), 8)) for _ in range(count))
    return [
        (doc_id, " ".join(pool[n] for n in indices))
        for doc_id, indices in enumerate(samples)
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, with optional extra columns to test name collisions."""
    extra_ddl = "".join(f", `{name}` string" for name in extra_columns)
    padded_rows = [(*row, *["other"] * len(extra_columns)) for row in rows]
    return spark.createDataFrame(padded_rows, "doc_id long, text string" + extra_ddl)
