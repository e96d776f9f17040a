from collections import Counter

from logkiln.llm.quality import evaluate_quality
from tests.llm import brute_force
from tests.llm.builders import EDGE_CASE_DOCS, make_documents_df, random_text

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_brute_force(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (1, "a b\n\na b\n \n \na b\r\na b \n#é|<"),
        (2, "w " * 6),
        (3, random_text(1, 200_000, vocabulary=12)),
        (4, "long" * 100_000 + " " + "long" * 100_000 + "er"),
        *(
            (10 + n, random_text(n, 40, vocabulary=3).replace("e", "\n"))
            for n in range(40)
        ),
    ]
    result = evaluate_quality(
        make_documents_df(spark, rows, "n_words", "KEPT", "odd.name")
    ).collect()
    assert Counter(
        (row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in result
    ) == Counter(
        (doc_id, *brute_force.repetition_counts(text)) for doc_id, text in rows
    )
    assert {row["odd.name"] for row in result} == {"other"}


def test_each_rule_rejects_matching_low_quality_text(spark):
    texts_by_rule = {
        None: random_text(1, 300),
        "too_short": random_text(2, 9),
        "repeated_words": f"{random_text(3, 11)} {random_text(4, 78)} {random_text(3, 11)}",
        "symbols": random_text(5, 50).replace(" ", " | "),
        "repeated_lines": "\n".join(
            f"{random_text(n, 3)}\nread more here" for n in range(9)
        ),
        "repeated_3_grams": " ".join(
            word for word in random_text(6, 20).split() for _ in range(5)
        ),
    }
    result_df = evaluate_quality(
        make_documents_df(spark, list(enumerate(texts_by_rule.values())))
    ).orderBy("doc_id")
    assert [
        tuple(row)
        for row in result_df.select("rejected_by", "base_failed", "kept").collect()
    ] == [
        (rule, rule in ("too_short", "repeated_words"), rule is None)
        for rule in texts_by_rule
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).count() == 0
