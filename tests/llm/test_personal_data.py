"""Tests for PII detection and masking. All addresses, numbers and secrets are synthetic."""

import random

from logkiln.llm.personal_data import BASE_DETECTORS, detect_pii, mask_pii
from tests.llm import brute_force
from tests.llm.builders import EDGE_CASE_DOCS, make_documents_df

TEXT_FRAGMENTS = [
    *"🙂é@.-+ ()_9\n",
    "ann@mail.example",
    "192.0.2.1",
    "0255.256",
    "4111 1111 1111 1111",
    "4111-1111-1111-1112",
    "+1 (202) 555-0100",
    " order ",
]


def collect_spans(spark, texts, *options):
    result_df = detect_pii(
        make_documents_df(spark, list(enumerate(texts)), "spans"), *options
    )
    return [
        [span[:3] for span in row.spans]
        for row in result_df.orderBy("doc_id").collect()
    ]


def test_base_detector_spans_match_reference_patterns(spark):
    texts = [
        *(text for _, text in EDGE_CASE_DOCS),
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8 and 999.1.1.1.1",
        "🙂 bo@mail.example " * 700,
        *("".join(random.Random(n).choices(TEXT_FRAGMENTS, k=25)) for n in range(300)),
    ]
    assert collect_spans(spark, texts, BASE_DETECTORS) == list(
        map(brute_force.base_personal_data, texts)
    )


def test_very_long_inputs_do_not_hang_or_overflow_stack(spark):
    texts = [
        "1 " * 200_000,
        "7" * 400_000,
        "a" * 400_000 + " @",
        "a@" + "b." * 100_000 + "c",
    ]
    assert collect_spans(spark, texts) == [[], [], [], [("email", 0, 200_003)]]


def test_additional_detectors_use_checksums_and_context_words(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 today": [("iban", 4, 31)],
        "pay GB83 WEST 1234 5698 7654 32 today": [],
        "Amex 378282246310005": [("short_card", 5, 20)],
        "parcel 378282246310005": [],
        "SSN: 123-45-6789": [("ssn", 5, 16)],
        "SSN-like serial 123-45-6789": [],
        "call (202) 555-0100": [("local_phone", 5, 19)],
        "call +1 (202) 555-0100": [("phone", 5, 22)],
    }
    assert collect_spans(spark, cases) == list(cases.values())


def test_masking_replaces_only_detected_spans(spark):
    cases = {
        None: None,
        "": "",
        "nothing 123 here": "nothing 123 here",
        "ann@192.0.2.1 🙂 192.0.2.7": "[EMAIL] 🙂 [IP]",
        "é🙂 ann@mail.example, " * 300 + "end": "é🙂 [EMAIL], " * 300 + "end",
        "IBAN ES91 2100 0418 4502 0005 1332 BIC ABCD": "IBAN [IBAN] BIC ABCD",
        "BE68 5390 0754 7034 EUR 10": "[IBAN] EUR 10",
        "4111 1111 1111 1111 12/27": "[CARD_NUMBER] 12/27",
        'TOKEN = "0123456789abcdef0123" next': "TOKEN [SECRET] next",
        "the key: straightforwardness": "the key: straightforwardness",
        "x" * 1015 + " 192.0.2.7": "x" * 1015 + " [IP]",
    }
    masked_df = mask_pii(make_documents_df(spark, list(enumerate(cases)), "spans"))
    assert [row[1:] for row in masked_df.orderBy("doc_id").collect()] == [
        (text, "other") for text in cases.values()
    ]
    assert mask_pii(make_documents_df(spark, [])).count() == 0


def test_plan_has_no_python_udfs(spark, capsys):
    detect_pii(spark.range(1).selectExpr("string(id) AS text")).explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Arrow", "Pandas")
    )
