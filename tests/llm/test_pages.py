"""Tests for main text extraction and URL rules. All pages and URLs are synthetic."""

import random

import pyarrow as pa
import pytest

from logkiln.llm import url_rules
from logkiln.llm.main_text import extract_main_text
from logkiln.llm.queries import URL_RULES
from logkiln.llm.url_rules import evaluate_urls
from tests.builders import physical_plan
from tests.llm.builders import random_text

PAGES_SCHEMA = "page_id long, url string, html string, text string, verdict string"
MENU_HTML = "<ul><li><a href=/>Home<li><a href='/a>b'>About us</a></ul>"
STORY = random_text(1, 40)
OTHER = random_text(2, 40)


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        [(n, *row, "other", "other") for n, row in enumerate(rows)], PAGES_SCHEMA
    )


def test_extracts_article_from_unseen_layouts(spark):
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        STORY: STORY,
        f"<title>T</title><script>var t='</p>{OTHER}'</script>{MENU_HTML}<!-- <p>{OTHER} -->"
        f"<ARTICLE><header><h1>A &amp; B</h1></header><p>un<b>broken\n\t&#233;&lt;<br>x < y"
        f"<div class='ad-slot'>{OTHER}</div><p>{STORY}<div id=userComments><p>{OTHER}</div>"
        f"</ARTICLE><div>{OTHER}</div><footer>{OTHER}": f"A & B unbroken é< x < y {STORY}",
        f"<body class=has-sidebar><form><main><p>{STORY}<p hidden>{OTHER}<p>End.</main></form>"
        f"<div role=complementary>{OTHER}</div>": f"{STORY} End.",
        f"{MENU_HTML}<h2>Title</h2><p>{STORY}</p><p>{OTHER}</p>{MENU_HTML}<p>All rights": (
            f"Title {STORY} {OTHER}"
        ),
        f"<div><a href=/>Home</a> | <a href=/>Shop</a> | Sale</div><div>We use cookies.</div>"
        f"<div><h1>Title</h1><p>{STORY}<ul><li>One<li>Two</ul><p>{STORY}</div>"
        f"<div><div><p>{OTHER}</div></div>": f"Title {STORY} One Two {STORY}",
        "<article>" + f"<div><p>{STORY}" * 5000: " ".join([STORY] * 5000),
        f"<article>{STORY}&#{'9' * 5000};</article>"
        + "<a b='" * 50_000: f"{STORY}\ufffd",
    }
    extracted_df = extract_main_text(
        make_pages_df(spark, [(None, html) for html in cases])
    ).orderBy("page_id")
    assert [row.text for row in extracted_df.collect()] == list(cases.values())
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


def test_classifies_blocks_within_article_by_words_and_links(spark):
    links = "".join(
        f"<li><a href=/{n}>{random_text(n, 2 + 3 * n)}</a>" for n in range(4)
    )
    cases = {
        f"<section id=social-history><p>{OTHER}</section>": f"{OTHER} ",
        f"<section id=promotion><p>{OTHER}</section>": f"{OTHER} ",
        f"<div class=subscriber-content><p>{OTHER}</div>": f"{OTHER} ",
        f"<h2>Responses</h2><p>{OTHER}": f"Responses {OTHER} ",
        "<svg/><p>un<nobr>bro</nobr>ken": "unbroken ",
        "<p>It is all in <a href=/>the yearly report</a>.": "It is all in the yearly report. ",
        "<p><a href=/>The report says so too</a></p>": "The report says so too ",
        f"<ul>{links}</ul>": "",
        f"<section class=newsletter-box><p>{OTHER}</section>": "",
    }
    rows = [
        (None, f"<article><h1>T</h1><p>{STORY}</p>{fragment}<p>{STORY}")
        for fragment in cases
    ]
    result = extract_main_text(make_pages_df(spark, rows)).orderBy("page_id").collect()
    assert [row.text for row in result] == [
        f"T {STORY} {expected}{STORY}" for expected in cases.values()
    ]


@pytest.mark.parametrize("rules_in_scan", [100, 0], ids=["scanned", "joined"])
def test_verdicts_match_union_find(spark, monkeypatch, rules_in_scan):
    monkeypatch.setattr(url_rules, "RULES_IN_SCAN", rules_in_scan)
    rng = random.Random(5)
    hosts = ["a.test", "w.a.test", "wa.test", "b.test", "c.test", "d.test"]
    nodes = [(rng.choice(hosts), f"/{number}") for number in range(300)]
    nodes.append(("a.test", "/2" + "x" * 200_000))
    rules = [
        ("a.test", "/2", "block"),
        ("w.a.test", "/2", "allow"),
        ("test", "/11", "block"),
    ]
    rules += [("b.test", "/1", "block"), ("b.test", "/1", "allow")]
    edges, roots = [rng.sample(nodes, 2) for _ in range(170)], {
        node: node for node in nodes
    }
    for src, dst in edges:
        roots = {
            node: roots[src] if root == roots[dst] else root
            for node, root in roots.items()
        }

    def get_rule_verdict(host: str, path: str) -> str | None:
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        return (
            min(matching_rules, key=lambda r: (-len(r[0] + r[1]), r[2]))[2]
            if matching_rules
            else None
        )

    def get_expected_verdict(node: tuple) -> str:
        alias_verdicts = {
            get_rule_verdict(*alias) for alias in nodes if roots[alias] == roots[node]
        } - {None}
        return get_rule_verdict(*node) or min(alias_verdicts, default="allow")

    format_url = "https://{0[0]}{0[1]}".format
    pages_df = make_pages_df(
        spark, [(format_url(node), "<p>" * len(node[1])) for node in nodes]
    )
    verdicts_df = evaluate_urls(
        pages_df.withColumns({"_inherited": pages_df.text, "_address": pages_df.text}),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        spark.createDataFrame(
            [(format_url(a), format_url(b)) for a, b in edges],
            "source string, target string",
        ),
    )
    result = sorted(
        verdicts_df.select("page_id", "verdict", "_inherited", "_address").collect()
    )
    assert result == [
        (n, get_expected_verdict(node), "other", "other")
        for n, node in enumerate(nodes)
    ]
    assert "Exchange hashpartitioning" not in physical_plan(verdicts_df)


def judged(spark, rows, redirects=None):
    rules_df = spark.createDataFrame(
        pa.table([*map(list, zip(*URL_RULES))], ["host", "path", "verdict"])
    )
    verdicts_df = evaluate_urls(
        make_pages_df(spark, rows), rules_df, redirects
    ).orderBy("page_id")
    return [
        tuple(row)
        for row in verdicts_df.select("host", "path", "rule", "verdict").collect()
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://A.Example.ORG/es/x?q=/#y": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://É.com/de/\n://": ("É.com", "/de/\n://", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    }
    assert judged(spark, [(url, None) for url in [*cases] * 2]) == [*cases.values()] * 2
    assert judged(spark, []) == []


def test_block_verdict_propagates_to_aliases_unless_one_is_allowed(spark):
    def make_canonical_link(target):
        return f"<link href='{target}' rel=canonical>"

    cases = {
        ("http://a.net/1?utm_source=x#top", None): "block",
        ("https://a.net/1", make_canonical_link("//b.com/de/1")): "block",
        (
            "http://a.net/x/y/2",
            '<meta http-equiv="refresh" content="0; url=../../1">',
        ): "block",
        ("http://a.net/3", f"<!-- {make_canonical_link('/1')} -->"): "allow",
        ("http://hop.net/0", None): "block",
        ("http://b.com/de/2", make_canonical_link("/fr/2")): "block",
        ("http://a.net/4", make_canonical_link("http://b.com/de/2")): "allow",
    }
    redirects = [(f"http://hop.net/{n}", f"http://hop.net/{n + 1}") for n in range(12)]
    redirects += [
        ("http://hop.net/12", "http://example.org/es/"),
        (None, "http://a.net/3"),
    ]
    redirects_df = spark.createDataFrame(redirects, "source string, target string")
    assert [row[-1] for row in judged(spark, cases, redirects_df)] == list(
        cases.values()
    )
