"""Main text extraction on synthetic layouts, none of which appear in the training data."""

import random
import re

import pyarrow.parquet as pq
import pytest

from logkiln.llm.html_blocks import parse_page
from logkiln.llm.main_text import block_features, train_block_tree
from logkiln.llm.page_examples import generate_labelled_pages
from tests.llm.builders import random_text

LAYOUTS = {
    "roles": "<div role=banner>{line}</div><div role=navigation>{menu}</div>"
    "<div role=main>{article}</div><div role=complementary>{blurb}</div>",
    "comments as articles": "<article>{article}<div><article>{blurb}</article></div></article>",
    "comments under a heading": "<div>{menu}</div><div>{article}<h2>2 responses</h2>"
    "<div><p>{blurb}</div><div><p>{blurb}</div></div><div>{line}</div>",
    "teasers as articles": "<div class=post>{article}</div>"
    "<div><article><h3><a href=/>{line}</a></h3><p>{line}</article></div>",
    "topics as names": "<article class='category-social tag-menu comments-open'>{article}</article>"
    "<footer>{line}</footer>",
    "wrapper named for its sidebar": "<div class=sidebar-right><div class=content>{article}</div>"
    "<div class=sidebar>{blurb}</div></div>",
    "page in a form": "<form><div>{menu}</div><div><div id=content>{article}</div></div>"
    "<div id=footer>{line}</div></form>",
    "unclosed header": "<header>{menu}<main>{article}</main>",
    "meaningless names": "<div class=c1>{menu}</div><div class=c2>{blurb}</div>"
    "<div class=c3>{article}</div><div class=c4>{menu}</div><div class=c5>{line}</div>",
    "names run together": "<div class=topnav>{menu}</div><div class=cookiebanner>{blurb}</div>"
    "<div>{article}<div class=adbox>{blurb}</div><div id=commentlist>{blurb}</div></div>",
    "table": "<table><tr><td>{line}<tr><td>{menu}<td>{article}<td>{line}<tr><td>{line}</table>",
    "line breaks": "<div>{menu}</div><div>{title}{one}<br>{two}<br>{three}</div><div>{line}</div>",
    "sections": "<div>{menu}</div><div>{title}<section><p>{one}<p>{two}</section>"
    "<section><p>{three}</section></div><div>{line}</div>",
    "quotes and lists": "<div>{menu}</div><div>{title}<blockquote><p>{one}</blockquote>"
    "<ul><li>{two}<li>{three}</ul></div><div>{line}</div>",
    "headline apart": "<nav>{menu}</nav><div class=entry-header>{title}</div>"
    "<div class=entry-content><p>{one}<p>{two}<p>{three}</div><div>{line}</div>",
    "body cut by an advert": "<div class=text>{title}<p>{one}</div><div class=ad>{blurb}</div>"
    "<div class=text><p>{two}<p>{three}</div><div>{line}</div>",
}


@pytest.fixture(scope="module")
def tree():
    return train_block_tree(generate_labelled_pages())


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_full_article_without_boilerplate(tree, layout):
    for seed in range(10):
        rng = random.Random(seed)
        headline = random_text(seed, rng.randint(3, 9))
        para1, para2, para3 = (
            random_text(100 * n + seed, rng.randint(12, 90)) for n in (1, 2, 3)
        )
        page = parse_page(
            layout.format(
                title=f"<h1>{headline}</h1>",
                article=f"<h1>{headline}</h1><p>{para1}</p><p>{para2}</p><p>{para3}</p>",
                one=para1,
                two=para2,
                three=para3,
                menu="<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>",
                line=random_text(400 + seed, rng.randint(4, 10)),
                blurb=random_text(500 + seed, rng.randint(12, 30)),
            )
        )
        predictions = map(tree.decide, block_features(page).tolist())
        extracted = [
            block.text
            for block, is_content in zip(page.blocks, predictions)
            if is_content
        ]
        assert extracted == [headline, para1, para2, para3]


def test_predictions_are_stable_without_container_attributes_or_semantic_tags(
    tree, data_root
):
    def classify_blocks(html: str) -> list[bool]:
        return list(map(tree.decide, block_features(parse_page(html)).tolist()))

    matches = []
    for html in pq.read_table(data_root / "sf0.01/pages.parquet")["html"].to_pylist():
        stripped_html = re.sub(
            r"<(/?)(?:article|aside|div|footer|main|nav)\b[^>]*", r"<\1div", html
        )
        matches += [
            a == b
            for a, b in zip(
                classify_blocks(html), classify_blocks(stripped_html), strict=True
            )
        ]
    assert sum(matches) >= 0.99 * len(matches)
