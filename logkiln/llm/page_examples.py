"""A small labelled dataset of synthetic pages, the block classifier's default training data.

Every layout template is combined with every article shape, so that the classifier sees the same
kinds of paragraphs with and without semantic markup.
"""

import random
from itertools import product

from logkiln.llm.html_blocks import parse_page

_LAYOUT_TEMPLATES = (
    "<nav>{menu}</nav><div class=ad>{blurb}</div><article>{article}</article>"
    "<footer>{line}</footer>",
    "<header><h2>{line}</h2>{menu}</header><div>{blurb}</div><main><article>{article}"
    "<div class=share>{menu}</div><section id=comments><h3>{label}</h3><p>{blurb}</p></section>"
    "</article><div><p>{blurb}</p><p>{line}</p></div></main>"
    "<aside><h3>{line}</h3>{teasers}</aside>",
    "<div class=cookie-notice>{blurb}</div><div id=menu>{menu}</div><div id=content>{article}"
    "<form><label>{label}</label><p>{line}</p></form></div><div>{blurb}</div><div>{teasers}</div>",
    "<div>{menu}</div><div class=promo>{blurb}</div><div>{article}</div><div class=comments>"
    "<p>{blurb}</p><p>{line}</p></div><div id=footer>{line}</div>",
    "<div>{label}</div><div>{menu}</div><div>{article}</div><div>{teasers}</div><div>{label}</div>"
    "<div>{menu}</div><div>{line}</div>",
    "<table><tr><td>{menu}<p>{label}</p>{teasers}</td><td>{article}</td></tr>"
    "<tr><td>{menu}</td></tr><tr><td>{line}</td></tr></table>",
    "<div>{bar}</div><div>{blurb}</div><div>{article}</div><div><h3>{label}</h3><div><p>{line}</p>"
    "</div><div><p>{blurb}</p></div></div><div>{line} {bar}</div>",
    "<div id=content><div>{line}</div><div>{bar}</div><div>{article}</div><div>{blurb}</div></div>",
    "<p>{bar}</p>{article}{teasers}<p>{line} {bar}</p>",
    "{menu}{article}{menu}<p>{label}</p>",
    "<div>{menu}</div><div>{headline}<div>{body}</div></div><div>{line}</div>",
    "<article>{article}</article>",
    "<nav>{menu}</nav><article>{article}</article>",
    "<article>{article}</article><footer><h4>{line}</h4>{menu}</footer>",
    "<h1>{line}</h1>{menu}<main>{headline}<div class=ad>{blurb}</div>{body}</main>{teasers}",
    "<nav>{menu}</nav><main>{article}</main><div>{line}</div>",
    "<body>{article}</body>",
    "<div>{menu}</div><div>{article}{body}</div>",
    "<div>{bar}</div><div>{article}</div>",
    "<div>{article}<h3>Comments</h3><p>{blurb}</p><p>{line}</p></div><div>{line}</div>",
    "<main><article>{article}</article><h2>{label}</h2><article>{blurb}</article></main>",
    "<div class=promo><h2>{line}</h2>{blurb}</div><article>{article}{menu}</article>",
    "<article>{article}{teasers}</article>",
    "<main>{menu}{headline}<p>{bar}</p>{body}{teasers}</main>",
    "<article>{headline}{body}{teasers}{body}</article>",
    "<div>{headline}{menu}{body}{teasers}{body}</div>",
)

# Word counts for each article: the headline (0 if there is none), then each paragraph.
_ARTICLE_BLOCK_LENGTHS = (
    (7, 60, 45, 80),
    (4, 25, 1, 2, 120, 9, 30),
    (9, 18),
    (2, 40, 6, 5, 7, 1, 33),
    (11, 200, 14, 3),
    (3, 3),
    (0, 50, 22, 70),
    (0, 16),
    (0, 30, 1, 1),
    (5, 1, 12),
)
_FILLER_WORDS = (
    "the tide tables for this harbour are checked by hand twice a year".split()
)


def generate_labelled_pages() -> list[tuple[str, list[str]]]:
    """Return (page HTML, article block texts) pairs, generated from a fixed seed."""
    rng = random.Random(0)

    def make_phrase(n_words: int, first_word: str = "Site") -> str:
        return " ".join([first_word, *rng.choices(_FILLER_WORDS, k=n_words - 1)])

    def make_link_list(n_links: int, min_words: int, max_words: int) -> str:
        items = (
            f"<li><a href=/>{make_phrase(rng.randint(min_words, max_words))}</a></li>"
            for _ in range(n_links)
        )
        return f"<ul>{''.join(items)}</ul>"

    def make_paragraph(n_words: int, max_link_words: int) -> str:
        n_link_words = (
            rng.randint(1, max_link_words)
            if max_link_words and rng.random() < 0.3
            else 0
        )
        plain_text, link_text = (
            make_phrase(count, "Story") if count else ""
            for count in (n_words - n_link_words, n_link_words)
        )
        return f"<p>{plain_text} <a href=/>{link_text}</a></p>"

    pages = []
    for layout, (headline_length, *paragraph_lengths), _ in product(
        _LAYOUT_TEMPLATES, _ARTICLE_BLOCK_LENGTHS, range(3)
    ):
        # Link-only article blocks are allowed only when semantic markup identifies the article.
        has_article_tag = "<article>" in layout or "<main>" in layout
        is_link = [has_article_tag and rng.random() < 0.25 for _ in range(2)]
        title = "<h1><a href=/>{}</a></h1>" if is_link[0] else "<h1>{}</h1>"
        title = (
            title.format(make_phrase(headline_length, "Story"))
            if headline_length
            else ""
        )
        paragraphs = [
            make_paragraph(n, n * 4 // 5 if has_article_tag else n // 3)
            for n in paragraph_lengths
        ]
        if is_link[1] and len(paragraphs) > 1:
            paragraphs.insert(
                1, f"<p><a href=/>{make_phrase(rng.randint(3, 15), 'Story')}</a></p>"
            )
        body = "".join(paragraphs)
        page = layout.format(
            article=title + body,
            headline=title,
            body=body,
            menu=make_link_list(rng.randint(1, 6), 1, 2),
            bar=" | ".join(
                f"<a href=/>{make_phrase(2)}</a>" for _ in range(rng.randint(3, 7))
            ),
            teasers=make_link_list(rng.randint(2, 4), 4, 12),
            label=make_phrase(rng.randint(1, 3)),
            line=make_phrase(rng.randint(3, 12)),
            blurb=make_phrase(rng.randint(3, max(paragraph_lengths))),
        )
        pages.append((page, [block.text for block in parse_page(title + body).blocks]))
    return pages
