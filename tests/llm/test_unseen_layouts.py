"""Classifier accuracy on held-out synthetic layouts, not used for training or rule design."""

import random

import numpy as np

from logkiln.llm.html_blocks import parse_page
from logkiln.llm.main_text import block_features, train_block_tree
from logkiln.llm.page_examples import generate_labelled_pages
from tests.llm.builders import random_text

LAYOUTS = (
    "<center>{links}</center><hr><center><font>{headline}{body}</font></center><hr>{short}",
    "<div class=row><div class=col-3>{list}<p>{short}</p></div><div class=col-6>{headline}{body}"
    "</div><div class=col-3><p>{long}</p>{list}</div></div><div class=row>{links}</div>",
    "<div id=app><div class=x1>{links}</div><div class=x2><div class=x3>{headline}</div>"
    "<div class=x4>{body}</div><div class=x5>{list}</div></div><div class=x6>{long}</div></div>",
    "<div role=navigation>{list}</div><div role=main>{headline}{body}</div>"
    "<div role=contentinfo><p>{long}</p></div>",
    "<table><tr><td colspan=2>{links}</td></tr><tr><td><table><tr><td>{headline}{body}</td></tr>"
    "</table></td><td><b>{short}</b>{list}<p>{short}</p></td></tr></table>",
    "<section>{list}</section><section>{headline}{body}</section><section><h4>{short}</h4>{list}"
    "</section><address>{short}</address>",
    "<div class=wiki-top>{links}</div><div class=wiki-page>{headline}<div class=toc>{list}</div>"
    "{body}<div class=categories>{links}</div></div><div class=legal>{long}</div>",
    "<div class=hero>{headline}</div><div class=page><div class=prose>{body}</div>"
    "<div class=author-card><p>{long}</p></div></div><div class=colophon>{list}</div>",
    "<details><summary>{short}</summary>{list}</details><div class=doc>{headline}{body}"
    "<div class=pager>{links}</div></div><small>{short}</small>",
    "<div class=topic>{headline}<div class=first>{body}</div></div><div class=answer><p>{long}</p>"
    "<p>{links}</p></div><div class=answer><p>{short}</p><p>{links}</p></div>",
)


def make_unseen_layout_dataset() -> tuple[np.ndarray, np.ndarray]:
    """Return block features and labels (True for article blocks) for 20 pages per layout."""
    rng, features, labels = random.Random(0), [], []

    def make_text(min_words: int, max_words: int) -> str:
        return random_text(rng.randrange(10**9), rng.randint(min_words, max_words))

    def make_links() -> list[str]:
        return [f"<a href=/>{make_text(1, 6)}</a>" for _ in range(rng.randint(2, 8))]

    for layout in LAYOUTS * 20:
        headline = f"<h1>{make_text(3, 10)}</h1>"
        body = "".join(f"<p>{make_text(4, 90)}</p>" for _ in range(rng.randint(2, 8)))
        list_items = "".join(f"<li>{link}</li>" for link in make_links())
        boilerplate = {
            "links": " ".join(make_links()),
            "short": make_text(2, 9),
            "long": make_text(15, 50),
        }
        html = layout.format(
            headline=headline, body=body, list=f"<ul>{list_items}</ul>", **boilerplate
        )
        page, article_texts = parse_page(html), {
            b.text for b in parse_page(headline + body).blocks
        }
        features.append(block_features(page))
        labels += [block.text in article_texts for block in page.blocks]
    return np.concatenate(features), np.array(labels)


def test_per_class_accuracy_on_unseen_layouts_is_at_least_90_percent():
    features, labels = make_unseen_layout_dataset()
    predictions = np.array(
        list(map(train_block_tree(generate_labelled_pages()).decide, features))
    )
    assert predictions[labels].mean() >= 0.9 and predictions[~labels].mean() <= 0.1
