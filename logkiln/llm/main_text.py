"""Extract the main text of web pages, using a decision tree to keep or drop each text block."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.frames import add_text_metrics
from logkiln.llm.html_blocks import Page, parse_page
from logkiln.llm.page_examples import generate_labelled_pages
from logkiln.llm.page_layout import classify_placements

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "placement",
)

# To avoid overfitting, a split is pruned unless it fixes more than this many misclassified blocks.
SPLIT_COST = 3

_EXTRACTION_SCHEMA = pa.schema(
    [("text", pa.string()), ("n_blocks", pa.int64()), ("n_kept_blocks", pa.int64())]
)


@dataclass(frozen=True)
class Tree:
    """A decision tree node. A leaf has no branches, and `keeps` is its prediction."""

    keeps: bool
    feature: int = 0
    threshold: float = 0.0
    branches: tuple["Tree", "Tree"] | None = None

    def decide(self, features: Sequence[float]) -> bool:
        node = self
        while node.branches:
            node = node.branches[int(features[node.feature] > node.threshold)]
        return node.keeps

    def cost(self, features: np.ndarray, labels: np.ndarray) -> int:
        """Return the number of misclassified blocks plus `SPLIT_COST` for each split."""
        if not self.branches:
            return int((labels != self.keeps).sum())
        is_above = features[:, self.feature] > self.threshold
        branch_masks = zip(self.branches, (~is_above, is_above))
        return SPLIT_COST + sum(
            branch.cost(features[mask], labels[mask]) for branch, mask in branch_masks
        )


def block_features(page: Page) -> np.ndarray:
    """Return a feature matrix with one row per block and one column per entry in `FEATURES`."""
    padded_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in page.blocks),
        (0, 0.0),
    ]
    rows = [
        (
            *padded_stats[i + 1],
            *padded_stats[i],
            *padded_stats[i + 2],
            block.heading > 0,
            placement,
        )
        for i, (block, placement) in enumerate(
            zip(page.blocks, classify_placements(page))
        )
    ]
    return np.array(rows, np.float64).reshape(len(rows), len(FEATURES))


def train_block_tree(
    examples: Iterable[tuple[str, Sequence[str]]], max_depth: int = 7, min_leaf: int = 5
) -> Tree:
    """Fit a decision tree to a small set of (HTML, main content block texts) examples."""
    features, labels = [], []
    for html, main_blocks in examples:
        page = parse_page(html)
        features.append(block_features(page))
        labels += [block.text in main_blocks for block in page.blocks]
    if not labels:
        raise ValueError("the examples have no text to learn from")
    return _grow_tree(np.concatenate(features), np.array(labels), max_depth, min_leaf)


def extract_main_text(
    pages: DataFrame, tree: Tree | None = None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add the main `text` of each `html`, plus total and kept block counts. Does not shuffle.

    Kept blocks are joined in page order by single spaces. If `tree` is omitted, one is trained on
    the built-in examples. Null or empty pages, and pages with no article, yield an empty text. Rows
    are processed independently. Columns in `keep` (default: all) are passed through unless their
    names collide with an output column. Empty input yields an empty result. A task holds the blocks
    and elements of one page at a time.
    """
    tree = tree or train_block_tree(generate_labelled_pages())

    def extract(documents: pa.Array) -> dict[str, list]:
        columns: dict[str, list] = {name: [] for name in _EXTRACTION_SCHEMA.names}
        for html in documents.to_pylist():
            page = parse_page(html or "")
            predictions = map(tree.decide, block_features(page).tolist())
            main_blocks = [
                block.text
                for block, is_main in zip(page.blocks, predictions)
                if is_main
            ]
            columns["text"].append(" ".join(main_blocks))
            columns["n_blocks"].append(len(page.blocks))
            columns["n_kept_blocks"].append(len(main_blocks))
        return columns

    return add_text_metrics(
        pages, F.make_valid_utf8("html"), extract, _EXTRACTION_SCHEMA, keep
    )


def _grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Recursively take the split that most reduces Gini impurity until none does, then prune."""
    num_samples = len(labels)
    num_positive = labels.sum()
    leaf = Tree(keeps=bool(2 * num_positive >= num_samples))
    if max_depth == 0 or num_positive in (0, num_samples):
        return leaf
    order = np.argsort(features, axis=0, kind="stable")
    sorted_values = np.take_along_axis(features, order, axis=0)
    left_count = np.arange(1, num_samples)[:, None]
    left_positive = np.cumsum(labels[order], axis=0)[:-1]
    right_count = num_samples - left_count
    right_positive = num_positive - left_positive
    impurity = (
        left_positive * (left_count - left_positive) / left_count
        + right_positive * (right_count - right_positive) / right_count
    )
    impurity[
        (sorted_values[1:] == sorted_values[:-1])
        | (np.minimum(left_count, right_count) < min_leaf)
    ] = np.inf
    row, feature = np.unravel_index(impurity.argmin(), impurity.shape)
    if (
        impurity[row, feature]
        >= num_positive * (num_samples - num_positive) / num_samples
    ):
        return leaf
    threshold = float(sorted_values[row : row + 2, feature].mean())
    is_above = features[:, feature] > threshold
    left_child, right_child = (
        _grow_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (~is_above, is_above)
    )
    split = Tree(leaf.keeps, int(feature), threshold, (left_child, right_child))
    return min(leaf, split, key=lambda tree: tree.cost(features, labels))
