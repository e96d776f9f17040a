"""Detect benchmark contamination in documents using the SimHash of item-sized sliding windows.

If the benchmark's measured size is small, its index is sent to every task, so the documents are
scanned once and never shuffled. A larger benchmark stays distributed; see `search_in_tiles`. Both
strategies return the same matches.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.frames import add_text_metrics, materialize_step
from logkiln.llm.item_index import MATCHES_SCHEMA, ItemIndex, MatchConfig
from logkiln.llm.item_routing import search_in_tiles
from logkiln.operators.skew import lookup
from logkiln.storage.scratch import clearing_scratch

# Approximate upper bound on the benchmark text indexed by one task.
SHARD_BYTES = 8 * 1024 * 1024


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the `doc_id`, `item_id` and best `similarity` for each item found in a document.

    Words are lowercased and stripped of ASCII punctuation before comparison. A window has as many
    words as the item, or spans the whole document if that is shorter. The score is a weighted
    Jaccard similarity over shingles: each shared shingle is weighted by the words not covered by an
    earlier one, and the smaller of the two sides' totals is used. A changed word therefore costs
    one word rather than every shingle that contains it. An item with fewer words than a shingle is
    treated as a single shingle.

    Null and empty texts never match on either side. Rows are searched independently, so duplicate
    documents or items produce duplicate matches, and null ids are preserved. The result is empty if
    either input is empty. Each task holds one shard of the items, and its memory usage grows with
    the longest text.
    """
    text = F.make_valid_utf8("text").alias("text")
    docs = docs.select(F.col("doc_id").cast("long"), text)
    items = items.select(F.col("item_id").cast("long"), text).filter(
        F.length("text") > 0
    )
    num_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / SHARD_BYTES
    )
    with clearing_scratch() as retain:
        if num_shards == 1:
            index = ItemIndex(items.toArrow(), config)
            matches_df = add_text_metrics(
                docs, F.col("text"), index.search, MATCHES_SCHEMA, ["doc_id"]
            )
        else:
            matches_df = search_in_tiles(docs, items, num_shards, config)
        return retain(
            materialize_step(
                matches_df.select("doc_id", F.inline("matches")), "matches"
            )
        ).rows


def flag_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `contaminated`, `n_items` (distinct items found) and the best `similarity` (0 if none).

    Rows with the same `doc_id`, including null, are treated as one document and flagged together.
    Existing columns with these names are replaced.
    """
    doc_stats_df = (
        find_benchmark_items(docs, items, config)
        .groupBy("doc_id")
        .agg(
            F.count_distinct("item_id").alias("n_items"),
            F.max("similarity").alias("similarity"),
        )
    )
    return lookup(
        docs.drop("n_items", "similarity"), doc_stats_df, ["doc_id"]
    ).withColumns(
        {
            "contaminated": F.col("similarity").isNotNull(),
            "n_items": F.coalesce("n_items", F.lit(0)),
            "similarity": F.coalesce("similarity", F.lit(0.0)),
        }
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    contaminated_ids_df = (
        find_benchmark_items(docs, items, config).select("doc_id").distinct()
    )
    return lookup(docs, contaminated_ids_df, ["doc_id"], "left_anti")
