"""Merge per-task search results into a global top-k for each query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.operators.skew import top_n_per_key

# Maximum number of partial result lists that one task merges for a single query.
LISTS_PER_MERGE = 10_000


def top_k_per_query(
    matches: DataFrame, query: Sequence[str], match: str, limit: int, num_lists: int
) -> DataFrame:
    """Return each query's top `limit` rows by `score`, with a `rank`. Ties go to the lower `match`.

    `num_lists` is the number of tasks that can produce rows for one query. Above
    `LISTS_PER_MERGE`, the query key is salted and the merge runs in two stages.
    """
    order = [F.desc("score"), match]
    if num_lists > LISTS_PER_MERGE:
        salt = F.pmod(F.xxhash64(match), F.lit(num_lists // LISTS_PER_MERGE + 1))
        salted = matches.withColumn("share", salt)
        matches = top_n_per_key(salted, [*query, "share"], order, limit).drop(
            "share", "place"
        )
    return top_n_per_key(matches, query, order, limit).withColumnRenamed(
        "place", "rank"
    )
