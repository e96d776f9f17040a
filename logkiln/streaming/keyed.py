"""Keyed state for streams in which one key may have a large share of the rows.

Only summaries go to a key's state, and the decisions come back to rows that have stayed where they
were read. A stream may not aggregate before it applies state, so each task sums up its own rows.
"""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logkiln.storage.scratch import store
from logkiln.streaming.batches import Progress, each_batch


def aggregate_within_partitions(
    rows: DataFrame, aggregates: Mapping[str, str]
) -> DataFrame:
    """Apply "sum" or "max" to some columns, grouped by all others, without any shuffle."""
    names = rows.columns
    wanted = list(aggregates.items())
    keys = [name for name in names if name not in aggregates]
    results = [
        f"{name}_{aggregates[name]}" if name in aggregates else name for name in names
    ]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            yield from groups.aggregate(wanted).select(results).rename_columns(
                names
            ).to_batches()

    return rows.mapInArrow(summarize, rows.schema)


def foreach_decision_batch(
    rows: DataFrame,
    decisions: DataFrame,
    handle: Callable[[DataFrame, DataFrame, str], None],
    progress: Progress,
    has_timers: bool = False,
) -> StreamingQuery:
    """Call `handle` with the rows, the decisions and a name of each batch that has any decision.

    The batch is computed once, into shared storage. A repeat after a restart has the same content
    under the same name. See `Progress.start` for `has_timers`.
    """

    def split(batch: DataFrame, batch_id: int) -> None:
        both = store(batch, "batch", F.count("decision").alias("decisions"))
        if both.metrics["decisions"]:
            sides = (
                both.rows.dropna(subset=side).select(f"{side}.*")
                for side in batch.columns
            )
            handle(*sides, f"batch-{batch_id:010d}")

    given = rows.select(F.struct("*").alias("row"))
    made = decisions.select(F.struct("*").alias("decision"))
    return each_batch(given.unionByName(made, True), split, progress, has_timers)
