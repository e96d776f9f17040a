"""Apply vectorized functions to DataFrame text columns and materialize intermediate results."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from logkiln.llm.arrays import batch_bounds, lengths_to_offsets
from logkiln.storage.scratch import Stored, store

# Approximate text size per vectorized call, which keeps the arrays small and in the CPU cache.
SLICE_BYTES = 512 * 1024

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MetricsFn = Callable[[pa.Array], Mapping[str, Sequence]]


def slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into size-bounded slices of whole rows. The last column must be the text."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy() + 64
        for start, end in batch_bounds(lengths_to_offsets(sizes), SLICE_BYTES):
            yield batch.slice(start, end - start)


def to_record_batch(
    columns: Mapping[str, Sequence], schema: pa.Schema
) -> pa.RecordBatch:
    """Convert Arrow, numpy or Python columns to a record batch with the given schema."""

    def to_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )


def add_text_metrics(
    df: DataFrame,
    text: Column,
    metrics_fn: MetricsFn,
    metrics_schema: pa.Schema,
    keep_cols: Sequence[str] | None,
) -> DataFrame:
    """Append the columns that `metrics_fn` computes from `text`, without a shuffle.

    Only the input columns in `keep_cols` are retained, or all of them if it is None. A metric
    column replaces any input column with the same name.
    """
    metric_names = {name.lower() for name in metrics_schema.names}
    names = [
        name
        for name in (df.columns if keep_cols is None else keep_cols)
        if name.lower() not in metric_names
    ]
    passthrough_cols = [F.col("`" + name.replace("`", "``") + "`") for name in names]
    schema = StructType(
        [*df.select(*passthrough_cols).schema, *from_arrow_schema(metrics_schema)]
    )

    def append_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            *passthrough, texts = batch.columns
            metrics = to_record_batch(metrics_fn(texts), metrics_schema)
            yield pa.record_batch(
                [*passthrough, *metrics.columns], names=[*names, *metrics_schema.names]
            )

    input_df = df.select(*passthrough_cols, text)
    return input_df.toDF(*(f"c{i}" for i in range(len(names) + 1))).mapInArrow(
        append_metrics, schema
    )


def materialize_step(df: DataFrame, label: str, *metrics: Column) -> Stored:
    """Write a step's result to shared scratch storage and delete its shuffle files immediately.

    Otherwise the shuffle files stay on executor disks until JVM garbage collection happens to run.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return store(df, label, *metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
