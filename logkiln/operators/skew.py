"""Joins and window computations that stay parallel under data skew."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logkiln.functions import times
from logkiln.storage import files
from logkiln.storage.scratch import Stored, store

# A lookup table is broadcast only if its measured row count and size are within both limits.
BROADCAST_ROWS = 500_000
BROADCAST_THRESHOLD_BYTES = 16 * 1024 * 1024

# Salted join settings: target rows per salt bucket, and the maximum number of hot keys to salt.
ROWS_PER_SLICE = 2_000_000
SLICED_KEYS = 2_000

# Time bucket width as a multiple of its overlap with the previous bucket.
_OVERLAPS_PER_SLOT = 8

Aggregate = Callable[[Column | str], Column]


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the top `limit` rows per key, with a 1-based row number in `place`.

    Spark applies the limit within each task before the shuffle, so each task shuffles only a few
    rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)


def lookup(
    rows: DataFrame, table: DataFrame | Stored, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup `table` with unique join keys.

    The table is materialized once and broadcast if it is small enough. Otherwise, both sides are
    shuffled and hot keys are salted. The result is the same as that of `null_safe_join`.
    """
    materialized = table if isinstance(table, Stored) else store(table, "lookup")
    if (
        materialized.row_count <= BROADCAST_ROWS
        and files.size_in_bytes(rows.sparkSession, materialized.folder)
        <= BROADCAST_THRESHOLD_BYTES
    ):
        return null_safe_join(rows, F.broadcast(materialized.rows), keys, how)
    return _salted_join(rows, materialized.rows, keys, how)


def unique_column_name(name: str, *tables: DataFrame) -> str:
    """Return a temporary column name based on `name` that does not collide with any in `tables`."""
    existing_names = {column.lower() for table in tables for column in table.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    num_salts_col, salt_col = (
        unique_column_name(name, rows, table) for name in ("_slices", "_salt")
    )
    hot_keys = (
        rows.groupBy(*keys)
        .agg(F.ceil(F.count("*") / ROWS_PER_SLICE).alias(num_salts_col))
        .filter(F.col(num_salts_col) > 1)
        .orderBy(F.desc(num_salts_col), *keys)
        .limit(SLICED_KEYS)
    )
    hot_keys = F.broadcast(store(hot_keys, "busy-keys").rows)
    num_salts = F.coalesce(num_salts_col, F.lit(1))
    # Salt by input partition ID: it spreads even identical rows and is stable across task retries.
    salted = null_safe_join(rows, hot_keys, keys, "left").withColumn(
        salt_col, F.pmod(F.spark_partition_id(), num_salts)
    )
    replicated = null_safe_join(table, hot_keys, keys, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted.drop(num_salts_col),
        replicated.drop(num_salts_col),
        [*keys, salt_col],
        how,
    ).drop(salt_col)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null join keys as equal."""
    right_aliases = {
        key: unique_column_name(f"_right_{n}", left, right)
        for n, key in enumerate(keys)
    }
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def find_missing_rows(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join `rows` against the keys of `existing`, which may have any number of duplicates."""
    return rows.join(existing.select(*keys).distinct(), list(keys), "left_anti").select(
        *rows.columns
    )


def assign_overlapping_slots(
    rows: DataFrame, time: str, lookback_seconds: int
) -> DataFrame:
    """Assign overlapping time buckets so a `lookback_seconds` window can be computed per bucket.

    Rows near the end of a bucket (`slot`) are replicated into the next with `is_copy` set. These
    copies complete the window frames of later rows, and their own results must be discarded.
    """
    bucket_seconds = _OVERLAPS_PER_SLOT * lookback_seconds
    primary_bucket = times.period_index(time, bucket_seconds)
    last_bucket = times.period_index(
        times.add_seconds(time, lookback_seconds), bucket_seconds
    )
    bucketed = rows.withColumn(
        "slot", F.explode(F.sequence(primary_bucket, last_bucket))
    )
    return bucketed.withColumn("is_copy", F.col("slot") != primary_bucket)


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    chunk: Column,
    results: Mapping[str, tuple[Aggregate, str]],
) -> DataFrame:
    """Add running aggregates per key in `order`, without sorting an entire key in one task.

    `results` maps each output column to an aggregate (`F.sum`, `F.min` or `F.max`) and its input
    column. `chunk` splits a key's rows into chunks and must be non-decreasing along `order`. Each
    chunk is processed independently, starting from a seed row that aggregates all earlier chunks.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window) for name, (agg_func, _) in results.items()
        }

    chunked = rows.withColumns(
        {name: F.col(column) for name, (_, column) in results.items()}
        | {"_chunk": chunk}
    )
    chunk_totals = chunked.groupBy(*keys, "_chunk").agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in results.items())
    )
    prior_chunks_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = chunk_totals.withColumns(
        aggregate_over(prior_chunks_window)
    ).withColumn("_is_seed", F.lit(True))
    cumulative_window = (
        Window.partitionBy("_chunk", *keys)
        .orderBy(F.desc_nulls_last("_is_seed"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        chunked.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(aggregate_over(cumulative_window))
        .filter(F.col("_is_seed").isNull())
        .drop("_chunk", "_is_seed")
    )
