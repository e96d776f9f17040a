"""Pairwise correlation of server errors between services.

The result has one row per service pair, but no intermediate pairwise rows are created. Events are
aggregated to hourly counts, services are hashed into blocks, and each task multiplies the count
matrices of two blocks. This bounds the work per task regardless of the number of services.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.analytics.errors import hourly_errors
from logkiln.storage.scratch import store

SERVICES_PER_BLOCK = 256

_PAIR_SCHEMA = (
    "service_a string, service_b string, shared_hours bigint, correlation double"
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def error_correlation(events: DataFrame) -> DataFrame:
    """Compute the correlation of hourly error counts for each pair of services with errors.

    `correlation` is the Pearson coefficient over all hours in which any service has events, or
    null if either series is constant. `shared_hours` counts the hours in which both had errors.
    """
    hourly = store(hourly_errors(events), "hourly-errors").rows
    has_errors = F.col("service").isNotNull() & (F.col("errors") > 0)
    num_hours, num_services = hourly.agg(
        F.count_distinct("hour_start"),
        F.count_distinct(F.when(has_errors, F.col("service"))),
    ).first()
    num_blocks = max(math.ceil(num_services / SERVICES_PER_BLOCK), 1)
    replicated = hourly.where(has_errors).select(
        "service",
        F.unix_seconds("hour_start").alias("hour"),
        "errors",
        F.pmod(F.xxhash64("service"), F.lit(num_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("partner"),
    )
    block_pairs = replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    return block_pairs.groupBy("low", "high").applyInPandas(
        lambda counts: _correlate_blocks(counts, num_hours), _PAIR_SCHEMA
    )


def _correlate_blocks(counts: pd.DataFrame, hours: int) -> pd.DataFrame:
    """Correlate the service pairs for one pair of blocks. Missing hours count as zero errors."""
    series = (
        counts.pivot(index="service", columns="hour", values="errors")
        .fillna(0)
        .sort_index()
    )
    errors = series.to_numpy(dtype=float)
    missing_hours = hours - errors.shape[1]
    means = errors.sum(axis=1) / hours
    centred = errors - means[:, None]
    covariance = centred @ centred.T + missing_hours * np.outer(means, means)
    is_constant = (np.ptp(errors, axis=1) == 0) & (missing_hours == 0)
    norms = np.where(is_constant, np.nan, np.sqrt(covariance.diagonal()))
    error_flags = np.sign(errors)

    block_ids = counts.groupby("service")["block"].first()[series.index].to_numpy()
    a, b = np.triu_indices(len(series), k=1)
    pair_mask = (block_ids[a] != block_ids[b]) | (
        counts["low"].iloc[0] == counts["high"].iloc[0]
    )
    a, b = a[pair_mask], b[pair_mask]
    return pd.DataFrame(
        {
            "service_a": series.index[a],
            "service_b": series.index[b],
            "shared_hours": (error_flags @ error_flags.T)[a, b].astype("int64"),
            "correlation": np.clip(covariance[a, b] / (norms[a] * norms[b]), -1, 1),
        }
    )
