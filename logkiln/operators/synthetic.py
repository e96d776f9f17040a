"""Generate synthetic traffic at any scale for load tests. Output is deterministic for a seed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.functions import fields, times
from logkiln.functions.draws import SeededRandom
from logkiln.session import get_task_count

DEFAULT_SEED = 42

# Level and status distributions, and HTTP methods, for typical traffic.
LEVEL_WEIGHTS = {"INFO": 0.70, "WARN": 0.15, "ERROR": 0.10, "DEBUG": 0.05}
STATUS_WEIGHTS = {
    200: 0.75,
    201: 0.05,
    400: 0.08,
    401: 0.05,
    403: 0.02,
    404: 0.03,
    500: 0.02,
}
METHODS = ("GET", "POST", "PUT", "DELETE")

_ROWS_PER_BLOCK = 20_000


@dataclass(frozen=True)
class TrafficProfile:
    """Configuration for generated traffic. Daily volume is split evenly across services."""

    services: Sequence[str] = tuple(f"svc-{n}" for n in range(1, 6))
    endpoints: Sequence[str] = tuple(f"/r{n}" for n in range(1, 10))
    methods: Sequence[str] = METHODS
    levels: Mapping[str, float] = field(default_factory=lambda: LEVEL_WEIGHTS)
    statuses: Mapping[int, float] = field(default_factory=lambda: STATUS_WEIGHTS)
    fastest_ms: int = 5
    slowest_ms: int = 2000


DEFAULT_PROFILE = TrafficProfile()


def add_weighted_columns(
    rows: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, Mapping],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add an independent weighted random column per `weights` entry, seeded by `seed` and `keys`."""
    rng = SeededRandom(seed, *keys)
    return rows.withColumns(
        {
            name: rng.weighted_choice(name, distribution)
            for name, distribution in weights.items()
        }
    )


def synthesize_logs(
    spark: SparkSession,
    start_date: date,
    days: int,
    entries_per_day: int,
    seed: int = DEFAULT_SEED,
    profile: TrafficProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Generate approximately `entries_per_day` raw records for each of `days` days."""
    daily_volumes = spark.range(days).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date"),
        F.lit(entries_per_day).cast("bigint").alias("entries"),
    )
    return synthesize_days(daily_volumes, seed, profile)


def synthesize_days(
    daily_volumes: DataFrame,
    seed: int = DEFAULT_SEED,
    profile: TrafficProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Generate raw records for each `date`, splitting its `entries` evenly across services.

    Every service gets at least one record, and `seq` numbers its records within the day.
    """
    rng = SeededRandom(seed, "date", "service", "seq")
    records = _expand_volumes(daily_volumes, profile.services).withColumns(
        {
            "timestamp": _format_iso_timestamp(
                rng.integer("time", 0, times.DAY * times.MICROS - 1)
            ),
            "level": rng.weighted_choice("level", profile.levels),
            "endpoint": rng.choice("endpoint", profile.endpoints),
            "method": rng.choice("method", profile.methods),
            "status": rng.weighted_choice("status", profile.statuses),
            "latency_ms": rng.integer(
                "latency", profile.fastest_ms, profile.slowest_ms
            ),
            "request_id": rng.uuid("request"),
            "ip": F.concat_ws(
                ".", F.lit(10), *(rng.integer(f"ip{n}", 0, 255) for n in range(3))
            ),
            "user_agent": F.concat(F.lit("loadgen/1."), rng.integer("agent", 0, 9)),
        }
    )
    return records.withColumn("message", _build_message()).select(
        *(
            "date",
            "service",
            "seq",
            "timestamp",
            "level",
            "endpoint",
            "method",
            "status",
        ),
        *("message", "latency_ms", "request_id", "ip", "user_agent"),
    )


def _expand_volumes(daily_volumes: DataFrame, services: Sequence[str]) -> DataFrame:
    """Expand volumes to one row per record, repartitioning blocks across tasks before exploding."""
    spark = daily_volumes.sparkSession
    rows_per_service = F.greatest(
        times.floor_div(F.col("entries"), len(services)), F.lit(1)
    )
    block_starts = F.sequence(F.lit(0), F.col("share") - 1, F.lit(_ROWS_PER_BLOCK))
    blocks = (
        daily_volumes.select("date", rows_per_service.alias("share"))
        .withColumn("service", F.explode(F.lit(list(services))))
        .withColumn("first", F.explode(block_starts))
    )
    block_end = F.least(F.col("first") + _ROWS_PER_BLOCK, F.col("share")) - 1
    return blocks.repartition(get_task_count(spark), "date", "service", "first").select(
        "date", "service", F.explode(F.sequence("first", block_end)).alias("seq")
    )


def _format_iso_timestamp(micros_since_midnight: Column) -> Column:
    whole_second_ts = F.timestamp_seconds(
        times.floor_div(micros_since_midnight, times.MICROS)
    )
    time_of_day = F.substring(times.format_utc(whole_second_ts), 12, 8)
    fraction = F.lpad((micros_since_midnight % times.MICROS).cast("string"), 6, "0")
    return F.concat(
        F.col("date").cast("string"), F.lit("T"), time_of_day, F.lit("."), fraction
    )


def _build_message() -> Column:
    outcome = fields.outcome(F.col("level"), F.col("status"))
    outcome_text = (
        F.when(outcome == "success", "completed")
        .when(
            outcome == "latency_warning",
            F.concat(F.lit("slow at "), "latency_ms", F.lit(" ms")),
        )
        .when(
            outcome == "client_error", F.concat(F.lit("refused with status "), "status")
        )
        .otherwise("aborted: a backend did not answer")
    )
    return F.concat_ws(" ", "method", "endpoint", outcome_text)
