"""Abuse detection: brute-force login attempts and accounts that share IP addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions import times
from logkiln.functions.fields import is_non_empty, is_denied, null_if_empty
from logkiln.operators.components import connected_components
from logkiln.operators.skew import lookup, assign_overlapping_slots
from logkiln.storage.scratch import store


def detect_denial_bursts(
    events: DataFrame, min_denials: int = 10, window_seconds: int = 300
) -> DataFrame:
    """Find IP addresses with at least `min_denials` denied requests within `window_seconds`.

    Denials are pre-aggregated by timestamp, and the window is partitioned by IP and time bucket
    so that each sort covers only one bucket.
    """
    denials = events.filter(is_denied() & is_non_empty("ip"))
    denial_counts = denials.groupBy("ip", "event_time").agg(
        F.count("*").alias("at_once")
    )
    trailing_window = (
        Window.partitionBy("slot", "ip")
        .orderBy(F.unix_micros("event_time"))
        .rangeBetween(1 - window_seconds * times.MICROS, 0)
    )
    peaks = (
        assign_overlapping_slots(denial_counts, "event_time", window_seconds)
        .withColumn("burst", F.sum("at_once").over(trailing_window))
        .filter(~F.col("is_copy") & (F.col("burst") >= min_denials))
        .groupBy("ip")
        .agg(
            F.max("burst").alias("peak_denials"),
            F.min_by("event_time", F.struct(-F.col("burst"), "event_time")).alias(
                "peak_at"
            ),
        )
    )
    totals = denials.groupBy("ip").agg(
        F.count("*").alias("denials"),
        F.count_distinct(null_if_empty("user_id")).alias("users"),
    )
    return peaks.join(totals, "ip")


def group_linked_users(events: DataFrame) -> DataFrame:
    """Group users into connected components based on shared IP addresses.

    Each user of an IP is linked only to that IP's hub, its lowest user ID. This star topology
    yields the same components as linking all pairs, with one edge per user instead of per pair.
    """
    pairs = (
        events.filter(is_non_empty("user_id") & is_non_empty("ip"))
        .select("user_id", "ip")
        .distinct()
    )
    user_ips = store(pairs, "address-uses").rows
    hubs = store(user_ips.groupBy("ip").agg(F.min("user_id").alias("hub")), "hubs")
    edges = lookup(user_ips, hubs, ["ip"], "inner").select(
        F.col("user_id").alias("a"), F.col("hub").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")

    # Attribute each IP to its hub user so that it is counted only once per group.
    ip_counts = hubs.rows.groupBy(F.col("hub").alias("user_id")).agg(
        F.count("*").alias("addresses")
    )
    users = (
        user_ips.select("user_id")
        .distinct()
        .join(ip_counts, "user_id", "left")
        .join(components, "user_id", "left")
        .withColumn("component", F.coalesce("component", "user_id"))
    )
    groups = users.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count("*").alias("group_users"),
        F.sum("addresses").alias("group_addresses"),
    )
    return lookup(users.select("user_id", "component"), groups, ["component"]).drop(
        "component"
    )
