"""Replace partitions of a catalog table while it stays queryable, without moving or deleting files.

The new data is written to its own versioned folder (an edition). One small metadata commit makes
it current, and the catalog locations are then updated one partition at a time. Catalog readers see
each partition change atomically, and running queries keep reading the old files. If the switch is
interrupted, any refresh completes it.
"""

from collections.abc import Callable, Collection

from pyspark.sql import SparkSession

from logkiln.sinks import catalog
from logkiln.sinks.rewrites import finish_rewrite
from logkiln.sources.footers import infer_columns
from logkiln.storage.listing import Lister
from logkiln.storage.placement import EDITION, Hour, Placement


def switch_partitions(
    spark: SparkSession,
    table: str,
    location: str,
    hours: Collection[Hour],
    write: Callable[[str], object],
    label: str = "rewritten",
) -> None:
    """Replace `hours` with the output of `write`, dropping partitions that end up empty.

    `write` receives the path of the new edition.
    """
    finish_rewrite(spark, location)
    catalog.create_table(spark, table, location)
    placement = Placement(spark, location)
    edition = placement.new_edition(label)
    try:
        write(edition.path)
        catalog.add_or_widen_columns(spark, table, infer_columns(spark, [edition.path]))
    except Exception:
        edition.remove()
        raise
    placement.switch(hours, edition)
    catalog.register_table(spark, table, location)


def list_superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """List the partition folders superseded by switches, for their owner to expire.

    Before deleting them, refresh the catalog and wait for queries that predate the switch to end.
    """
    placement = Placement(spark, location)
    lister = Lister(spark)

    def list_subfolders(parents: list[str], column: str) -> list[str]:
        entries = lister.children(parents)
        return [
            e.location
            for e in entries
            if e.is_folder and e.name.startswith(f"{column}=")
        ]

    switched = {f"date={date}/hour={hour}" for date, hour in placement.editions()}
    roots = [placement.location, *list_subfolders([placement.editions_folder], EDITION)]
    unreferenced = {*list_subfolders(list_subfolders(roots, "date"), "hour")} - {
        *placement.folders().values()
    }
    return sorted(
        folder
        for folder in unreferenced
        if "/".join(folder.split("/")[-2:]) in switched
    )
