"""Replace hourly partitions of a curated folder in place, without losing data if interrupted.

This is for folders that are read by path. For a catalog table, see `logkiln.sinks.switching`.
The new files are staged first. A journal entry then commits the change, and each partition folder
is swapped with two renames. The next writer to the table completes an interrupted swap; until
then, the one partition that was between its renames is invisible to readers.

Nothing is deleted. The old files stay under `_rewrites/<name>/old` for their owner to expire.
Partitions that are only removed from a catalog table use the same journal, but are not moved.
"""

import json
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from logkiln.schemas import EVENT_COLUMNS
from logkiln.sources.curated import read_curated, read_hour_folders
from logkiln.storage import files
from logkiln.storage.listing import Lister, short_uri
from logkiln.storage.placement import Hour, Placement

_REWRITES_FOLDER = "_rewrites"
_JOURNAL_FILE = "pending.json"
_DONE_FILE = "done.json"


class ConcurrentWriteError(RuntimeError):
    """A load appended to a partition during its rewrite, so the rewrite was not published."""


def with_conflict_check(
    source: DataFrame,
    location: str,
    hours: Collection[Hour],
    write: Callable[[str], object],
) -> Callable[[str], None]:
    """Wrap `write` to raise `ConcurrentWriteError` if `hours` end up with a file not in `source`.

    Publishing the rewrite would lose that file's rows. This is an optimistic check, not a lock: a
    load that commits between the check and the publish goes undetected.
    """

    def write_and_check(folder: str) -> None:
        spark = source.sparkSession
        input_files = set(map(short_uri, source.inputFiles()))
        write(folder)
        for entry in Lister(spark).children(
            map(Placement(spark, location).folder_of, hours)
        ):
            is_data_file = not entry.is_folder and not entry.name.startswith(("_", "."))
            if is_data_file and entry.uri not in input_files:
                raise ConcurrentWriteError(
                    f"{entry.location} came during the rewrite; run it again"
                )

    return write_and_check


def read_replaced_events(
    spark: SparkSession, location: str, name: str
) -> DataFrame | None:
    """Read the events that the named rewrite replaced, or return None if it has not completed."""
    rewrite_dir = files.join(location, _REWRITES_FOLDER, name)
    if not files.exists(spark, files.join(rewrite_dir, _DONE_FILE)):
        return None
    if folders := json.loads(
        files.read_text(spark, files.join(rewrite_dir, _DONE_FILE))
    ).get("withdrawn"):
        return read_hour_folders(Placement(spark, location), folders, EVENT_COLUMNS)
    return read_curated(spark, files.join(rewrite_dir, "old"))


def begin_rewrite(
    spark: SparkSession,
    location: str,
    hours: Collection[Hour],
    write: Callable[[str], None] | None = None,
    name: str | None = None,
) -> None:
    """Stage the output of `write` and journal it as the replacement for `hours`.

    `write` receives the staging path. Without it, the rewrite empties the partitions.
    """
    name = name or uuid.uuid4().hex
    if write:
        write(files.join(location, _REWRITES_FOLDER, name, "new"))
    _write_journal(spark, location, name=name, hours=sorted(hours))


def begin_withdrawal(
    spark: SparkSession, location: str, hours: Collection[Hour], name: str
) -> None:
    """Journal the removal of `hours` as a single metadata-only switch, which moves no files."""
    folders = list(map(Placement(spark, location).folder_of, sorted(hours)))
    _write_journal(spark, location, name=name, hours=sorted(hours), withdrawn=folders)


def _write_journal(spark: SparkSession, location: str, **entry) -> None:
    files.publish_text(
        spark, files.join(location, _REWRITES_FOLDER, _JOURNAL_FILE), json.dumps(entry)
    )


def finish_rewrite(spark: SparkSession, location: str) -> None:
    """Apply the pending rewrite, if any. Every step is idempotent."""
    journal_path = files.join(location, _REWRITES_FOLDER, _JOURNAL_FILE)
    if not files.exists(spark, journal_path):
        return
    entry = json.loads(files.read_text(spark, journal_path))
    rewrite_dir = files.join(location, _REWRITES_FOLDER, entry["name"])
    placement = Placement(spark, location)
    hours = list(map(tuple, entry["hours"]))
    if "withdrawn" not in entry:
        _swap_partition_folders(placement, hours, rewrite_dir)
    elif list(map(placement.folder_of, hours)) == entry["withdrawn"]:
        placement.switch(hours, placement.new_edition("emptied"))
    files.rename(spark, journal_path, files.join(rewrite_dir, _DONE_FILE))


def _swap_partition_folders(
    placement: Placement, hours: Collection[Hour], rewrite_dir: str
) -> None:
    spark = placement.spark
    for date, hour in hours:
        live_dir = placement.folder_of((date, hour))
        backup_dir, staging_dir = (
            files.join(rewrite_dir, subdir, f"date={date}/hour={hour}")
            for subdir in ("old", "new")
        )
        if not files.exists(spark, backup_dir):
            files.rename(spark, live_dir, backup_dir)
        if files.exists(spark, staging_dir):
            files.rename(spark, staging_dir, live_dir)
