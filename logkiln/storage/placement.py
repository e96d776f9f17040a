"""Track the location of each hourly partition of a curated table.

A partition starts in `date=<date>/hour=<hour>`. Rewriting a catalog table writes partitions to a
new edition under `_editions` and points the catalog there. The mapping is also recorded in the
table directory, so later loads can find each partition and a lost catalog can be rebuilt from the
directory alone.
"""

import re
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import SparkSession

from logkiln.storage import files
from logkiln.storage.listing import Lister
from logkiln.storage.versioned import VersionedTable

# The date and hour of a partition, as they appear in its directory names.
Hour = tuple[str, str]

# Under `_editions`, the edition is an additional partition column.
EDITION = "_edition"


class Placement:
    """The partition locations of the table at `location`, as of construction time."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.editions_folder = files.join(self.location, "_editions")
        self._notes = VersionedTable(spark, self.editions_folder, {})

    @property
    def version(self) -> int:
        """The number of committed edition switches."""
        return self._notes.version

    def editions(self, since: int = 0) -> dict[Hour, str]:
        """Return the edition of each partition that was switched after version `since`."""
        return {
            tuple(hour.split(" ", 1)): edition
            for hour, edition in self._notes.note.items()
            if int(edition.partition("-")[0]) > since
        }

    def folder_of(self, hour: Hour) -> str:
        """Return the current directory of a partition, whether or not it exists."""
        root = self.location
        if edition := self._notes.note.get(" ".join(hour)):
            root = files.join(self.editions_folder, f"{EDITION}={edition}")
        return files.join(root, f"date={hour[0]}", f"hour={hour[1]}")

    def folders(self, dates: Collection[str] | None = None) -> dict[Hour, str]:
        """Return existing partition directories for `dates` (default: all) without listing files."""
        lister = Lister(self.spark)
        date_dirs = {
            entry.location
            for entry in lister.children([self.location])
            if entry.is_folder
        }
        date_dirs |= {
            self.folder_of(hour).rpartition("/")[0] for hour in self.editions()
        }
        matches = (
            re.search(r"/date=([0-9]{4}-[0-9]{2}-[0-9]{2})\Z", path)
            for path in date_dirs
        )
        selected_dirs = [
            m.string for m in matches if m and (dates is None or m[1] in dates)
        ]
        partition_dirs = {}
        for entry in lister.children(selected_dirs):
            date_dir = entry.location.rpartition("/")[0]
            hour = date_dir.rpartition("=")[2], unquote(
                entry.name.removeprefix("hour=")
            )
            is_current = self.folder_of(hour).startswith(f"{date_dir}/hour=")
            if entry.is_folder and entry.name.startswith("hour=") and is_current:
                partition_dirs[hour] = entry.location
        return partition_dirs

    def new_edition(self, label: str) -> files.OwnedFolder:
        """Create an empty edition directory for the partitions of the next switch."""
        name = f"{EDITION}={self.version + 1:010d}-{label}"
        return files.OwnedFolder(self.spark, self.editions_folder, name)

    def switch(self, hours: Collection[Hour], edition: files.OwnedFolder) -> None:
        """Atomically point the partitions at `edition`. Any that it lacks become empty."""
        name = edition.name.removeprefix(f"{EDITION}=")
        self._notes.annotate({" ".join(hour): name for hour in hours})
