"""A versioned Parquet table with atomic commits.

Overwriting a folder in place loses data if the job fails midway. Instead, every update writes new
files, then publishes a small commit file listing the folders that make up the new version.
Readers get snapshot isolation. A long-running writer deletes its own superseded files once they
are past retention, but never deletes files written by an earlier run.
"""

import json
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from logkiln.schemas import Columns, to_ddl
from logkiln.storage import files

# Number of commits to retain superseded files for, so in-flight readers can finish.
VERSIONS_KEPT = 100

_WHOLE_TABLE = "all"


class VersionedTable:
    """A single-writer table, optionally split into partitions that can be replaced independently.

    `note` holds metadata that is committed atomically with the rows, such as the ID of the last
    applied micro-batch. `initial` provides the table's contents until the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Columns,
        initial: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.columns = columns
        self._initial = initial
        self.version = self._latest_version()
        commit = {"folders": {}, "note": {}}
        if self.version:
            commit = json.loads(files.read_text(spark, self._commit_file(self.version)))
        self._folders: dict[str, str] = commit["folders"]
        self.note: dict = commit["note"]
        self._last_used: dict[files.OwnedFolder, int] = {}

    @property
    def parts(self) -> list[str]:
        """The sorted names of the table's partitions."""
        return sorted(self._folders)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        if not self.version and self._initial is not None:
            return self._initial.select(*self.columns)
        folders = [
            files.literal_glob(files.join(self.root, folder))
            for partition, folder in self._folders.items()
            if partitions is None or partition in partitions
        ]
        return self.spark.read.schema(to_ddl(self.columns)).parquet(*folders)

    def replace(self, rows: DataFrame, note: Mapping | None = None) -> None:
        """Overwrite the entire table with `rows`."""
        folder = self._new_folder()
        rows.select(*self.columns).write.parquet(
            files.join(self.root, folder), mode="append"
        )
        self._commit({_WHOLE_TABLE: folder}, note)

    def replace_parts(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        partition_col: Column,
        note: Mapping | None = None,
    ) -> None:
        """Replace the given partitions with `rows`, partitioned by `partition_col`.

        `partitions` must include every existing partition that receives rows.
        """
        folder = self._new_folder()
        partitioned_df = rows.select(*self.columns, partition_col.alias("part")).hint(
            "rebalance", "part"
        )
        partitioned_df.write.parquet(
            files.join(self.root, folder), mode="append", partitionBy="part"
        )
        written = {
            name.removeprefix("part="): files.join(folder, name)
            for name in files.list_child_names(
                self.spark, files.join(self.root, folder)
            )
            if name.startswith("part=")
        }
        retained = {
            partition: path
            for partition, path in self._folders.items()
            if partition not in partitions
        }
        if conflicts := retained.keys() & written.keys():
            raise ValueError(
                f"rows fall into parts that are not being replaced: {sorted(conflicts)}"
            )
        self._commit(retained | written, note)

    def annotate(self, note: Mapping) -> None:
        """Update the commit metadata without changing the rows."""
        if not self.version and self._initial is not None:
            self.replace(self._initial, note)
        else:
            self._commit(self._folders, note)

    def _new_folder(self) -> str:
        version_prefix = f"{self.version + 1:010d}"
        folder = files.OwnedFolder(
            self.spark, files.join(self.root, "data"), version_prefix
        )
        self._last_used[folder] = self.version + 1
        return files.join("data", folder.name)

    def _commit_file(self, version: int) -> str:
        return files.join(self.root, "_commits", f"{version:010d}.json")

    def _commit(self, folders: dict[str, str], note: Mapping | None) -> None:
        merged_metadata = {**self.note, **(note or {})}
        commit = json.dumps({"folders": folders, "note": merged_metadata})
        files.publish_text(self.spark, self._commit_file(self.version + 1), commit)
        self.version, self._folders, self.note = (
            self.version + 1,
            folders,
            merged_metadata,
        )
        self._remove_outdated()

    def _remove_outdated(self) -> None:
        active_folders = {path.split("/")[1] for path in self._folders.values()}
        for folder, last_used_version in list(self._last_used.items()):
            if folder.name in active_folders:
                self._last_used[folder] = self.version
            elif self.version - last_used_version > VERSIONS_KEPT:
                folder.remove()
                del self._last_used[folder]

    def _latest_version(self) -> int:
        """Return the latest committed version. Older commits may expire, but never all commits."""
        names = files.list_child_names(self.spark, files.join(self.root, "_commits"))
        commits = [name.removesuffix(".json") for name in names]
        latest = max((int(commit) for commit in commits if commit.isdigit()), default=0)
        data_folders = files.list_child_names(self.spark, files.join(self.root, "data"))
        if any(
            int(name.partition("-")[0]) > latest + 1
            for name in data_folders
            if name[0].isdigit()
        ):
            raise FileNotFoundError(
                f"{self.root} has lost the commit of its newest data"
            )
        return latest
