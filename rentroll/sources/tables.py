"""Versioned Parquet tables with atomic commits, so that writes are safe to retry after a failure.

Every write goes to a new version folder and is committed by adding a manifest there, which lists all
of the table's live folders. Readers therefore never see a partial write, and a failed job leaves the
last committed version in place. Version folders are not named like partitions, so reading a table's
path directly as Parquet fails instead of mixing versions. Nothing is ever deleted: `obsolete_folders`
lists what a retention job may remove. Concurrent writers to the same table are not supported.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentroll.session import run_concurrently
from rentroll.sources import files

COMPACTION_THRESHOLD = 16
_MAX_TRACKED_BATCHES = 64


class TableNotFoundError(LookupError):
    """Raised when a table was never published or has been dropped."""


class Manifest(NamedTuple):
    """Metadata of a table version: live folders with their write counts, optional upsert keys and recent batch IDs."""

    folders: dict[str, int]
    keys: Sequence[str] = ()
    batches: Sequence[str] = ()
    by_date: bool = False
    columns: str = ""
    period: str = ""


class VersionedFolder:
    """A folder of numbered versions. `releases` is the warehouse-wide folder of multi-table commit markers."""

    def __init__(self, spark: SparkSession, path: str, releases: str):
        self.spark = spark
        self.path = path
        self.releases = releases

    def next_folder(self) -> str:
        """Return the path for the next version, numbered after all existing ones, committed or not."""
        return f"{self.path}/v{max((int(name[1:]) for name in self._versions()), default=0) + 1:08d}"

    def commit(self, folder: str) -> None:
        """Commit a fully written folder, replacing the current contents."""
        Draft(self, folder, Manifest({_name(folder): 1})).publish()

    def draft_drop(self) -> "Draft":
        """Stage a logical drop. Once it is published, readers find no contents."""
        return Draft(self, self.next_folder(), Manifest({}))

    def exists(self) -> bool:
        return bool(self.manifest().folders)

    def batches(self) -> list[str]:
        """Return the IDs of the most recent batches in the current version, oldest first."""
        return list(self.manifest().batches)

    def manifest(self) -> Manifest:
        return self._current()[1]

    def live_folders(self) -> list[str]:
        """Return the folders that make up the current version, oldest first."""
        return self._paths(self.manifest())

    def obsolete_folders(self) -> list[str]:
        """Return the folders that the current version does not need. This includes a running job's drafts."""
        version, manifest = self._current()
        return [
            f"{self.path}/{name}"
            for name in self._versions()
            if name != version and name not in manifest.folders
        ]

    def _paths(self, manifest: Manifest) -> list[str]:
        if not manifest.folders:
            raise TableNotFoundError(f"Nothing is published at {self.path}")
        return [f"{self.path}/{name}" for name in manifest.folders]

    def _versions(self) -> list[str]:
        return [name for (name,) in files.glob_paths(self.spark, self.path, "v[0-9]*")]

    def _current(self) -> tuple[str | None, Manifest]:
        """Return the latest committed version and its manifest, skipping any whose release marker is missing."""
        for version in reversed(self._versions()):
            if manifest_json := files.read_text(
                self.spark, f"{self.path}/{version}/_manifest.json"
            ):
                manifest_fields = json.loads(manifest_json)
                release_id = manifest_fields.pop("release")
                if not release_id or files.glob_paths(
                    self.spark, self.releases, release_id
                ):
                    return version, Manifest(**manifest_fields)
        return None, Manifest({})


@dataclass(frozen=True)
class Draft:
    """A staged change that is written but not yet visible, so that its rows can be validated before publishing."""

    table: VersionedFolder
    folder: str
    manifest: Manifest
    rows: DataFrame | None = None

    def publish(self, release_id: str = "") -> DataFrame | None:
        """Commit the change and return its rows. With `release_id`, it is visible only once that marker exists."""
        manifest_fields = {**self.manifest._asdict(), "release": release_id}
        files.write_text(
            self.table.spark,
            f"{self.folder}/_manifest.json",
            json.dumps(manifest_fields),
        )
        return self.rows


def release(drafts: Iterable[Draft]) -> None:
    """Atomically publish drafts for several tables of one warehouse. A final marker file commits them all."""
    drafts = list(drafts)
    release_id = uuid.uuid4().hex
    if drafts:
        spark = drafts[0].table.spark
        releases_dir = drafts[0].table.releases
        run_concurrently(spark, lambda draft: draft.publish(release_id), drafts)
        files.write_text(spark, f"{releases_dir}/{release_id}", "")


class Table(VersionedFolder):
    """A table that supports full overwrites plus one incremental mode: append, upsert or date partition overwrite."""

    def read(self) -> DataFrame:
        """Return the current rows, using the latest write of each key or date partition."""
        return self._rows(self.manifest())

    def draft(self, df: DataFrame, batch_id: str = "", period: str = "") -> Draft:
        """Stage a full overwrite, partitioned by the column named in `period` if given."""
        return self._write(df, Manifest({}, period=period), batch_id)

    def draft_addition(
        self,
        df: DataFrame,
        batch_id: str = "",
        keys: Sequence[str] = (),
        fold: int = COMPACTION_THRESHOLD,
    ) -> Draft:
        """Stage an append, or an upsert if `keys` is given.

        Whenever the last `fold` folders have the same write count, they are first compacted into one. A
        table with n writes thus has O(log n) folders, and each row is rewritten O(log n) times.
        """
        manifest = self.manifest()._replace(keys=keys)
        while (
            len(recent := dict(list(manifest.folders.items())[-fold:])) == fold
            and len(set(recent.values())) == 1
        ):
            older = {
                name: writes
                for name, writes in manifest.folders.items()
                if name not in recent
            }
            compacted_df = self._rows(manifest._replace(folders=recent))
            self._write(
                compacted_df,
                manifest._replace(folders=older),
                writes=sum(recent.values()),
            ).publish()
            manifest = self.manifest()
        return self._write(df, manifest, batch_id)

    def replace(self, df: DataFrame, batch_id: str = "") -> DataFrame:
        """Overwrite the table and return the stored rows."""
        return self.draft(df, batch_id).publish()

    def append(self, df: DataFrame, batch_id: str = "") -> None:
        """Append rows. Consecutive retries with the same `batch_id` are idempotent."""
        self.upsert(df, (), batch_id)

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        batch_id: str = "",
        fold: int = COMPACTION_THRESHOLD,
    ) -> None:
        """Insert or update rows by key, writing only those rows. Retries with the same `batch_id` are idempotent."""
        if batch_id not in self.batches():
            self.draft_addition(updates_df, batch_id, keys, fold).publish()

    def replace_dates(
        self, df: DataFrame, date_column: str, dates: Sequence[date]
    ) -> None:
        """Overwrite the given date partitions. A date with no rows in `df` becomes an empty partition."""
        folder = self.next_folder()
        df.withColumn("date", F.col(date_column)).hint(
            "rebalance", "date"
        ).write.partitionBy("date").parquet(folder)
        empty_partitions = {
            f"date={day.isoformat()}" for day in dates
        } - self._newest_by_date([folder]).keys()
        empty_df = self.spark.createDataFrame([], df.schema).limit(0)
        run_concurrently(
            self.spark,
            lambda partition: empty_df.write.parquet(f"{folder}/{partition}"),
            empty_partitions,
        )
        live_paths = self._newest_by_date(
            [*(self.live_folders() if self.exists() else []), folder]
        ).values()
        Draft(
            self,
            folder,
            Manifest({_name(path): 1 for path in sorted(live_paths)}, by_date=True),
        ).publish()

    def _write(
        self,
        df: DataFrame,
        base_manifest: Manifest,
        batch_id: str = "",
        writes: int = 1,
    ) -> Draft:
        folder = self.next_folder()
        self._store(df, folder, base_manifest)
        batch_ids = (
            [*base_manifest.batches, batch_id][-_MAX_TRACKED_BATCHES:]
            if batch_id
            else base_manifest.batches
        )
        increment = base_manifest._replace(
            folders={_name(folder): writes}, batches=batch_ids, columns=df.schema.json()
        )
        return Draft(
            self,
            folder,
            increment._replace(folders=base_manifest.folders | increment.folders),
            self._rows(increment),
        )

    def _store(self, df: DataFrame, folder: str, manifest: Manifest) -> None:
        partition_column = manifest.period
        (
            df.hint("rebalance", partition_column).write.partitionBy(partition_column)
            if partition_column
            else df.write
        ).parquet(folder)

    def _rows(self, manifest: Manifest) -> DataFrame:
        folders = self._paths(manifest)
        read_parquet = self.spark.read.parquet
        if manifest.by_date:
            return read_parquet(
                *(
                    f"{folder}/{partition}"
                    for partition, folder in self._newest_by_date(folders).items()
                )
            )
        schema = StructType.fromJson(json.loads(manifest.columns))
        df = self.spark.read.schema(schema).parquet(*folders).select(schema.names)
        if not manifest.keys or len(folders) == 1:
            return df
        version = F.regexp_extract("_metadata.file_path", r"/v(\d+)/[^/]+$", 1).cast(
            "int"
        )
        latest_values = [
            F.max_by(name, "_version").alias(name)
            for name in df.columns
            if name not in manifest.keys
        ]
        return (
            df.withColumn("_version", version)
            .groupBy(*manifest.keys)
            .agg(*latest_values)
            .select(df.columns)
        )

    def _newest_by_date(self, folders: Sequence[str]) -> dict[str, str]:
        return {
            partition: folder
            for folder in folders
            for (partition,) in files.glob_paths(self.spark, folder, "date=*")
        }


def _name(folder: str) -> str:
    return folder.rpartition("/")[2]
