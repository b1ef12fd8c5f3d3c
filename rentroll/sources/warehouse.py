"""A warehouse is a folder of published tables, with one subfolder per layer."""

from pyspark.sql import DataFrame, SparkSession

from rentroll.sources import files
from rentroll.sources.scratch import scratch_folder
from rentroll.sources.tables import Table, TableNotFoundError, VersionedFolder

RAW_LAYER = "raw"
QUALITY_LAYER = "quality"
_RELEASES_DIR = "_releases"


class Warehouse:
    """A collection of tables stored at `<root>/<layer>/<name>`. The root defaults to a scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else scratch_folder(spark)

    def table(self, layer: str, name: str) -> Table:
        return Table(
            self.spark, f"{self.root}/{layer}/{name}", f"{self.root}/{_RELEASES_DIR}"
        )

    def folder(self, layer: str, name: str) -> VersionedFolder:
        """Return a versioned folder for a non-tabular artifact, such as a model."""
        return VersionedFolder(
            self.spark, f"{self.root}/{layer}/{name}", f"{self.root}/{_RELEASES_DIR}"
        )

    def published(self, layer: str = "*", name: str = "*") -> list[tuple[str, str]]:
        """Return the (layer, name) of every published table or artifact that matches the globs."""
        candidates = {
            tuple(path[:2])
            for path in files.glob_paths(
                self.spark, self.root, f"{layer}/{name}/v[0-9]*"
            )
        }
        return sorted(entry for entry in candidates if self.table(*entry).exists())

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table, looking it up by name across all layers."""
        matches = self.published(name=name)
        if len(matches) != 1:
            raise TableNotFoundError(
                f"{self.root} holds {len(matches)} tables named {name}"
            )
        return self.table(*matches[0]).read()
