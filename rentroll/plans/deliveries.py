"""Incremental merge state: tracks which load intervals have been merged from each delivered source file."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.functions.dates import timestamp_ntz_literal
from rentroll.operators.combine import literal_table, union_by_name
from rentroll.sources.extracts import get_file_metadata
from rentroll.sources.tables import Table

_ENTRY_SCHEMA = "source string, path string, length long, modified long, start string, end string, as_of date"


@dataclass(order=True, unsafe_hash=True)
class Load:
    """A half-open interval [start, end) of `source_loaded_at` values. A date is interpreted as the start of that day."""

    start: date | datetime | str = datetime.min
    end: date | datetime | str = datetime.max

    def __post_init__(self):
        self.start, self.end = (
            datetime.fromisoformat(str(bound)) for bound in (self.start, self.end)
        )

    def covers(self) -> Column:
        return (F.col("source_loaded_at") >= timestamp_ntz_literal(self.start)) & (
            F.col("source_loaded_at") < timestamp_ntz_literal(self.end)
        )

    def outside(self, others: Sequence["Load"]) -> Iterator["Load"]:
        """Yield the subintervals of this load that are not covered by any of `others`."""
        start = self.start
        for other in [*sorted(others), Load(self.end, self.end)]:
            if start < min(other.start, self.end):
                yield Load(start, min(other.start, self.end))
            start = max(start, other.end)


class SourceFile(NamedTuple):
    """Identifies a source file. A file overwritten at the same path counts as a new file."""

    source: str
    path: str
    length: int
    modified: int


LoadsByFile = Mapping[SourceFile, Sequence[Load]]


class DeliveryTracker:
    """Detects unmerged data by comparing source file metadata with the `ledger` table, without opening the files.

    The ledger is processed in Spark. The driver holds only one entry per delivered file, like Spark's own file listing.
    """

    def __init__(self, sources: Mapping[str, DataFrame], ledger: Table):
        self.ledger = ledger
        self._sources = sources
        self._spark = ledger.spark
        self._merged = self._read_ledger()

    def files(self) -> list[SourceFile]:
        return list(self._merged)

    def pending(self, load: Load) -> LoadsByFile:
        """Return the unmerged subintervals of `load` for each file, omitting files that have none."""
        return {
            file: unmerged
            for file, merged in self._merged.items()
            if (unmerged := list(load.outside(merged)))
        }

    def rows(self, source: str, loads_by_file: LoadsByFile) -> DataFrame:
        """Read a source's rows in the given load intervals, scanning only the listed files."""
        paths_by_loads: dict[tuple[Load, ...], list[str]] = {}
        for file, loads in loads_by_file.items():
            if file.source == source:
                paths_by_loads.setdefault(tuple(loads), []).append(file.path)
        reader = self._spark.read.schema(self._sources[source].schema)
        dfs = [
            reader.parquet(*paths).filter(reduce(or_, map(Load.covers, loads)))
            for loads, paths in paths_by_loads.items()
        ]
        return union_by_name(dfs) if dfs else self._sources[source].limit(0)

    def entries(self, loads_by_file: LoadsByFile, as_of: date) -> DataFrame:
        """Build the ledger entries that record the given load intervals."""
        rows = [
            (*file, load.start, load.end, as_of)
            for file, loads in loads_by_file.items()
            for load in loads
        ]
        return literal_table(self._spark, _ENTRY_SCHEMA, rows)

    def note_merged(self, loads_by_file: LoadsByFile) -> None:
        """Mark load intervals as merged in memory once their ledger entries have been published."""
        for file, loads in loads_by_file.items():
            self._merged[file] += loads

    def _read_ledger(self) -> dict[SourceFile, list[Load]]:
        file_listing = union_by_name(
            get_file_metadata(df).withColumn("source", F.lit(source))
            for source, df in self._sources.items()
        )
        entries = (
            self.ledger.read()
            if self.ledger.exists()
            else literal_table(self._spark, _ENTRY_SCHEMA, [])
        )
        loads = F.collect_list(
            F.when(F.col("start").isNotNull(), F.struct("start", "end"))
        )
        entries_by_file = file_listing.join(
            entries, list(SourceFile._fields), "left"
        ).groupBy(*SourceFile._fields)
        return {
            SourceFile(*file): [Load(*load) for load in merged]
            for *file, merged in entries_by_file.agg(loads).collect()
        }
