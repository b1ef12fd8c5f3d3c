"""Named tables that are defined lazily on first access and can be materialized for reuse."""

from collections import defaultdict
from collections.abc import Callable
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from rentroll.session import run_concurrently
from rentroll.sources.scratch import materialize

Writer = Callable[[str, DataFrame], DataFrame]


def _write_to_scratch(_name: str, rows: DataFrame) -> DataFrame:
    return materialize(rows)


class LazyTables:
    """Base class for a set of `@table` attributes. Each table is a lazy query plan until `share` materializes it.

    A failed write is not retried: the error is cached and re-raised for every dependent table.
    Create a new instance to retry.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tables: dict[str, DataFrame] = {}
        self._writers: dict[str, Writer] = {}
        self._written: set[str] = set()
        self._failures: dict[str, Exception] = {}
        self._locks: dict[str, Lock] = defaultdict(Lock)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def share(self, *names: str, write: Writer = _write_to_scratch) -> None:
        """Materialize the named tables concurrently. Tables defined afterwards read the materialized copies.

        Spark recomputes a plan for each consumer, so this is worthwhile when a table involves shuffles
        and is read more than once. Tables that are already shared are left unchanged.
        """
        for name in names:
            self._writers.setdefault(name, write)
        run_concurrently(
            self.spark,
            self.__getitem__,
            [name for name in names if name not in self._written],
        )

    def is_shared(self, name: str) -> bool:
        """Return whether the table is materialized, or will be on first access."""
        return name in self._writers

    def _resolve(self, name: str, define: Callable[[], DataFrame]) -> DataFrame:
        with self._locks[name]:
            if name in self._failures:
                raise self._failures[name]
            if name not in self._tables:
                self._tables[name] = define()
            if name in self._writers and name not in self._written:
                self._write(name)
            return self._tables[name]

    def _write(self, name: str) -> None:
        try:
            self._tables[name] = self._writers[name](name, self._tables[name])
        except Exception as error:
            self._failures[name] = error
            raise
        self._written.add(name)


def table(define: Callable[..., DataFrame]) -> property:
    """Turn a method of a `LazyTables` subclass into a lazy, memoized table property."""

    @wraps(define)
    def resolve(tables: LazyTables) -> DataFrame:
        return tables._resolve(define.__name__, lambda: define(tables))

    return property(resolve)
