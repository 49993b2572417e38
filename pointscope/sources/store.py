"""Versioned Parquet tables for job output. A version is visible once its commit marker exists.

    <store>/store_version=<n>/store_table=<name>/...   written once, by Spark's own writer
    <store>/_done/<n>.<label>                          empty commit marker, written last

Commits are atomic across tables, and an interrupted job leaves the previous state readable. Data
is never overwritten or deleted; ``Store.superseded`` lists the directories that are no longer
read. A store supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pointscope.plans.lineage import write_table
from pointscope.sources.files import Folder, escape_glob


@dataclass(frozen=True)
class Table:
    """A table definition. Each partition is read from the latest version that contains it.

    An append-only (``appended``) table is read from all versions instead. Partition values must be
    non-null integers or dates. With a ``schema``, the table reads as empty before its first write.
    """

    name: str
    schema: str | None = None
    partition_by: tuple[str, ...] = ()
    appended: bool = False

    def subfolder(self, values: Sequence) -> str:
        """Return the relative Hive-style partition path for these partition values."""
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partition_by, values)
        )


class Store:
    """A collection of versioned tables under one root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._markers = Folder(spark, f"{self.path}/_done")
        self._published: dict[int, str] = {}
        self._subfolders: dict[tuple[str, int], list[str]] = {}

    @contextmanager
    def commit(self, label: str = "update") -> Iterator[Commit]:
        """Atomically commit the block's writes on exit. Nothing is committed if it raises."""
        version = max(self._labels(), default=0) + 1
        while Folder(self.spark, self.path).glob(f"store_version={version}"):
            version += 1
        yield Commit(self, version)
        self._publish(version, label)

    def has_commit(self, label: str) -> bool:
        """Return whether a version was committed with this label."""
        return label in self._labels().values()

    def read(
        self, table: Table, partitions: Iterable[Sequence] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given ``partitions``, unaffected by later commits."""
        requested = (
            None if partitions is None else set(map(table.subfolder, partitions))
        )
        live_paths = self._live(table, requested)
        if not live_paths and not table.schema:
            raise FileNotFoundError(f"no table {table.name!r} in {self.path}")
        if not live_paths:
            return self.spark.createDataFrame([], table.schema).limit(0)
        paths = [escape_glob(path) for path in live_paths]
        df = self.spark.read.load(paths, "parquet", table.schema, basePath=self.path)
        df = df.drop("store_version", "store_table")
        return df.to(StructType.fromDDL(table.schema)) if table.schema else df

    def unwritten(self, table: Table, partitions: Iterable[Sequence]) -> list[Sequence]:
        """Return the ``partitions`` that were never written. An empty write counts as written."""
        written = dict(self._written(table))
        return [
            values for values in partitions if table.subfolder(values) not in written
        ]

    def location(self, table: Table) -> str:
        """Return the directory external readers use for a table that is always fully replaced."""
        for version in reversed(self._labels()):
            if self._list(table, version):
                return self._folder(table, version)
        raise FileNotFoundError(f"no table {table.name!r} in {self.path}")

    def superseded(self, table: Table) -> list[str]:
        """List the table's directories that the current snapshot no longer references."""
        return sorted(
            {path for _, path in self._written(table)}.difference(self._live(table))
        )

    def _publish(self, version: int, label: str) -> None:
        self._markers.touch(f"{version:010d}.{label}")

    def _labels(self) -> dict[int, str]:
        """Map committed versions to labels, oldest first. Only new commit markers are fetched."""
        labels = self._published
        digits = f"{max(labels, default=0):010d}"
        newer_globs = (
            f"{digits[:i]}[{int(d) + 1}-9]" for i, d in enumerate(digits) if d != "9"
        )
        markers = (
            name.split(".", 1)
            for name in self._markers.glob(f"{{{','.join(newer_globs)}}}*")
        )
        self._published = labels = labels | {
            int(version): label for version, label in markers
        }
        return labels

    def _folder(self, table: Table, version: int) -> str:
        return f"{self.path}/store_version={version}/store_table={table.name}"

    def _list(self, table: Table, version: int) -> list[str]:
        """List partition directories in a committed version. Cached, as versions are immutable."""
        if (table.name, version) not in self._subfolders:
            version_dir, table_dir = self._folder(table, version).rsplit("/", 1)
            matches = Folder(self.spark, version_dir).glob(
                table_dir + "/*=*" * len(table.partition_by)
            )
            self._subfolders[table.name, version] = [
                path[len(table_dir) + 1 :] for path in matches
            ]
        return self._subfolders[table.name, version]

    def _written(self, table: Table) -> Iterator[tuple[str, str]]:
        """Yield the relative and full path of every committed partition, newest first."""
        for version in reversed(self._labels()):
            for subfolder in self._list(table, version):
                yield subfolder, f"{self._folder(table, version)}/{subfolder}".rstrip(
                    "/"
                )

    def _live(self, table: Table, requested: set[str] | None = None) -> list[str]:
        """List the current snapshot's paths, stopping once all ``requested`` partitions resolve."""
        if requested is None and not table.partition_by:
            requested = {""}
        if requested == set():
            return []
        paths, resolved = [], set()
        for subfolder, path in self._written(table):
            if (
                requested is None or subfolder in requested
            ) and subfolder not in resolved:
                paths.append(path)
                if not table.appended:
                    resolved.add(subfolder)
                if resolved == requested:
                    break
        return paths[::-1]


class Commit:
    """A transaction opened by ``Store.commit``. Each table may be written at most once."""

    def __init__(self, store: Store, version: int):
        self.store, self.number = store, version

    def new_location(self, table: Table) -> str:
        """Return the table's directory in this version, for writing formats other than Parquet."""
        return self.store._folder(table, self.number)

    def add(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to an append-only table and return the written rows."""
        if not table.appended:
            raise ValueError(f"table {table.name!r} can only be replaced")
        return write_table(
            df, self.new_location(table), self.store.spark, table.partition_by
        )

    def replace(
        self, table: Table, df: DataFrame, partitions: Iterable[Sequence] | None = None
    ) -> DataFrame:
        """Replace the table or the given ``partitions`` with ``df`` and return the written rows."""
        if table.appended:
            raise ValueError(f"table {table.name!r} can only be added to")
        folder = Folder(self.store.spark, self.new_location(table))
        written = write_table(df, folder.path, self.store.spark, table.partition_by)
        if table.partition_by:
            if partitions is None:
                replaced = set(dict(self.store._written(table)))
            else:
                replaced = set(map(table.subfolder, partitions))
            # Spark does not create directories for empty partitions, so create them explicitly.
            pattern = table.subfolder("*" * len(table.partition_by))
            for subfolder in replaced.difference(folder.glob(pattern)):
                folder.touch(f"{subfolder}/_SUCCESS")
        return written
