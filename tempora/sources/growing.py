"""Stored tables that take small changes without being rewritten.

A :class:`GrowingTable` is a folder of finished Parquet tables: full copies and
the changes that came after them. Each load adds a folder of changes. Once the
changes since the last full copy have reached a share of its size, they are
merged into a new one, so a row is rewritten only a few times in its life.

What a reader sees is the merge of the last full copy and all later changes. The
merge must not depend on order or repetition, such as "the newest version of
each key". Then a load that is repeated after a failure does no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.sources.storage import finished_folders, locate, stored_bytes


class GrowingTable:
    """The table stored in the folder ``path``; see the module's notes.

    ``merge`` turns rows of any number of loads into the table's rows.
    ``removed`` names a boolean column that marks a key's last version as
    deleted: readers do not see the row or the column. New full copies are made
    when the changes reach ``share`` of the last one. One writer at a time.

    Full copies that are no longer needed are deleted if this object wrote
    them, except for the last two, so that running readers can finish.
    :meth:`superseded` lists those of earlier runs.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], removed: str | None = None, share: float = 0.5
    ):
        self.spark, self.path, self.merge = spark, path.rstrip("/"), merge
        self.removed, self.share, self._written = removed, share, set[str]()

    def _folders(self, before: int | None = None) -> tuple[list[str], list[str]]:
        """The last full copy, if any, and the changes since; of loads numbered below ``before``."""
        names = [n for n in finished_folders(self.spark, self.path) if before is None or _number(n) < before]
        full = max((n for n in names if n.endswith("-full")), default=None)
        return [full] if full else [], [n for n in names if n.endswith("-changes") and (full is None or _number(n) > _number(full))]

    def versions(self, before: int | None = None) -> DataFrame | None:
        """All stored rows that the table follows from, not merged yet; None before the first load."""
        full, changes = self._folders(before)
        paths = [f"{self.path}/{n}" for n in full + changes]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, before: int | None = None) -> DataFrame | None:
        """The table after all loads numbered below ``before``, or after all; None before the first load."""
        rows = self.versions(before)
        if rows is None:
            return None
        # A full copy is merged already.
        return self.visible(self.merge(rows) if self._folders(before)[1] else rows)

    def visible(self, rows: DataFrame) -> DataFrame:
        """Merged ``rows`` without those marked as removed."""
        return rows if self.removed is None else rows.where(~F.col(self.removed)).drop(self.removed)

    def last(self) -> int:
        """The number of the last load, or -1."""
        return max(map(_number, finished_folders(self.spark, self.path)), default=-1)

    def add(self, changes: DataFrame, number: int | None = None) -> None:
        """Store ``changes`` as load ``number``, by default the next. A repeated load keeps its number."""
        number = self.last() + 1 if number is None else number
        if not self._folders(number)[0]:
            self._write(self.merge(changes), number, "full")
            return
        self._write(self.merge(changes), number, "changes")
        full, later = self._folders()
        if sum(map(self._bytes, later)) > self.share * sum(map(self._bytes, full)):
            self.replace(self.merge(self.versions()), number)

    def is_full(self, number: int) -> bool:
        """Whether load ``number`` is the last one and the table was stored as a full copy with it."""
        full, later = self._folders()
        return not later and [_number(n) for n in full] == [number]

    def replace(self, rows: DataFrame, number: int) -> None:
        """Store merged ``rows`` as the whole table after load ``number``."""
        self._write(rows, number, "full")
        self._forget()

    def _write(self, rows: DataFrame, number: int, kind: str) -> None:
        if kind == "full" and self.removed:
            rows = rows.where(~F.col(self.removed))
        name = f"{number:012d}-{uuid.uuid4().hex}-{kind}"
        rows.write.parquet(f"{self.path}/{name}")
        self._written.add(name)

    def _bytes(self, name: str) -> int:
        return stored_bytes(self.spark, f"{self.path}/{name}")

    def superseded(self) -> list[str]:
        """Folders that neither the last two full copies nor later changes need, oldest first."""
        names = finished_folders(self.spark, self.path)
        kept = sorted({_number(n) for n in names if n.endswith("-full")})[-2:]
        return [f"{self.path}/{n}" for n in names if kept and _number(n) < kept[0]]

    def _forget(self) -> None:
        for folder in self.superseded():
            if folder.rsplit("/", 1)[1] in self._written:
                fs, path = locate(self.spark, folder)
                fs.delete(path, True)


def _number(name: str) -> int:
    return int(name.split("-", 1)[0])


def newest_sets(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The rows of each key that have its greatest ``version``, equal ones once."""
    newest = F.max(version).over(Window.partitionBy(*keys))
    return rows.withColumn("_newest", newest).where(F.col(version) == F.col("_newest")).drop("_newest").distinct()


class DerivedTable:
    """A stored table that is computed per key from a :class:`GrowingTable`.

    ``derive`` turns all source rows of some keys into those keys' rows here. A
    load computes only the keys that it touches, and replaces all their rows. A
    load that makes the source write a new full copy computes this whole table anew,
    as its changes would mostly be due for merging then too.
    """

    def __init__(self, source: GrowingTable, path: str, keys: Sequence[str], derive: Callable[[DataFrame], DataFrame]):
        self.source, self.keys, self.derive = source, list(keys), derive
        self.table = GrowingTable(source.spark, path, lambda rows: newest_sets(rows, self.keys, "load"), removed="gone")

    def read(self) -> DataFrame | None:
        """The table's rows, or None before the first load."""
        rows = self.table.read()
        return None if rows is None else rows.drop("load")

    def add(self, changes: DataFrame, number: int | None = None, touched: DataFrame | None = None) -> None:
        """Add ``changes`` to the source and refresh the keys they hold, or those in ``touched``.

        After a failure at any point the same load can be repeated.
        """
        number = self.table.last() + 1 if number is None else number
        self.source.add(changes, number)
        rows, load = self.source.read(before=number + 1), F.lit(number).cast("bigint")
        if self.source.is_full(number):
            self.table.replace(self.derive(rows).withColumns({"gone": F.lit(False), "load": load}), number)
            return
        touched = (changes if touched is None else touched).select(*self.keys).distinct()
        asked = touched.select(*[F.col(k).alias(f"_asked_{k}") for k in self.keys])
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_asked_{k}")) for k in self.keys])
        rows = self.derive(rows.join(asked, same, "left_semi"))
        # A key that is left without rows still replaces those it had.
        marks = touched.withColumn("gone", F.lit(True))
        rows = rows.withColumn("gone", F.lit(False)).unionByName(marks, allowMissingColumns=True)
        self.table.add(rows.withColumn("load", load), number)
