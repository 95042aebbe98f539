"""A keyed table that serialises concurrent writers, such as the daily batch and manually started training jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import fields

from pyspark.sql import DataFrame

from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.turns import TableLockManager


class LockedTable(KeyedTable):
    """A keyed table that locks on every write, to prevent lost updates from concurrent rewrites of a partition.

    Unlike `SharedTable`, it has no commit log: key conflicts are resolved by the table's `version` columns alone.
    """

    @contextmanager
    def held(self) -> Iterator[KeyedTable]:
        """Acquire the write lock and yield the table in a consistent state. Use only that handle inside the block."""
        with TableLockManager(self._root / "_turns").take():
            table = KeyedTable(
                **{field.name: getattr(self, field.name) for field in fields(self)}
            )
            table.create()
            yield table

    def create(self) -> None:
        """Create the table. Recover an unfinished merge only under the lock, as another writer may be running it."""
        self._root.make_folder()
        if self._unpublished():
            with self.held():
                pass

    def append(self, rows: DataFrame) -> None:
        with self.held() as table:
            table.append(rows)

    def merge(
        self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        with self.held() as table:
            table.merge(batch, combine)

    def compact(self, rows: DataFrame) -> None:
        with self.held() as table:
            table.compact(rows)
