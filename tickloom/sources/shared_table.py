"""A keyed table with multiple writers, such as two tick consumers and the quote collector."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.times import MINUTE
from tickloom.operators.bars import get_distinct_intervals
from tickloom.operators.deliveries import (
    OUTCOMES,
    classify_upserts,
    get_latest_resends,
    with_latest_versions,
)
from tickloom.schemas import COMMIT_LOG, INTERVALS, VERSION_COLUMNS
from tickloom.session import cached, materialise
from tickloom.sources.folders import HadoopPath
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.turns import TableLockManager, check_locks_held

_FINISHED = "finished"
_FOLLOWED = "followed"
_TOUCHED = "touched"
_SUMMARY = "summary.json"


class MicroBatch(NamedTuple):
    """Identifies a writer's micro-batch. Sequence numbers are scoped to `source`; `name` is stable across retries."""

    writer: str
    source: str
    name: str


class WriteLock(NamedTuple):
    """A held table write lock. `stamp` is the number of the lock under which its micro-batch was first attempted."""

    number: int
    delivery: MicroBatch | None
    stamp: int
    is_replay: bool

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add this micro-batch's `source` and `stamp` columns to `df`."""
        source = F.lit(self.delivery and self.delivery.source).cast("string")
        return df.withColumns(
            {"source": source, "stamp": F.lit(self.stamp).cast("long")}
        )


@dataclass(frozen=True, eq=False)
class SharedTable(KeyedTable):
    """A keyed table whose writes are serialised by a lock, with `classify_upserts` deciding each key's outcome.

    `version` names columns that take precedence over arrival order. A resend of the stored values changes only the
    last-writer metadata. It is appended to a side table and rewrites no files, so a row's own `VERSION_COLUMNS`
    identify the message that set its values.

    Once `start_following` has been called, every writer invokes the `follower` callback before releasing the lock,
    passing this table and the `(pair, bar_start)` minutes written since the callback last completed.
    """

    follower: Callable[[SharedTable, DataFrame], None] | None = None

    def create(self) -> None:
        """Create the table. Recovery takes the lock, since an unfinished merge may belong to an active writer."""
        self._root.make_folder()
        if self._unpublished():
            self.catch_up()

    def catch_up(self) -> None:
        """Complete any table writes and `follower` updates that an interrupted writer left pending."""
        with self.turn():
            pass

    def start_following(self) -> None:
        """Enable the `follower` callback for all subsequent writes by any writer."""
        with self.turn() as lock:
            if not self._is_followed():
                (self._turns[lock.number] / _FOLLOWED).touch()
                (self._log / _FOLLOWED).touch()

    @contextmanager
    def turn(self, micro_batch: MicroBatch | None = None) -> Iterator[WriteLock]:
        """Hold the write lock. If the block succeeds, the micro-batch is committed and later attempts are replays."""
        with self._turns.take() as number:
            super().create()
            self._resends._recover()
            batch_log_dir = (
                self._log / f"deliveries/{micro_batch.source}/{micro_batch.name}"
                if micro_batch
                else None
            )
            markers = batch_log_dir.children() if batch_log_dir else []
            stamp = min(map(int, filter(str.isdigit, markers)), default=number)
            if batch_log_dir:
                (batch_log_dir / str(stamp)).touch()
            yield WriteLock(number, micro_batch, stamp, _FINISHED in markers)
            check_locks_held()
            if batch_log_dir:
                (batch_log_dir / _FINISHED).touch()
            self._inform_follower(number)

    def upsert(
        self, batch_df: DataFrame, micro_batch: MicroBatch | None = None
    ) -> None:
        """Acquire the lock and upsert a batch with one row per key. Without `micro_batch`, the source is null."""
        with self.turn(micro_batch) as lock:
            self.write(lock, lock.stamped(batch_df))

    def write(self, turn: WriteLock, batch_df: DataFrame) -> None:
        """Write stamped rows, one per key. Call at most once per lock acquisition. A replay is a no-op."""
        if turn.is_replay:
            return
        if not (turn.delivery or self._has_partitions() or self._is_followed()):
            self.append(batch_df)
            return
        with self._staging_folder() as staging_dir:
            self.write_and_report(turn, batch_df, (staging_dir / "outcomes").path)

    def write_and_report(
        self, turn: WriteLock, batch_df: DataFrame, path: str | None = None
    ) -> DataFrame:
        """Like `write`, but return the `classify_upserts` result, materialised at `path` or in the shared directory."""
        with cached(
            self._conform(
                batch_df,
                [name for name in batch_df.columns if name not in self.schema.names],
            )
        ) as batch_df:
            partition_bounds, stored_df = (
                self._spans(batch_df, self._folder),
                self.no_rows(),
            )
            if partition_bounds:
                stored_df = self._read_spans(partition_bounds)
                self._announce(turn, batch_df)
            if self._resends._has_partitions():
                stored_df = with_latest_versions(
                    stored_df,
                    self._resends._read_spans(partition_bounds),
                    self.key,
                    self.version,
                )
            outcomes_df = materialise(
                classify_upserts(stored_df, batch_df, self.key, self.version), path
            )
        self._summarise(turn, self._carry_out(outcomes_df))
        self._tell_catalog(list(partition_bounds))
        return outcomes_df

    def compact(self, df: DataFrame) -> None:
        with self.turn():
            self.compact_in_turn(df)

    def compact_in_turn(self, df: DataFrame) -> None:
        """Like `compact`, for a caller that already holds the lock. Both deduplicate resends to the latest per key."""
        folders = self._spans(df, self._folder)
        resends_table = self._resends
        self._compact(folders)
        if resend_folders := resends_table._existing(folders):
            resends_table._rewrite(
                get_latest_resends(
                    resends_table._read_folders(resend_folders), self.key, self.version
                )
            )

    def deliveries(self) -> DataFrame:
        """Return the commit log: each write's writer, key count per outcome and number of rewritten partitions."""
        summary_glob = self._log / f"turns/*/{_SUMMARY}"
        if not summary_glob.has_matches():
            return self.spark.createDataFrame([], COMMIT_LOG)
        return self.spark.read.json(summary_glob.path, COMMIT_LOG)

    def _carry_out(self, outcomes_df: DataFrame) -> Sequence[tuple[str, str, int]]:
        """Apply the inserts, updates and resends, and return row counts by partition and outcome."""
        counts = outcomes_df.groupBy(self._folder, "outcome").count().collect()
        folders = {
            outcome: [
                folder for folder, row_outcome, _ in counts if row_outcome == outcome
            ]
            for outcome in OUTCOMES
        }

        def filter_by_outcome(*outcomes: str) -> DataFrame:
            return outcomes_df.filter(F.col("outcome").isin(*outcomes)).select(
                *self.schema.names
            )

        unchanged_df = self._read_folders(folders["updated"]).join(
            filter_by_outcome("updated"), list(self.key), "left_anti"
        )
        self._store(
            unchanged_df,
            filter_by_outcome("inserted", "updated"),
            folders["updated"],
            folders["inserted"],
        )
        if folders["resent"]:
            self._resends.append(filter_by_outcome("resent"))
        return counts

    def _summarise(
        self, turn: WriteLock, counts: Sequence[tuple[str, str, int]]
    ) -> None:
        totals = Counter(
            {f"n_{outcome}": 0 for outcome in OUTCOMES}, rewritten_folders=0
        )
        for _, outcome, num_keys in counts:
            totals.update(
                {
                    f"n_{outcome}": num_keys,
                    "rewritten_folders": int(outcome == "updated"),
                }
            )
        summary = {
            "turn": turn.number,
            "writer": turn.delivery and turn.delivery.writer,
            **totals,
        }
        (self._turns[turn.number] / _SUMMARY).write_text(json.dumps(summary))

    def _announce(self, turn: WriteLock, batch_df: DataFrame) -> None:
        """Log the affected minutes ahead of the write, so `follower` receives them even if this writer dies."""
        if self._is_followed():
            get_distinct_intervals(batch_df, MINUTE).write.parquet(
                (self._turns[turn.number] / _TOUCHED).path
            )

    def _inform_follower(self, number: int) -> None:
        if not self._is_followed():
            return
        lock_dirs_desc = (
            self._turns[lock_number] for lock_number in range(number, 0, -1)
        )
        pending_dirs = [
            lock_dir / _TOUCHED
            for lock_dir in takewhile(
                lambda turn: not (turn / _FOLLOWED).exists(), lock_dirs_desc
            )
        ]
        if paths := [
            minutes_dir.path for minutes_dir in pending_dirs if minutes_dir.exists()
        ]:
            self.follower(self, self.spark.read.schema(INTERVALS).parquet(*paths))
        (self._turns[number] / _FOLLOWED).touch()

    def _is_followed(self) -> bool:
        return self.follower is not None and (self._log / _FOLLOWED).exists()

    @cached_property
    def _log(self) -> HadoopPath:
        return self._root / "_log"

    @cached_property
    def _turns(self) -> TableLockManager:
        return TableLockManager(self._log / "turns")

    @cached_property
    def _resends(self) -> KeyedTable:
        resend_schema = StructType(
            [self.schema[name] for name in (*self.key, *self.version, *VERSION_COLUMNS)]
        )
        return self.companion("resends", resend_schema, self.key)
