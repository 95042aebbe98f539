"""Sequentially numbered write locks, which serialise a table's writers and give their micro-batches a total order."""

from __future__ import annotations

import threading
import time
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError

from tickloom.sources.folders import HadoopPath

# Heartbeat timeout in seconds. A lock holder that sends no heartbeat for this long is presumed dead.
PATIENCE = 120.0

_BEGUN, _ENDED = "begun", "ended"
_POLL_SECONDS = 0.1
_BEATS_PER_PATIENCE = 12

# For each lock that the current job holds, the file that another writer would create to acquire the next one.
_next_lock_files: ContextVar[tuple[HadoopPath, ...]] = ContextVar(
    "next_claims", default=()
)


class LockLostError(RuntimeError):
    """Raised when a job stalled for so long that another writer took over its lock. Rerun the job to complete it."""


def check_locks_held() -> None:
    """Raise `LockLostError` if the job has lost a lock, since its merge result would miss other writers' rows."""
    for lock_file in _next_lock_files.get():
        if lock_file.exists():
            raise LockLostError(
                f"another writer has claimed {lock_file.path} while this one stalled; run the job again"
            )


class TableLockManager:
    """A file-based table lock with one subdirectory per acquisition, numbered consecutively from 1.

    The lock is acquired by creating a file, so writers in different applications need a file system with atomic
    exclusive creation, such as HDFS. Otherwise they must be scheduled sequentially. Clocks need not be synchronised.
    """

    def __init__(self, folder: HadoopPath) -> None:
        self._folder = folder

    def __getitem__(self, number: int) -> HadoopPath:
        return self._folder / str(number)

    @contextmanager
    def take(self) -> Iterator[int]:
        """Wait for the current holder, then hold the next lock for the duration of the block and yield its number."""
        while True:
            number = self._last() + 1
            self._await_end(number - 1)
            if (self[number] / _BEGUN).claim():
                break
        released = threading.Event()
        threading.Thread(
            target=self._show_life, args=(number, released), daemon=True
        ).start()
        context_token = _next_lock_files.set(
            (*_next_lock_files.get(), self[number + 1] / _BEGUN)
        )
        try:
            yield number
            check_locks_held()
        finally:
            _next_lock_files.reset(context_token)
            released.set()
            (self[number] / _ENDED).touch()

    def _last(self) -> int:
        """Find the latest lock number by exponential search, since a stream soon creates too many locks to list."""

        def is_unclaimed(number: int) -> bool:
            return not (self[number] / _BEGUN).exists()

        upper_bound = 1
        while not is_unclaimed(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unclaimed
            )
            - 1
        )

    def _await_end(self, number: int) -> None:
        last_heartbeat, last_seen_at = None, 0.0
        while number and not (self[number] / _ENDED).exists():
            if (heartbeat := (self[number] / _BEGUN).modified()) != last_heartbeat:
                last_heartbeat = heartbeat
                last_seen_at = time.monotonic()
            elif time.monotonic() - last_seen_at > PATIENCE:
                return
            time.sleep(_POLL_SECONDS)

    def _show_life(self, number: int, released: threading.Event) -> None:
        while not released.wait(PATIENCE / _BEATS_PER_PATIENCE):
            # One failed write must not stop the heartbeat. If all fail, `check_locks_held` aborts the job on takeover.
            with suppress(Py4JJavaError):
                (self[number] / _BEGUN).write_text("")
