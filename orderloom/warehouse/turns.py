"""Lease-based file locks that serialize read-modify-write cycles across threads and applications.

Locks are sequentially numbered marker files. A job waits for the latest lock to be released, then
claims the next number. A heartbeat renews the marker, so a killed job's lease expires and can be
taken over. Uncommitted data is written to a per-lock directory that a takeover renames. This fences
off a holder that had only stalled, so it can no longer commit that data.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from types import MappingProxyType

from orderloom.sources.filesystem import FileSystem

STALE_AFTER_SECONDS = 60.0

_LOCK_RENEWAL_SECONDS = 10.0
_POLL_SECONDS = 0.1

_held_locks: ContextVar[Mapping[str, Turn]] = ContextVar(
    "held_turns", default=MappingProxyType({})
)


class LockLostError(Exception):
    """Raised when a stalled job has lost its lock, so the data it read may be stale."""


@dataclass(frozen=True)
class Turn:
    files: FileSystem
    queue: str
    number: int

    @property
    def marker(self) -> str:
        return f"{self.queue}/t{self.number:010d}"

    @property
    def drafts(self) -> str:
        return f"{self.marker}-drafts"

    def following(self) -> Turn:
        return replace(self, number=self.number + 1)

    def confirm(self) -> None:
        if self.files.exists(self.following().marker):
            raise LockLostError(f"Another job has taken over {self.queue}")


def get_current_lock(queue: str) -> Turn | None:
    """Return the lock the calling job holds in the lock directory ``queue``, if any."""
    return _held_locks.get().get(queue)


@contextmanager
def take_turn(files: FileSystem, queue: str) -> Iterator[None]:
    """Wait for the reentrant lock in the directory ``queue`` and hold it within the block."""
    if get_current_lock(queue):
        yield
        return
    lock = _acquire_lock(files, queue)
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(_LOCK_RENEWAL_SECONDS):
            files.write_bytes(lock.marker, b"")

    threading.Thread(target=renew_lease, daemon=True).start()
    token = _held_locks.set({**_held_locks.get(), queue: lock})
    try:
        yield
    finally:
        _held_locks.reset(token)
        stop_event.set()
        files.claim(f"{lock.marker}-done")


def _acquire_lock(files: FileSystem, queue: str) -> Turn:
    while True:
        latest_lock = Turn(
            files, queue, files.last_number(lambda n: Turn(files, queue, n).marker)
        )
        is_released = latest_lock.number == 0 or files.exists(
            f"{latest_lock.marker}-done"
        )
        is_available = (
            is_released or files.age(latest_lock.marker) > STALE_AFTER_SECONDS
        )
        if is_available and files.claim(latest_lock.following().marker):
            if not is_released and files.exists(latest_lock.drafts):
                files.rename(latest_lock.drafts, f"{latest_lock.marker}-superseded")
            return latest_lock.following()
        time.sleep(_POLL_SECONDS)
