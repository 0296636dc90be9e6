"""A warehouse lease for file systems without locking. It expires after the holder's process exits."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Event, Thread
from typing import TypedDict

from py4j.protocol import Py4JJavaError

from martwright.sources.files import Folder

log = logging.getLogger(__name__)

_HEARTBEATS_PER_LEASE = 10


class Lease(TypedDict):
    """A warehouse lease: the owning run, the expiry time and the heartbeat file used for renewals."""

    run: str
    until: float
    heartbeat: str


def new_lease(run: str, duration: timedelta) -> Lease:
    return {
        "run": run,
        "until": time.time() + duration.total_seconds(),
        "heartbeat": uuid.uuid4().hex,
    }


def get_lease_expiry(lease: Lease, heartbeat_dir: Folder) -> float:
    """Return the expiry time from the latest heartbeat, falling back to the one stored in the lease."""
    filename = lease.get("heartbeat")
    try:
        return (
            float(heartbeat_dir.read_text(filename))
            if filename and heartbeat_dir.has(filename)
            else lease["until"]
        )
    except Py4JJavaError:
        # The holder may have finished and deleted its heartbeat file between the check and the read.
        if heartbeat_dir.has(filename):
            raise
        return lease["until"]


@contextmanager
def kept_alive(
    lease: Lease, duration: timedelta, heartbeat_dir: Folder
) -> Iterator[None]:
    """Renew the lease in a background thread until the block exits, even during long-running steps."""
    stop_event = Event()

    def send_heartbeats() -> None:
        while duration and not stop_event.wait(
            duration.total_seconds() / _HEARTBEATS_PER_LEASE
        ):
            try:
                heartbeat_dir.write_text(
                    lease["heartbeat"], str(time.time() + duration.total_seconds())
                )
            except (OSError, Py4JJavaError):
                log.warning(
                    "could not renew the lease of %s; trying again",
                    lease["run"],
                    exc_info=True,
                )

    heartbeat_thread = Thread(
        target=send_heartbeats, name=f"lease of {lease['run']}", daemon=True
    )
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        heartbeat_dir.discard(lease["heartbeat"])
