"""A file-based lease that limits a table to one writer at a time."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from hazeline.sources.files import Location, ScratchFolder

RENEW_SECONDS = 1.0
EXPIRY_SECONDS = 60.0

_PULSE = "alive"


class WriterBusy(RuntimeError):
    """Raised when another job is writing to the same location."""


class Lease:
    """An exclusive write lease, coordinated through the file system alone.

    A writer creates its claim before checking for others, so two writers can't both miss each
    other. A heartbeat renews the claim. If a job is killed, its heartbeat stops and the next
    writer waits for the claim to expire.
    """

    def __init__(self, claims: Location) -> None:
        self._claims, self._holder = claims, None

    @contextmanager
    def held(self) -> Iterator[None]:
        """Hold the lease for the block, or raise `WriterBusy`. Reentrant per thread."""
        if self._holder == threading.get_ident():
            yield
            return
        with _hold_claim(self._claims) as own_claim:
            for claim in self._claims.glob("*"):
                if claim.name != own_claim.name:
                    self._outwait(claim / _PULSE, own_claim / _PULSE)
            self._holder = threading.get_ident()
            try:
                yield
            finally:
                self._holder = None

    def _outwait(self, other: Location, own: Location) -> None:
        """Wait for the other heartbeat to expire or disappear, and raise if it is renewed.

        Both timestamps come from the file system, so clock skew between machines doesn't matter.
        """
        initial_mtime = other.modified()
        while (mtime := other.modified()) and own.modified() - mtime < EXPIRY_SECONDS:
            if mtime != initial_mtime:
                raise WriterBusy(f"another job holds the lease in {self._claims.path}")
            time.sleep(RENEW_SECONDS / 4)


@contextmanager
def _hold_claim(claims: Location) -> Iterator[Location]:
    claim = ScratchFolder(claims)
    released = threading.Event()

    def send_heartbeats() -> None:
        while not released.wait(RENEW_SECONDS):
            (claim / _PULSE).write_bytes(b".")

    (claim / _PULSE).write_bytes(b".")
    heartbeat_thread = threading.Thread(target=send_heartbeats, daemon=True)
    heartbeat_thread.start()
    try:
        yield claim
    finally:
        released.set()
        heartbeat_thread.join()
        claim.discard()
