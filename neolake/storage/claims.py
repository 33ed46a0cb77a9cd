"""Coordination of concurrent jobs: each tries to claim the next sequence number, and only one succeeds."""

import time
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from uuid import uuid4

from neolake.files import Files

_POLL_SECONDS = 0.2


class CommitLog:
    """A log of short text entries in ``log_dir``, numbered consecutively from 1."""

    def __init__(self, files: Files, log_dir: str):
        self._files = files
        self._folder = log_dir

    def is_taken(self, seq_no: int) -> bool:
        """Return whether the sequence number has been claimed."""
        return self._files.exists(self._file(seq_no))

    def last(self) -> int:
        """Return the latest sequence number, or 0. Uses exponential search, as streams commit too many to list."""
        upper_bound = 1
        while self.is_taken(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda seq_no: not self.is_taken(seq_no)
        )

    def text(self, seq_no: int) -> str:
        """Read the entry with the given sequence number."""
        return self._files.read_text(self._file(seq_no))

    def claim(self, seq_no: int, text: str) -> bool:
        """Try to commit an entry at ``seq_no``; return False if another job claimed it first."""
        return self._files.claim(self._file(seq_no), text)

    @contextmanager
    def turn(self, lease: timedelta) -> Iterator[None]:
        """Hold an exclusive lock, blocking until it is free. A crashed job's lock expires after its ``lease``."""
        while True:
            last_seq_no = self.last()
            is_unlocked = (
                not last_seq_no
                or float(self.text(last_seq_no).split()[0]) < time.time()
            )
            if is_unlocked and self.claim(
                last_seq_no + 1, f"{time.time() + lease.total_seconds()} {uuid4()}"
            ):
                break
            time.sleep(_POLL_SECONDS)
        try:
            yield
        finally:
            self.claim(last_seq_no + 2, "0")

    def _file(self, seq_no: int) -> str:
        return f"{self._folder}/{seq_no:012}/version.json"
