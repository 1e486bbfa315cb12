"""Retry storage requests on transient failures."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Tries up to ``attempts`` times, with exponential backoff starting at ``pause_seconds``."""

    attempts: int = 3
    pause_seconds: float = 0.5

    def call(self, request: Callable[[], Result]) -> Result:
        """Call ``request`` with retries, returning its result or raising its last error.

        ``FileNotFoundError`` and ``PermissionError`` are not retried.
        """
        for attempt in range(self.attempts - 1):
            try:
                return request()
            except (FileNotFoundError, PermissionError):
                raise
            except OSError:
                time.sleep(self.pause_seconds * 2**attempt)
        return request()
