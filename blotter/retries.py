"""Retry logic for idempotent operations."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from blotter.errors import RunAbortedError

logger = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class Retries:
    """The maximum number of retries and the fixed delay between attempts."""

    times: int = 3
    delay_sec: float = 5.0

    def run(
        self, operation: Callable[[], Result], retry_on: type[Exception] = Exception
    ) -> Result:
        """Return the first successful result, or raise the last error if retries are exhausted."""
        for _ in range(self.times):
            try:
                return operation()
            except RunAbortedError:
                raise
            except retry_on as error:
                logger.warning("Trying again in %s s after: %s", self.delay_sec, error)
                time.sleep(self.delay_sec)
        return operation()
