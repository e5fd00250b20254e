"""Run a stage with retries and log every attempt."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from enum import StrEnum
from typing import Protocol

from blotter.retries import Retries

logger = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"

# Messages for a successful load that had no data to process.
SKIPPED_MISSING = "File not found, skipped"
SKIPPED_EMPTY = "Empty file, skipped"


class Stage(StrEnum):
    """Stage names as recorded in the run log."""

    EXTRACT_INITIAL = "extract_initial"
    EXTRACT_INCREMENTAL = "extract_incremental"
    TRANSFORM = "transform"
    LOAD_INCIDENTS = "load_raw_crimes"
    LOAD_COUNTS = "load_daily_crimes"


@dataclass(frozen=True)
class StageResult:
    """A stage's result for one batch. ``rows_loaded`` counts submitted rows, inserted or not."""

    batch: date | None
    rows_fetched: int = 0
    rows_loaded: int = 0
    message: str | None = None


class RunLog(Protocol):
    """A sink that records stage attempts."""

    def append(self, rows: Sequence[tuple]) -> None:
        """Append rows that match the ``schemas.RUN_LOG`` schema."""


def run_with_retries(
    log: RunLog,
    stage: Stage,
    batches: Sequence[date],
    stage_fn: Callable[[], list[StageResult]],
    retry_policy: Retries,
) -> list[StageResult]:
    """Run ``stage_fn`` until it succeeds or retries are exhausted. Log each attempt per batch."""

    def run_attempt() -> list[StageResult]:
        start_time = time.monotonic()
        try:
            results = stage_fn()
        except Exception as error:
            message = str(error) or type(error).__name__
            failures = [
                StageResult(batch, message=message) for batch in batches or [None]
            ]
            log_attempt(log, stage, FAILED, failures, start_time)
            raise
        log_attempt(log, stage, SUCCESS, results, start_time)
        return results

    return retry_policy.run(run_attempt)


def log_attempt(
    log: RunLog,
    stage: Stage,
    status: str,
    results: list[StageResult],
    start_time: float,
) -> None:
    """Append an attempt to the run log. A logging failure never fails the stage."""
    if not results:
        return
    # Split the elapsed time evenly across batches that were processed together.
    seconds = round((time.monotonic() - start_time) / len(results), 2)
    ended_at = datetime.now()
    entries = [
        (
            ended_at,
            str(stage),
            status,
            r.rows_fetched,
            r.rows_loaded,
            r.message,
            seconds,
            r.batch,
        )
        for r in results
    ]
    logger.info("%s: %s for %d batch(es)", stage, status, len(results))
    try:
        log.append(entries)
    except Exception:
        logger.exception("Could not write the run log of %s", stage)
