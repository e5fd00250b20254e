"""Fault injection for the worst-case load failure: between the incident and count writes."""

from contextlib import suppress
from datetime import date

from blotter.errors import RunAbortedError
from blotter.etl.loader import Loader
from blotter.etl.run_log import StageResult
from blotter.sources.lake import Lake
from blotter.sources.table import VersionedTable


class _FaultInjectingLoader(Loader):
    def _store_counts(
        self, silver: VersionedTable, batches: list[date]
    ) -> list[StageResult]:
        raise RunAbortedError(
            "Stopped after storing the incidents and before storing the counts"
        )


def simulate_interrupted_load(lake: Lake) -> list[date]:
    """Load every landed batch, but abort before writing the latest batch's counts.

    Returns the batch dates. The abort is logged as a failed attempt; use ``Loader.catch_up`` to
    recover.
    """
    loader = Loader(lake)
    batches = [result.batch for result in loader.transform()]
    loader.load_incidents(batches)
    loader.load_counts(batches[:-1])
    with suppress(RunAbortedError):
        _FaultInjectingLoader(lake).load_counts(batches[-1:])
    return batches
