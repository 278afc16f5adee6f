"""Batch execution of loads, where a failure affects only its downstream loads."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from tierhouse.sources.audit import LoadFailed, LoadRun
from tierhouse.sources.warehouse import Warehouse


class Batch:
    """A set of loads that continues after failures and, if it has a label, can resume after an interruption.

    Progress is read from the audit log entries for the label. A load that finished but was interrupted
    before it was logged is rerun, which is safe because every load is idempotent.
    """

    def __init__(self, warehouse: Warehouse, label: str | None = None):
        self.warehouse = warehouse.in_batch(label) if label else warehouse
        runs = self.warehouse.audit.batch_runs()
        self._finished = {
            (run.process_name, run.source_object, run.target_object): run
            for run in runs
            if run.succeeded
        }
        self._stale: set[str] = set()

    def step(
        self,
        process: str,
        load_fn: Callable[
            ...,
            LoadRun,
        ],
        source: str,
        target: str,
        *load_args: Any,
        needs: Iterable[str] = (),
    ) -> LoadRun:
        """Run ``load_fn(warehouse, source, target, *load_args)`` unless it already succeeded or an input is stale.

        The load is cancelled if its source or any upstream table in ``needs`` failed to load,
        so that a resumed batch runs them in dependency order.
        """
        run = self._finished.get((process, source, target))
        if run:
            return run
        stale_inputs = [
            name for name in (source, *needs) if name.lower() in self._stale
        ]
        if stale_inputs:
            with self.warehouse.audit.record(process, source, target) as run:
                run.cancel(f"{', '.join(stale_inputs)} did not load")
        else:
            try:
                run = load_fn(self.warehouse, source, target, *load_args)
            except LoadFailed as exc:
                run = exc.run
        if not run.succeeded:
            self._stale.add(target.lower())
        return run

    def refuse(self, process: str, source: str, target: str, reason: str) -> LoadRun:
        """Record a failed run for a load that cannot be started."""

        def fail(warehouse: Warehouse, source: str, target: str) -> LoadRun:
            with warehouse.audit.record(process, source, target):
                raise ValueError(reason)

        return self.step(process, fail, source, target)


def require_success(runs: Iterable[LoadRun]) -> None:
    """Raise ``LoadFailed`` for the first run that failed or was cancelled."""
    for run in runs:
        if not run.succeeded:
            raise LoadFailed(run)
