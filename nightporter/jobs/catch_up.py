"""Backfill missed runs before, between and after the completed ones."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import functions as F

from nightporter.functions.clock import collect_timestamps
from nightporter.functions.runs import first_covering_run, last_covering_run
from nightporter.jobs.monitor import CATCH_UP, Monitor, RunRange
from nightporter.plans.detection import Detection


class CatchUpJob:
    """Backfills all pending runs in one pass, reading only the log time ranges they cover."""

    def __init__(self, detection: Detection, monitor: Monitor) -> None:
        self.detection = detection
        self.monitor = monitor

    def run(self, until: datetime | None = None) -> list[RunRange]:
        """Execute the pending runs and return their ranges."""
        if pending_runs := self.outstanding(until):
            self.write_alerts(pending_runs)
            self.monitor.record()
        return pending_runs

    def outstanding(self, until: datetime | None = None) -> list[RunRange]:
        """Return pending run ranges, clipped to the first and last pending runs with log data.

        If the log is still growing, pass the current time as ``until`` to defer runs whose windows
        are still open.
        """
        schedule = self.detection.settings.schedule
        gaps = self.monitor.unfinished(
            RunRange(last=schedule.last_run_until(until or datetime.max))
        )
        first_run, last_run = collect_timestamps(
            self._covered_by(gaps).log(),
            first_covering_run(F.min("time_created"), schedule),
            last_covering_run(F.max("time_created"), schedule),
        )
        clipped_gaps = [
            RunRange(max(gap.first, first_run), min(gap.last, last_run))
            for gap in gaps
            if first_run
        ]
        return [
            run_range for run_range in clipped_gaps if run_range.first <= run_range.last
        ]

    def write_alerts(self, run_ranges: Sequence[RunRange]) -> None:
        self.monitor.write_alerts(
            self._covered_by(run_ranges).run_alerts(), run_ranges, CATCH_UP
        )

    def _covered_by(self, run_ranges: Sequence[RunRange]) -> Detection:
        lookback = self.detection.settings.schedule.lookback
        return self.detection.during(
            (None if first == datetime.min else first - lookback, last)
            for first, last in run_ranges
        )
