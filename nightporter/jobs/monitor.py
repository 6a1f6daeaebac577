"""The monitoring table shared by all modules, and the journal of completed runs.

Scheduled, live and catch-up runs all report here, and each run is reported exactly once. They may
see different records for the same run, so simply retrying an interrupted write is unsafe. Instead,
alerts are staged, their runs are *claimed*, and the staged files are then moved into the table. The
next job completes any interrupted move without having to read the shared table.
"""

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from nightporter.functions.clock import second_number, to_seconds
from nightporter.plans.detection import Detection
from nightporter.sources.folders import Folder, OwnedFolder
from nightporter.sources.journal import Journal
from nightporter.sources.schemas import ALERT_SCHEMA, RUN_DETAILS_SCHEMA
from nightporter.sources.tables import TableLayout, Table

# Other modules do not write the extra columns and do not need to read them.
MONITOR_EVENTS_LAYOUT = TableLayout(
    ALERT_SCHEMA | RUN_DETAILS_SCHEMA | {"done_by": "string", "run_second": "bigint"}
)
SCHEDULED = "scheduled"
LIVE = "live"
CATCH_UP = "catch_up"


class RunRange(NamedTuple):
    """The scheduled runs from ``first`` to ``last``, inclusive. Defaults to all runs."""

    first: datetime = datetime.min
    last: datetime = datetime.max


def _is_in_run_ranges(run_ranges: Iterable[RunRange]) -> Column:
    predicates = (
        "run_second >= {} AND run_second <= {}".format(*map(second_number, r))
        for r in run_ranges
    )
    return expr(" OR ".join(predicates) or "false")


class Monitor:
    """Single-writer alert sink. If two jobs report concurrently, one fails without side effects."""

    def __init__(
        self, detection: Detection, events_path: str, progress_path: str
    ) -> None:
        self.events = Table(detection.inputs.spark, events_path, MONITOR_EVENTS_LAYOUT)
        self._progress = Folder(detection.inputs.spark, progress_path)
        self._interval = detection.settings.schedule.interval

    def alerts(self, run_range: RunRange = RunRange()) -> DataFrame:
        """Read the alerts for ``run_range``, using file statistics to skip other runs' files."""
        return (
            self.events.read().filter(_is_in_run_ranges([run_range])).drop("run_second")
        )

    def unfinished(self, run_range: RunRange) -> list[RunRange]:
        """Return the subranges of ``run_range`` that no job has completed, in order."""
        gaps, gap_start = [], run_range.first
        for completed in self._finished(self.record()):
            if completed.last >= gap_start:
                if completed.first > gap_start:
                    gaps.append(
                        RunRange(
                            gap_start,
                            min(completed.first - self._interval, run_range.last),
                        )
                    )
                gap_start = completed.last + self._interval
        return [
            gap
            for gap in [*gaps, RunRange(gap_start, run_range.last)]
            if gap.first <= gap.last
        ]

    def report(
        self, alerts: DataFrame | None, run_ranges: Sequence[RunRange], done_by: str
    ) -> None:
        """Commit pending runs, publishing the alerts whose ``run_time`` is in ``run_ranges``."""
        self.write_alerts(alerts, run_ranges, done_by)
        self.record()

    def write_alerts(
        self, alerts: DataFrame | None, run_ranges: Sequence[RunRange], done_by: str
    ) -> None:
        """Stage the alerts, claim their runs and publish them: the first phase of :meth:`report`."""
        journal = self.record()
        completed = self._finished(journal)
        if any(
            new.first <= old.last and old.first <= new.last
            for new in run_ranges
            for old in completed
        ):
            raise RuntimeError("another job has finished some of these runs meanwhile")
        staging_dir = OwnedFolder(self._progress / "outbox")
        if alerts is not None:
            tagged_alerts = alerts.withColumns(
                {"done_by": lit(done_by), "run_second": to_seconds("run_time")}
            )
            Table(self.events.spark, staging_dir.path, MONITOR_EVENTS_LAYOUT).append(
                tagged_alerts.filter(_is_in_run_ranges(run_ranges))
            )
        journal.add(
            runs=self._fused([*completed, *run_ranges]), claimed_for=staging_dir.name
        )
        self._publish(staging_dir)
        staging_dir.remove()

    def record(self) -> Journal:
        """Finish publishing the alerts of any claimed runs, then mark those runs as completed."""
        journal = Journal(self._progress)
        if staging_name := (entry := journal.last()).get("claimed_for"):
            self._publish(self._progress / "outbox" / staging_name)
            journal.add(runs=entry["runs"])
        return journal

    def _publish(self, staging_dir: Folder) -> None:
        with ThreadPoolExecutor() as pool:
            moves = pool.map(
                lambda name: staging_dir.move(name, self.events.folder, name),
                staging_dir.find("part-*"),
            )
            list(moves)

    @staticmethod
    def _finished(journal: Journal) -> list[RunRange]:
        return [
            RunRange(*map(datetime.fromisoformat, bounds))
            for bounds in journal.last().get("runs", [])
        ]

    def _fused(self, run_ranges: Iterable[RunRange]) -> list[RunRange]:
        merged = []
        for run_range in sorted(run_ranges):
            if merged and run_range.first - merged[-1].last <= self._interval:
                run_range = RunRange(merged.pop().first, run_range.last)
            merged.append(run_range)
        return merged
