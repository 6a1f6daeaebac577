"""Base class for streaming jobs that buffer records until their detection run is complete."""

from abc import abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from nightporter.functions.clock import duration, collect_timestamps, moment
from nightporter.functions.runs import first_covering_run
from nightporter.jobs.monitor import RunRange
from nightporter.operators.events import EVENT_COLUMNS
from nightporter.operators.sessions import assign_live_runs
from nightporter.plans.detection import Detection
from nightporter.sources.folders import Folder, OwnedFolder
from nightporter.sources.journal import Journal
from nightporter.sources.schemas import LOGIN_EVENT_SCHEMA, to_ddl, create_empty_df
from nightporter.sources.scratch import temporary_results
from nightporter.sources.tables import TableLayout, Partitioning
from nightporter.streaming.live_job import LiveJob

_RUN_EVENT_SCHEMA = {"run_time": "timestamp_ntz", **LOGIN_EVENT_SCHEMA}
# A pending row is either a run's event or a progress marker: the next run as of a record's arrival.
_PENDING_SCHEMA = _RUN_EVENT_SCHEMA | {"next_run": "timestamp_ntz"}
_MARK_SUCCESS_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
QUARANTINE_LAYOUT = TableLayout(
    _RUN_EVENT_SCHEMA, Partitioning.by_day("run_date", "run_time")
)


class FeedOutOfOrderError(RuntimeError):
    """Raised when records collected in time for a run reach the feed after the run was released."""


class RunJob(LiveJob):
    """A streaming job that reports each run in full once it is complete.

    A run covers the records collected up to its run time, so it is complete once a poll reads a
    later record of any type. If the feed is idle, :meth:`tick` advances the watermark instead.
    Records must be ordered by ``collected_at`` across polls; order within a poll doesn't matter.

    Micro-batches only buffer their events in files. The only other persisted state is the last
    released run. The watermark is not persisted, so a bad timestamp can only close the runs that
    are open at that moment. Late records for those runs go to the ``quarantine`` table, and the
    poll raises :class:`FeedOutOfOrderError` after finishing the rest of its work.
    """

    def __init__(self, detection: Detection, folder: str) -> None:
        super().__init__(detection, folder)
        self._pending_folder = Folder(self.inputs.spark, f"{folder}/pending")
        self._written: list[OwnedFolder] = []
        self._declared: datetime | None = None

    @abstractmethod
    def events(self, audit_log_df: DataFrame) -> DataFrame:
        """Return the parsed events that the job reports on."""

    @abstractmethod
    def release(self, events_df: DataFrame, runs: RunRange) -> None:
        """Report completed runs, given all their events with one row per record and ``run_time``.

        After an interruption the same runs are retried, possibly together with later ones.
        """

    def tick(self, watermark: datetime) -> None:
        self._declared = watermark

    def source(self) -> DataFrame:
        audit_log_df = self.inputs.stream("audit_log")
        just_before_collection = col("collected_at") - duration(timedelta.resolution)
        progress_df = audit_log_df.select(
            first_covering_run(just_before_collection, self.settings.schedule)
        ).toDF("next_run")
        run_events_df = assign_live_runs(self.events(audit_log_df), self.settings)
        return run_events_df.select("run_time", *EVENT_COLUMNS).unionByName(
            progress_df, True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._put_aside(batch_df, f"poll{self._journal().length}-batch{batch_id}")

    def catch_up(self) -> None:
        super().catch_up()
        with temporary_results(self.inputs.spark):
            self._release_finished_runs()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, batch_id)

    def _journal(self) -> Journal:
        return Journal(Folder(self.inputs.spark, f"{self.folder}/polls"))

    def _put_aside(self, df: DataFrame, prefix: str) -> OwnedFolder:
        self._written.append(
            folder := OwnedFolder(self._pending_folder, prefix=f"{prefix}-")
        )
        df.write.option(_MARK_SUCCESS_OPTION, True).parquet(folder.path, mode="append")
        return folder

    def _pending(self, journal: Journal) -> DataFrame:
        """Read the last poll's buffered rows, plus one successful attempt per later micro-batch."""
        markers = self._pending_folder.find(f"poll{journal.length}-*/_SUCCESS")
        attempt_by_batch = {
            marker.rpartition("-")[0]: marker.partition("/")[0] for marker in markers
        }
        dir_names = filter(
            None, [journal.last().get("held"), *attempt_by_batch.values()]
        )
        if paths := [f"{self._pending_folder.path}/{name}" for name in dir_names]:
            return self.inputs.spark.read.schema(to_ddl(_PENDING_SCHEMA)).parquet(
                *paths
            )
        return create_empty_df(self.inputs.spark, _PENDING_SCHEMA)

    def _end_poll(
        self, journal: Journal, last_released: datetime, open_events_df: DataFrame
    ) -> None:
        journal.add(
            released=last_released, held=self._put_aside(open_events_df, "held").name
        )
        *consumed_dirs, carryover_dir = self._written
        self._written, self._declared = [carryover_dir], None
        for folder in consumed_dirs:
            folder.remove()

    def _last_run_over(self, next_run: datetime | None) -> datetime:
        """Return the last completed run, by feed time (capped at the system clock) or a tick."""
        feed_time = min(next_run, datetime.now()) if next_run else datetime.min
        watermark = max(
            feed_time, self._declared or datetime.min + timedelta.resolution
        )
        return self.settings.schedule.last_run_until(watermark - timedelta.resolution)

    def _release_finished_runs(self) -> None:
        journal = self._journal()
        run_time = col("run_time")
        pending_df = self._pending(journal)
        (next_run,) = collect_timestamps(pending_df, F.max("next_run"))
        if next_run is None and self._declared is None:
            return
        last_completed = self._last_run_over(next_run)
        last_released = datetime.fromisoformat(
            journal.last().get("released", str(datetime.min))
        )
        is_late = run_time <= moment(last_released)
        is_open = run_time > moment(last_completed)
        completed_run_time = when(~is_late & ~is_open, run_time)
        first_run, last_run, first_late_run = collect_timestamps(
            pending_df,
            F.min(completed_run_time),
            F.max(completed_run_time),
            F.min(when(is_late, run_time)),
        )

        # An empty run only counts as released if it precedes a run with events or a tick covers it.
        if self._declared not in (None, datetime.max):
            last_run = max(last_run or last_released, self._last_run_over(None))
        if last_run and last_run > last_released:
            first_unreleased = last_released + self.settings.schedule.interval
            runs = RunRange(
                (
                    (first_run or last_run)
                    if last_released == datetime.min
                    else first_unreleased
                ),
                last_run,
            )
            self.release(
                pending_df.filter(completed_run_time.isNotNull()).select(
                    *_RUN_EVENT_SCHEMA
                ),
                runs,
            )
        if first_late_run:
            quarantine_table = self.table("quarantine", QUARANTINE_LAYOUT)
            quarantine_table.append_missing(
                pending_df.filter(is_late), lookup="record_id"
            )
        self._end_poll(
            journal, last_run or last_released, pending_df.filter(is_open & ~is_late)
        )
        if first_late_run:
            raise FeedOutOfOrderError(
                f"records of the run at {first_late_run} arrived after the run at {last_released} was released;"
                f" they are in {self.folder}/quarantine"
            )
