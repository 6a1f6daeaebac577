"""Backtest a streaming job by replaying stored tables in arrival order."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from nightporter.functions.clock import moment
from nightporter.operators.instalments import split_by_time
from nightporter.plans.detection import Detection
from nightporter.streaming.live_job import LiveJob

Job = TypeVar("Job", bound=LiveJob)

_ARRIVAL_TIME_COLUMNS = {"audit_log": "collected_at", "attendance": "recorded_at"}


def replay(
    job_factory: Callable[[Detection, str], Job],
    detection: Detection,
    folder: str,
    deliveries: int = 2,
    until: datetime | None = None,
) -> Job:
    """Replay a job's feeds in ``deliveries`` batches, restarting the job for each batch.

    ``folder`` must be a new directory. The feeds are marked as ended after their last row, unless
    ``until`` is set, in which case the replay only advances to that time.
    """

    def split_feed(feed: str) -> list[DataFrame]:
        df = detection.inputs.read(feed)
        arrival_col = _ARRIVAL_TIME_COLUMNS[feed]
        if until:
            df = df.filter(isnull(arrival_col) | (col(arrival_col) <= moment(until)))
        return split_by_time(df, arrival_col, deliveries)

    input_paths = {
        feed: f"{folder}/inbox/{feed}" for feed in job_factory(detection, folder).feeds
    }
    replay_detection = replace(
        detection, inputs=detection.inputs.relocated(**input_paths)
    )
    for batch_number, batch_dfs in enumerate(
        zip(*map(split_feed, input_paths)), start=1
    ):
        for batch_df, input_path in zip(batch_dfs, input_paths.values()):
            batch_df.write.mode("append").parquet(input_path)
        job = job_factory(replay_detection, folder)
        if batch_number == deliveries:
            job.tick(until + timedelta.resolution if until else datetime.max)
        job.catch_up()
    return job
