"""Per-fleet settings: the run schedule, monitored event provider and detection options."""

from dataclasses import dataclass
from datetime import datetime, time, timedelta

MINUTES_PER_DAY = 24 * 60
END_OF_DAY = time(23, 59, 59)


@dataclass(frozen=True)
class Schedule:
    """A fixed-interval run schedule, aligned to midnight.

    The run at time R covers logins in the half-open window ``[R - lookback, R)``.
    A lookback longer than the interval lets a later run pick up slightly late records.
    """

    interval_minutes: int = 4
    lookback_minutes: int = 5

    def __post_init__(self) -> None:
        if self.interval_minutes < 1 or MINUTES_PER_DAY % self.interval_minutes:
            raise ValueError("the run interval must divide a day into whole minutes")
        if self.lookback_minutes < self.interval_minutes:
            raise ValueError(
                "a lookback shorter than the run interval would skip logins"
            )

    @property
    def interval(self) -> timedelta:
        return timedelta(minutes=self.interval_minutes)

    @property
    def lookback(self) -> timedelta:
        return timedelta(minutes=self.lookback_minutes)

    def last_run_until(self, now: datetime) -> datetime:
        """Return the latest run time at or before ``now``."""
        return now - (now - datetime.min) % self.interval


@dataclass(frozen=True)
class Settings:
    """Detection parameters.

    Attributes:
        provider: the event provider whose audit records are read.
        service_logins: comma-separated logins excluded from alerting (case-insensitive).
        domain: DNS suffix of canonical instance names.
        port: TCP port of canonical instance names.
        schedule: the run interval and lookback window.
        strip_carriage_returns: drop carriage returns before parsing, so that CRLF line endings
            don't prevent known names from matching.
        count_once: deduplicate re-sent records, count each only in the first run that covers it,
            and emit at most one alert per session.
        alert_on_absence: also alert on known administrators who never clocked in that day.
    """

    provider: str = "MSSQL$NODE"
    service_logins: str = r"CORP\svc_sql,CORP\svc_agent"
    domain: str = "CORP.EXAMPLE"
    port: int = 1433
    schedule: Schedule = Schedule()
    strip_carriage_returns: bool = False
    count_once: bool = False
    alert_on_absence: bool = False


DEFAULT_SETTINGS = Settings()
