"""The command line: ``python -m nightporter JOB ...``, or the same through ``spark-submit``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import SparkSession

from nightporter.jobs import alerting, ingest, summaries
from nightporter.jobs.catch_up import CatchUpJob
from nightporter.jobs.evidence import write_evidence
from nightporter.jobs.landing import LandedLog
from nightporter.jobs.logon_store import LogonStore, archive_logons
from nightporter.jobs.monitor import Monitor
from nightporter.jobs.principal_catalog import PrincipalCatalog, write_history
from nightporter.models.anomalies import anomaly_scores
from nightporter.models.rhythms import cluster_logins
from nightporter.models.triage import triage
from nightporter.plans.detection import Detection
from nightporter.queries.index import all_queries
from nightporter.session import build_session
from nightporter.settings import DEFAULT_SETTINGS, END_OF_DAY, Schedule, Settings
from nightporter.sources.inputs import Inputs, Source
from nightporter.sources.tables import DEFAULT_BUCKETS
from nightporter.streaming.alerts import LiveDetection, SmsThrottle
from nightporter.streaming.attendance import LivePresence, UnbadgedLogins
from nightporter.streaming.connections import AdminConnections
from nightporter.streaming.logins import ActivitySessions, CandidateLogins, NewClients
from nightporter.streaming.sprays import FailedLoginSprays

Arguments = argparse.Namespace

_STREAMING_JOBS = {
    "alerts": LiveDetection,
    "sms": SmsThrottle,
    "sprays": FailedLoginSprays,
    "candidates": CandidateLogins,
    "new-clients": NewClients,
    "activity": ActivitySessions,
    "connections": AdminConnections,
    "presence": LivePresence,
    "unbadged": UnbadgedLogins,
}
_SETTING_FLAGS = ("strip_carriage_returns", "count_once", "alert_on_absence")
_FILE_FORMATS = ("parquet", "orc", "csv", "json")


def _run(detection: Detection, args: Arguments) -> None:
    """Perform one scheduled run, by default the one that is due now."""
    run_time = args.at or detection.settings.schedule.last_run_until(datetime.now())
    monitor = Monitor(detection, args.events, args.progress)
    alerting.execute_scheduled_run(detection, run_time, args.store, monitor)


def _replay(detection: Detection, args: Arguments) -> None:
    """Write the alerts of every scheduled run over the whole log."""
    alerting.replay_schedule(detection, args.alerts, args.alerts_format)


def _daily(detection: Detection, args: Arguments) -> None:
    """Write or rewrite the daily report of one day, or of all."""
    alerting.write_daily_report(detection, args.alerts, args.day, args.alerts_format)


def _analyze(detection: Detection, args: Arguments) -> None:
    """Append the alerts on whatever logon_records holds."""
    alerting.analyze_store(
        detection, args.alerts, args.now or END_OF_DAY, args.alerts_format
    )


def _catch_up(detection: Detection, args: Arguments) -> None:
    """Perform the runs that no other job has finished."""
    monitor = Monitor(detection, args.events, args.progress)
    CatchUpJob(detection, monitor).run(args.until or datetime.now())


def _land(detection: Detection, args: Arguments) -> None:
    """Add deliveries of the raw log to a table kept by date and hour."""
    LandedLog(detection.inputs.spark, args.landed).land(detection.log())


def _evidence(detection: Detection, args: Arguments) -> None:
    """Write the raw records behind every suspicious daily session."""
    write_evidence(detection, args.evidence)


def _roster(detection: Detection, args: Arguments) -> None:
    """Write the logins known not to be sysadmin under a new path."""
    detection.named_roster().write.parquet(args.roster)


def _archive(detection: Detection, args: Arguments) -> None:
    """Append every run's batch of possible sysadmin logins to a store."""
    archive_logons(detection, args.store)


def _purge(detection: Detection, args: Arguments) -> None:
    """Keep only each instance's newest batch in the logon store."""
    LogonStore(detection.inputs.spark, args.store).purge()


def _ingest_log(detection: Detection, args: Arguments) -> None:
    """Write typed logins, and quarantine the audit records that can't be read."""
    ingest.ingest_audit_log(detection, args.logins, args.quarantine)


def _ingest_attendance(detection: Detection, args: Arguments) -> None:
    """Write the usable clock punches, and quarantine the others."""
    ingest.validate_attendance(detection.inputs, args.punches, args.quarantine)


def _catalog(detection: Detection, args: Arguments) -> None:
    """Merge the changes of principals into the central catalog, and rebuild its history."""
    catalog = PrincipalCatalog(detection.inputs.spark, args.catalog, args.buckets)
    catalog.load(detection.inputs.read("server_principals"))
    catalog.apply(detection.inputs.read("principal_changes"))
    write_history(detection.inputs, args.history)


def _summarize(detection: Detection, args: Arguments) -> None:
    """Merge the outstanding deliveries, by default up to yesterday's, into the login summary."""
    last = args.day or date.today() - timedelta(days=1)
    summaries.LoginSummary(detection, args.summary, args.progress).run(last)


def _sketch(detection: Detection, args: Arguments) -> None:
    """Store sketches of the distinct logins and clients per instance and day."""
    summaries.write_name_sketches(detection, args.sketches)


def _learn(detection: Detection, args: Arguments) -> None:
    """Train the models on the days before a day, by default today, and score from then on."""
    cutoff = args.day or date.today()
    folder = args.models
    triage(detection, cutoff, f"{folder}/triage").write.parquet(
        f"{folder}/triage/scores"
    )
    anomalies = anomaly_scores(detection, cutoff, f"{folder}/anomalies/baseline")
    anomalies.write.parquet(f"{folder}/anomalies/scores")
    rhythms = cluster_logins(detection.distinct_logins(), f"{folder}/rhythms/groups")
    rhythms.write.parquet(f"{folder}/rhythms/logins")


def _stream(detection: Detection, args: Arguments) -> None:
    """Follow the feeds with a streaming job."""
    if not (args.events or args.progress):
        job = _STREAMING_JOBS[args.job](detection, args.folder)
    elif args.events and args.progress and args.job == "alerts":
        job = LiveDetection(
            detection, args.folder, Monitor(detection, args.events, args.progress)
        )
    else:
        raise SystemExit(
            "--events and --progress go together, and only with the job alerts"
        )
    if args.once:
        job.catch_up()
    else:
        job.follow(None if args.patience is None else timedelta(seconds=args.patience))


def _query(args: Arguments) -> None:
    """Show or save the result of a ready-made query; without a name, list them."""
    if not args.name:
        for name, query in sorted(all_queries().items()):
            print(f"{name:30} {_get_doc_summary(query)}")
        return
    result = all_queries()[args.name](_get_or_create_session(args), args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _get_doc_summary(function) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_job_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument_group("inputs and settings").add_argument
    add("--local", type=int, metavar="CORES", help="run on this machine")
    add("--data", metavar="FOLDER", help="holds the input tables as NAME.parquet")
    add(
        "--table",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="an input kept elsewhere",
    )
    add(
        "--format",
        action="append",
        default=[],
        metavar="NAME=FORMAT",
        help="if not Parquet",
    )
    add(
        "--option",
        action="append",
        default=[],
        metavar="NAME.KEY=VALUE",
        help="for its reader",
    )
    add(
        "--ingested-logins",
        metavar="PATH",
        help="take the logins from what ingest-log wrote",
    )
    add("--provider", default=DEFAULT_SETTINGS.provider)
    add(
        "--service-logins", default=DEFAULT_SETTINGS.service_logins, metavar="LOGIN,..."
    )
    add("--domain", default=DEFAULT_SETTINGS.domain)
    add("--port", type=int, default=DEFAULT_SETTINGS.port)
    add(
        "--interval",
        type=int,
        default=DEFAULT_SETTINGS.schedule.interval_minutes,
        metavar="MINUTES",
    )
    add(
        "--lookback",
        type=int,
        default=DEFAULT_SETTINGS.schedule.lookback_minutes,
        metavar="MINUTES",
    )
    for option in _SETTING_FLAGS:
        add(f"--{option.replace('_', '-')}", action="store_true")
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nightporter", description="Audit sysadmin logins."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def job(name: str, perform, *outputs: str, **times) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, parents=[_build_job_options_parser()], help=_get_doc_summary(perform)
        )
        command.set_defaults(perform=lambda args: perform(_build_detection(args), args))
        for output in outputs:
            command.add_argument(f"--{output}", required=True, metavar="PATH")
        if "alerts" in outputs:
            command.add_argument(
                "--alerts-format", choices=_FILE_FORMATS, default="parquet"
            )
        for option, kind in times.items():
            command.add_argument(
                f"--{option}", type=kind.fromisoformat, metavar=kind.__name__
            )
        return command

    job("run", _run, "store", "events", "progress", at=datetime)
    job("replay", _replay, "alerts")
    job("daily", _daily, "alerts", day=date)
    job("analyze", _analyze, "alerts", now=time)
    job("catch-up", _catch_up, "events", "progress", until=datetime)
    job("land", _land, "landed")
    job("evidence", _evidence, "evidence")
    job("roster", _roster, "roster")
    job("archive", _archive, "store")
    job("purge", _purge, "store")
    job("ingest-log", _ingest_log, "logins", "quarantine")
    job("ingest-attendance", _ingest_attendance, "punches", "quarantine")
    catalog = job("catalog", _catalog, "catalog", "history")
    catalog.add_argument("--buckets", type=int, default=DEFAULT_BUCKETS)
    job("summarize", _summarize, "summary", "progress", day=date)
    job("sketch", _sketch, "sketches")
    job("learn", _learn, "models", day=date)
    stream = job("stream", _stream, "folder")
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("--events", metavar="PATH", help="the shared monitoring table")
    stream.add_argument(
        "--progress", metavar="PATH", help="the shared record of finished runs"
    )
    stream.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    stream.add_argument(
        "--patience",
        type=int,
        metavar="SECONDS",
        help="if the feed is silent, finish a run this long after its time",
    )

    query = commands.add_parser("query", help=_get_doc_summary(_query))
    query.set_defaults(perform=_query)
    query.add_argument("name", nargs="?", choices=all_queries(), metavar="NAME")
    query.add_argument("--local", type=int, metavar="CORES")
    query.add_argument("--data", default=".", metavar="FOLDER")
    query.add_argument("--out", metavar="PATH")
    return parser


def _get_or_create_session(args: Arguments) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.local)


def _resolve_sources(args: Arguments) -> dict[str, Source]:
    """The inputs with a place, format or option of their own. Files default to NAME.FORMAT."""
    paths, formats, options = (
        dict(pair.split("=", 1) for pair in pairs)
        for pairs in (args.table, args.format, args.option)
    )

    def source(name: str) -> Source:
        kind = formats.get(name, "parquet")
        prefix = f"{name}."
        usual_path = f"{args.data}/{name}.{kind}" if kind in _FILE_FORMATS else None
        own = {
            key.removeprefix(prefix): v
            for key, v in options.items()
            if key.startswith(prefix)
        }
        return Source(paths.get(name, usual_path), kind, own)

    names = {*paths, *formats, *(key.partition(".")[0] for key in options)}
    return {name: source(name) for name in names}


def _build_detection(args: Arguments) -> Detection:
    settings = Settings(
        provider=args.provider,
        service_logins=args.service_logins,
        domain=args.domain,
        port=args.port,
        schedule=Schedule(args.interval, args.lookback),
        **{option: getattr(args, option) for option in _SETTING_FLAGS},
    )
    inputs = Inputs(_get_or_create_session(args), args.data, **_resolve_sources(args))
    return Detection(inputs, settings, ingested_logins=args.ingested_logins)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.perform(args)
