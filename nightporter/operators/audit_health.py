"""Data quality checks for the audit feed, where missing data can be mistaken for inactivity."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    expr,
    inline,
    instr,
    lag,
    length,
    lit,
    lower,
    map_from_entries,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from nightporter.functions.clock import to_date, from_seconds, to_seconds, whole_seconds
from nightporter.functions.columns import evaluate_once, integer_divide
from nightporter.functions.jalali import jalali_year, jalali_year_start, to_jalali
from nightporter.functions.names import get_provider_name
from nightporter.functions.runs import count_covering_runs
from nightporter.operators import events
from nightporter.operators.events import AUDIT_EVENT_ID, AUDIT_LOG_NAME, LOGIN
from nightporter.operators.joins import skew_join
from nightporter.operators.roster import ACCOUNT_KEY
from nightporter.settings import DEFAULT_SETTINGS, Schedule, Settings

UNREADABLE_OUTCOMES = ("no_message", "malformed")


def classify_records(
    log: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per record, with its ``copies`` count and login parsing ``outcome``.

    Login fields are populated only when the outcome is ``login``. Only unparseable records keep
    their ``message``, so most of the text is never shuffled.
    """
    outcome = (
        when(~events.is_audit_record(settings.provider), "other_source")
        .when(coalesce("message", lit("")) == "", "no_message")
        .when(~events.mentions(LOGIN), "other_action")
        .when(events.is_event(LOGIN), "login")
        .otherwise("malformed")
    )
    is_login = col("outcome") == "login"
    records = (
        events.with_fields(events.with_normalized_text(log, settings))
        .select("*", evaluate_once(outcome=outcome))
        .select(
            "record_id",
            "time_created",
            "collected_at",
            "machine_name",
            "outcome",
            *[when(is_login, col(name)).alias(name) for name in events.NAMED_FIELDS],
            when(col("outcome").isin(*UNREADABLE_OUTCOMES), col("message")).alias(
                "message"
            ),
        )
    )
    return records.groupBy(*records.columns).agg(count("*").alias("copies"))


def compute_filter_funnel(
    log: DataFrame, roster: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the rows remaining after each detection filter, per day and machine."""
    stages = [
        "records",
        "scanned",
        "prefiltered",
        "parsed",
        "not_service",
        "candidates",
    ]
    stage_index = stages.index
    parsed_stage = when(
        events.is_service_login(settings.service_logins), stage_index("parsed")
    )
    stage = (
        when(events.is_event(LOGIN), parsed_stage.otherwise(stage_index("not_service")))
        .when(events.has_keys_in_order(LOGIN), stage_index("prefiltered"))
        .when(events.is_audit_record(settings.provider), stage_index("scanned"))
        .otherwise(stage_index("records"))
    )
    per_account = (
        events.with_fields(events.with_normalized_text(log, settings))
        .withColumns({"log_date": to_date("time_created"), "stage": stage})
        .groupBy("log_date", "machine_name", "stage", *ACCOUNT_KEY)
        .count()
    )
    is_candidate = (col("stage") == stage_index("not_service")) & col(
        "is_cleared"
    ).isNull()
    stage_counts = [
        F.sum(when(col("stage") >= index, col("count")).otherwise(0)).alias(name)
        for index, name in enumerate(stages)
    ]
    return (
        skew_join(
            per_account, roster.withColumn("is_cleared", lit(True)), ACCOUNT_KEY, "left"
        )
        .withColumn(
            "stage",
            when(is_candidate, stage_index("candidates")).otherwise(col("stage")),
        )
        .groupBy("log_date", "machine_name")
        .agg(*stage_counts)
    )


def _count_keys(records: DataFrame) -> DataFrame:
    """Count key occurrences using message signatures, which are short and have low cardinality.

    A signature lists a message's keys, with a trailing colon on those whose value is empty.
    """
    signature = regexp_extract_all(
        "message", lit(r"\n(\w++(?=:)(?::(?=\r*+(?:\n|\z)))?)")
    )
    per_signature = (
        records.select(
            "record_id", "provider_name", array_join(signature, " ").alias("outline")
        )
        .groupBy("provider_name", "outline")
        .agg(
            count_distinct("record_id").alias("messages"),
            F.min("record_id").alias("example"),
        )
        .withColumn("key", explode(split("outline", " ")))
        .filter(col("key") != "")
        .groupBy("provider_name", _field_name("key"), "example", "messages")
        .agg(
            count("*").alias("lines"), count_if(col("key").endswith(":")).alias("empty")
        )
    )
    return per_signature.groupBy("provider_name", "field_name").agg(
        expr("sum(messages) AS records"),
        expr("sum(if(lines > 1, messages, 0)) AS repeated_records"),
        expr("sum(empty * messages) AS empty_values"),
    )


def _count_distinct_values(records: DataFrame) -> DataFrame:
    """Count distinct values per key. Most lines repeat, so they are deduplicated before parsing."""
    value = replace(substr("line", instr("line", ":") + 1), lit("\r"))
    return (
        records.select(
            "provider_name", posexplode(split("message", "\n")).alias("n", "line")
        )
        .filter("n > 0 AND contains(line, ':')")
        .drop("n")
        .distinct()
        .select(
            "provider_name",
            evaluate_once(key=substring_index("line", ":", 1), value=value),
        )
        .filter(col("key").rlike(r"\A\w+\z"))
        .groupBy("provider_name", _field_name("key"))
        .agg(
            count_distinct(nullif("value", lit(""))).alias("distinct_values"),
            F.max(length("value")).alias("max_length"),
        )
    )


def _field_name(key: str) -> Column:
    return lower(substring_index(key, ":", 1)).alias("field_name")


def profile_message_fields(log: DataFrame) -> DataFrame:
    """Profile each provider's message keys: occurrences, repeats, and empty and distinct values.

    Messages are read twice, which is far cheaper than shuffling them to drop re-sent duplicates.
    """
    records = log.filter(col("windows_event_id") == AUDIT_EVENT_ID)
    return _count_keys(records).join(
        _count_distinct_values(records), ["provider_name", "field_name"]
    )


def find_ambiguous_logins(
    log: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find logins whose message has multiple values for a ``field`` used in detection.

    ``claims`` lists the values in order, including the one that detection uses.
    A client can inject line breaks into its input to spoof a login or host.
    """
    fields = [
        struct(
            lit(field).alias("field"),
            events.extract_field_values(field).alias("claims"),
        )
        for field in events.NAMED_FIELDS
    ]
    return (
        events.with_fields(events.with_normalized_text(log, settings))
        .filter(events.is_audit_record(settings.provider) & events.is_event(LOGIN))
        .withColumn("logon_time", whole_seconds("time_created"))
        .select(*events.EVENT_COLUMNS, "machine_name", inline(array(*fields)))
        .filter(size("claims") > 1)
        .distinct()
    )


def find_audit_gaps(
    log: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    threshold: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Find gaps longer than ``threshold`` between a machine's consecutive audit records.

    Such a gap can't fit inside a time bucket of that length, so only each bucket's first and last
    records need sorting, regardless of log volume.
    """
    threshold_seconds = int(threshold.total_seconds())
    event_seconds = to_seconds("time_created")
    buckets = (
        log.filter(events.is_audit_record(settings.provider))
        .groupBy(
            "machine_name",
            integer_divide(event_seconds, threshold_seconds).alias("slot"),
        )
        .agg(F.min(event_seconds).alias("resumed"), F.max(event_seconds).alias("last"))
    )
    gap_start = lag("last").over(Window.partitionBy("machine_name").orderBy("slot"))
    return (
        buckets.withColumn("paused", gap_start)
        .select(
            "machine_name",
            from_seconds(col("paused")).alias("gap_start"),
            from_seconds(col("resumed")).alias("gap_end"),
            expr("resumed - paused AS gap_seconds"),
        )
        .filter(col("gap_seconds") > threshold_seconds)
    )


def compute_audit_coverage(
    log: DataFrame, instances: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report detection coverage for each machine and provider in the inventory or the log."""
    machine = upper("machine_name").alias("machine_name")
    registered = instances.select(
        machine,
        get_provider_name("instance_name").alias("provider_name"),
        expr("true is_registered"),
    ).distinct()
    observed = (
        log.filter(col("log_name") == AUDIT_LOG_NAME)
        .filter(col("windows_event_id") == AUDIT_EVENT_ID)
        .filter(upper("provider_name").startswith("MSSQL"))
        .groupBy(machine, upper("provider_name").alias("provider_name"))
        .agg(
            count_distinct("record_id").alias("seen"),
            F.max("time_created").alias("last_seen"),
        )
    )
    status = (
        when(col("is_registered").isNull(), "unregistered")
        .when(col("seen").isNull(), "silent")
        .when(col("provider_name") != settings.provider.upper(), "unwatched")
        .otherwise("watched")
    )
    join_keys = ["machine_name", "provider_name"]
    return registered.join(observed, join_keys, "full").select(
        *join_keys,
        status.alias("status"),
        zeroifnull("seen").alias("records"),
        "last_seen",
    )


def late_login_loss(
    logins: DataFrame, schedule: Schedule, lookbacks: Sequence[int] = (5, 10, 30)
) -> DataFrame:
    """Count logins covered by zero, one or multiple runs, per instance and lookback in minutes."""
    lookback = col("lookback_minutes")
    run_count = count_covering_runs(
        "logon_time", "collected_at", schedule.interval_minutes, lookback
    )
    return (
        logins.withColumn("lookback_minutes", explode(lit(list(lookbacks))))
        .withColumn("runs", run_count)
        .groupBy("instance", "lookback_minutes")
        .agg(
            count("*").alias("logins"),
            count_if(col("runs") == 0).alias("missed"),
            count_if(col("runs") == 1).alias("seen_once"),
            count_if(col("runs") > 1).alias("seen_again"),
        )
    )


def batch_sizes(batches: DataFrame) -> DataFrame:
    """Per batch and machine, count all rows and those not from the latest row's instance."""
    batch_key = ["batch_time", "machine_name"]
    per_instance = batches.groupBy(*batch_key, "instance").agg(
        count("*").alias("size"),
        F.max(struct("time_created", "record_id")).alias("age"),
    )
    latest = F.max(struct("age", "instance", "size"))
    return per_instance.groupBy(*batch_key).agg(
        F.sum("size").alias("records"),
        count("*").alias("instances"),
        latest["instance"].alias("newest_instance"),
        (F.sum("size") - latest["size"]).alias("other_instance_records"),
    )


def get_latest_logins(logins: DataFrame) -> DataFrame:
    """Return the latest login and its instance for each machine."""
    latest = F.max(struct("time_created", "record_id", "instance")).alias("newest")
    return logins.groupBy("machine_name").agg(latest).select("machine_name", "newest.*")


def count_records_per_day(log: DataFrame) -> DataFrame:
    """Count records for every day of each Jalali year in the log, with dates in both calendars."""
    per_day = log.groupBy(to_date("time_created").alias("day")).count()
    per_year = per_day.groupBy(jalali_year("day").alias("year")).agg(
        map_from_entries(collect_list(struct("day", "count"))).alias("counts")
    )
    year, day = col("year"), col("gregorian_date")
    days = sequence(jalali_year_start(year), date_sub(jalali_year_start(year + 1), 1))
    return per_year.withColumn("gregorian_date", explode(days)).select(
        day,
        to_jalali(day).alias("jalali_date"),
        zeroifnull(try_element_at("counts", day)).alias("records"),
    )
