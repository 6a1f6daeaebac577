"""Parse raw event records into typed login, failed login and logout events.

An audit message is a series of ``key:value`` lines. Only line feeds end a line, the first line is
never a field, and a line with an empty value is treated as missing. Some values are
client-controlled and can inject extra lines, so precedence among duplicate keys matters:

* the client is the last ``host_name``;
* the instance is the last ``server_instance_name`` before that;
* the login is the first ``server_principal_name`` (the last of them if several are consecutive),
  which must come before the instance.

The message is upper-cased once and then split on each key in turn. Every search is for a literal
string, so parsing is linear in the message length even for adversarial input.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    col,
    element_at,
    explode,
    get,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    substring_index,
    upper,
    when,
)

from nightporter.functions.clock import whole_seconds
from nightporter.functions.columns import evaluate_once, reusable
from nightporter.settings import DEFAULT_SETTINGS, Settings

# Log name, event ID and action codes of the database server's audit records.
AUDIT_LOG_NAME = "Application"
AUDIT_EVENT_ID = 33205
LOGIN = "LGIS"
FAILED_LOGIN = "LGIF"
LOGOUT = "LGO"

# Upper-cased keys of the message fields to parse.
_ACTION_KEY = "ACTION_ID:"
_PRINCIPAL_NAME_KEY = "SERVER_PRINCIPAL_NAME:"
_INSTANCE_NAME_KEY = "SERVER_INSTANCE_NAME:"
_HOST_NAME_KEY = "HOST_NAME:"
_CONNECTION_ID_KEY = "CONNECTION_ID:"

NAMED_FIELDS = {
    "login": _PRINCIPAL_NAME_KEY,
    "instance": _INSTANCE_NAME_KEY,
    "client": _HOST_NAME_KEY,
}
EVENT_COLUMNS = ("record_id", "logon_time", *NAMED_FIELDS)


@reusable
def is_audit_record(provider: str) -> Column:
    """Check whether a log row is an audit record from the provider. Supports predicate pushdown."""
    return (
        (col("log_name") == AUDIT_LOG_NAME)
        & (col("provider_name") == provider)
        & (col("windows_event_id") == AUDIT_EVENT_ID)
    )


def is_service_login(service_logins: str) -> Column:
    """Check whether ``login`` is in a comma-separated list, ignoring the list's case."""
    return col("login").isin(service_logins.upper().split(","))


def with_normalized_text(
    log: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``text``, the upper-cased message used for parsing. It is null for non-audit records."""
    text = upper("message")
    if settings.strip_carriage_returns:
        text = replace(text, lit("\r"))
    return log.select(
        "*", evaluate_once(text=when(is_audit_record(settings.provider), text))
    )


def mentions(action: str) -> Column:
    """Check whether ``text`` contains the action anywhere."""
    return col("text").contains(_ACTION_KEY + action)


def has_keys_in_order(action: str) -> Column:
    """Check whether ``text`` contains the action followed by the three keys, even as substrings."""
    remainder = col("text")
    for literal in (_ACTION_KEY + action, _PRINCIPAL_NAME_KEY, _INSTANCE_NAME_KEY):
        remainder = get(split(remainder, literal, 2), 1)
    return remainder.contains(_HOST_NAME_KEY)


def _field_start_pattern(key: str) -> str:
    return rf"\n{key}(?=[^\n])"


def _last_value(parts: Column) -> Column:
    """Return the value after the last delimiter, or null if the split found no delimiter."""
    return when(array_size(parts) > 1, substring_index(element_at(parts, -1), "\n", 1))


def with_fields(records: DataFrame) -> DataFrame:
    """Add the fields of ``text``; ``login``, ``instance`` and ``client`` are all set or all null.

    ``preamble`` is the text before the login line.
    """
    principal_pattern = _field_start_pattern(_PRINCIPAL_NAME_KEY)
    login_parts, host_parts, instance_parts = map(
        col, ("_at_login", "_at_hosts", "_at_instances")
    )
    before_client = array_join(
        F.slice(host_parts, 1, array_size(host_parts) - 1), f"\n{_HOST_NAME_KEY}"
    )
    splits = {
        "_at_login": split(
            "text", rf"{principal_pattern}(?:[^\n]++{principal_pattern})*+", 2
        ),
        "_at_hosts": split(get(login_parts, 1), _field_start_pattern(_HOST_NAME_KEY)),
        "_at_instances": split(before_client, _field_start_pattern(_INSTANCE_NAME_KEY)),
    }
    for name, parts in splits.items():
        records = records.select("*", evaluate_once(**{name: parts}))
    is_complete = array_size(instance_parts) > 1
    fields = {
        "preamble": get(login_parts, 0),
        "login": when(is_complete, _last_value(login_parts)),
        "instance": _last_value(instance_parts),
        "client": when(is_complete, _last_value(host_parts)),
        "connection_id": _last_value(
            split("text", _field_start_pattern(_CONNECTION_ID_KEY))
        ),
    }
    return records.withColumns(fields).drop(*splits)


def extract_field_values(field: str) -> Column:
    """Extract the distinct ``login``, ``instance`` or ``client`` values from ``text``."""
    values = regexp_extract_all("text", lit(rf"\n{NAMED_FIELDS[field]}([^\n]+)"))
    return sort_array(array_distinct(values))


@reusable
def is_event(action: str) -> Column:
    """Check whether a row from :func:`with_fields` is a parseable record of the action.

    The action almost always precedes the login line, which avoids searching for the keys again.
    """
    keys_in_order = col("preamble").contains(_ACTION_KEY + action) | has_keys_in_order(
        action
    )
    return col("instance").isNotNull() & keys_in_order


def parse_events(
    log: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    actions: Sequence[str] = (LOGIN,),
) -> DataFrame:
    """Return one row per parseable audit record and reported action. Supports streaming input.

    Adds ``action``, ``logon_time`` (in whole seconds), ``login``, ``instance``, ``client`` and
    ``connection_id``, and drops ``message``. Values are upper-cased but never trimmed.
    """
    records = with_normalized_text(
        log.filter(is_audit_record(settings.provider)), settings
    )
    records = with_fields(records.filter(reduce(or_, map(mentions, actions))))
    matched_actions = array(*[when(is_event(action), action) for action in actions])
    return (
        records.withColumn("action", explode(matched_actions))
        .filter(col("action").isNotNull())
        .withColumn("logon_time", whole_seconds("time_created"))
        .drop("message", "text", "preamble")
    )


def deduplicate_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop redelivered records, which are exact duplicates."""
    return events.select(*EVENT_COLUMNS, *extra_columns).distinct()
