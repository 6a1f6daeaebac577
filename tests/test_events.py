"""Tests for audit message parsing. Messages are synthetic, and many are deliberately malformed."""

import random
import re

import pytest

from nightporter import Settings
from nightporter.operators.events import FAILED_LOGIN, LOGIN, parse_events
from nightporter.sources.schemas import INPUT_SCHEMAS
from tests.support import at, to_multiset, create_df, message, record, collect_rows

A = "x\naction_id:LGIS"
P = "\nserver_principal_name:"
N = "\nserver_instance_name:"
H = "\nhost_name:"

MESSAGES = {
    "plain": (f"{A}{P}ann{N}db{H}ws", ("ANN", "DB", "WS")),
    "keys in any case": (f"{A}{P}é{N}db{H}пк".title(), ("É", "DB", "ПК")),
    "carriage returns stay": (f"{A}\r{P}ann\r{N}db\r{H}\r", ("ANN\r", "DB\r", "\r")),
    "blanks and quotes stay": (f"{A}{P} a'; --{N}db{H}ws ", (" A'; --", "DB", "WS ")),
    "last host": (f"{A}{P}ann{N}db{H}ws{H}other{H}", ("ANN", "DB", "OTHER")),
    "last instance before the host": (
        f"{A}{P}ann{N}a{N}b{N}{H}ws{N}c",
        ("ANN", "B", "WS"),
    ),
    "last of the first series": (f"{A}{P}{P}a{P}b\n{P}c{N}db{H}ws", ("B", "DB", "WS")),
    "action after the login": (f"x{P}ann{N}db{H}ws\n{A}{P}{N}{H}", ("ANN", "DB", "WS")),
    "two million characters": (
        f"{A}{P}ann\n{'y' * 2_000_000}{N}db{H}ws",
        ("ANN", "DB", "WS"),
    ),
    "endless series": (A + f"{P}a" * 50_000 + f"{N}db{H}ws", ("A", "DB", "WS")),
    "endless instances without a host": (f"{A}{P}a" + f"{N}db" * 50_000 + H, None),
    "empty login": (f"{A}{P}{N}db{H}ws", None),
    "key that only ends alike": (f"{A}\nsession_{P[1:]}ann{N}db{H}ws", None),
    "key in the first line": (f"action_id:LGIS {P[1:]}ann{N}db{H}ws", None),
    "login after the instance": (f"{A}{P}{N}db{P}ann{H}ws", None),
    "action after the keys": (f"x{P}ann{N}db{H}ws\n{A}", None),
    "underscore is no wildcard": (f"x\naction-id:LGIS{P}ann{N}db{H}ws", None),
    "no message": (None, None),
}


def create_log_df(spark, messages):
    rows = [
        record(at("09:00"), text=text, record_id=n)
        for n, text in enumerate(messages, start=1)
    ]
    return create_df(spark, rows, **INPUT_SCHEMAS["audit_log"])


def parse_fields(spark, messages):
    events = collect_rows(
        parse_events(create_log_df(spark, messages)),
        "record_id",
        "login",
        "instance",
        "client",
    )
    fields_by_id = {row[0]: row[1:] for row in events}
    return [fields_by_id.get(record_id) for record_id in range(1, len(messages) + 1)]


@pytest.fixture(scope="module")
def parsed(spark):
    return dict(
        zip(MESSAGES, parse_fields(spark, [text for text, _ in MESSAGES.values()]))
    )


@pytest.mark.parametrize("case", MESSAGES)
def test_parses_message_fields(parsed, case):
    assert parsed[case] == MESSAGES[case][1]


def parse_line_by_line(text):
    if not re.search(f"(?is)action_id:LGIS.*{P[1:]}.*{N[1:]}.*{H[1:]}", text):
        return None
    lines = [line.partition(":") for line in text.upper().split("\n")]

    def find_line_indices(key):
        field = key.strip("\n:").upper()
        return [
            n
            for n, (name, _, value) in enumerate(lines)
            if n and value and name == field
        ]

    host_idx = max(find_line_indices(H), default=0)
    instance_idx = max((n for n in find_line_indices(N) if n < host_idx), default=0)
    login_idx = min(find_line_indices(P), default=len(lines))
    while login_idx + 1 in find_line_indices(P):
        login_idx += 1
    return (
        (lines[login_idx][2], lines[instance_idx][2], lines[host_idx][2])
        if login_idx < instance_idx
        else None
    )


def test_random_messages_match_reference_parser(spark):
    rng = random.Random(5)
    tokens = [A, P, N, H, "\n", "\r", ":", P[1:], N[1:], H[1:]]
    tokens += [f"{key}v{n}" for key in (P, N, H) for n in range(3)] + [A]
    messages = ["".join(rng.choices(tokens, k=rng.randint(3, 25))) for _ in range(5000)]
    expected = [parse_line_by_line(text) for text in messages]
    assert sum(fields is not None for fields in expected) > 1000
    assert parse_fields(spark, messages) == expected


def test_record_yields_one_event_per_matching_action(spark):
    log = create_log_df(
        spark, [message(action="LGIF"), message(action="LGIF action_id:LGIS")]
    )
    events = parse_events(log, actions=[LOGIN, FAILED_LOGIN])
    assert collect_rows(events, "record_id", "action") == to_multiset(
        [(1, "LGIF"), (2, "LGIF"), (2, "LGIS")]
    )


def test_carriage_returns_can_be_stripped(spark):
    log = create_log_df(spark, [message().replace("\n", "\r\n")])
    events = parse_events(log, Settings(strip_carriage_returns=True))
    assert collect_rows(events, "login", "client") == to_multiset([("ANN", "WS1")])


def test_logon_time_is_truncated_to_seconds_during_dst_transition(spark):
    log = create_df(
        spark, [record(at("02:30:01.999999", day=9))], **INPUT_SCHEMAS["audit_log"]
    )
    assert collect_rows(parse_events(log), "logon_time") == to_multiset(
        [(at("02:30:01", day=9),)]
    )
