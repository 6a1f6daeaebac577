"""Generate a small random fleet dataset with a high rate of edge cases.

All data is synthetic, and much of it is deliberately corrupted. Low-cardinality names and
coarse-grained timestamps make ties, boundary values, name collisions and cycles frequent.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import message

SERVERS = [
    "db1\\NODE",
    "DB1\\node",
    "db2\\NODE",
    "db3",
    "db4\\NODE",
    "db5\\NODE",
    "d'b/6=%",
]
PEOPLE = [
    f"corp\\{name}"
    for name in ("ann", "bo'b", "cé", "dan", "eve", "fay", "гus", "hal ")
]
LOGINS = ["corp\\hot", *PEOPLE, "CORP\\svc_sql", "ws1", "g2"]
GROUPS = [f"g{number}" for number in range(7)]
CLIENTS = [
    "ws1",
    "ws2",
    "ws3",
    "WS12-lt",
    "db1",
    "db2",
    "db3",
    "a\\b",
    "50%_[x]",
    "پ😀",
    "ws1 ",
]
PATTERNS = [
    *(
        "ws1",
        "WS%",
        "%1%",
        "ws_",
        "ws[12]",
        "[^w]b_",
        "[a-d]B[3-1]",
        "d[b-]%",
        "a\\b",
        "50[%]%",
    ),
    *(
        "__",
        "%",
        "%%",
        "",
        None,
        "ws[1",
        "ws[]",
        "[^]",
        "%[[]x]",
        "w%1%t",
        "ws1 ",
        ".*",
    ),
]
# Covers both sides of the Jalali new year, the night of a DST transition, and the models' cutoff.
DAYS = {
    1: "1403/12/11",
    9: "1403/12/19",
    14: "1403/12/24",
    15: "1403/12/25",
    20: "1403/12/30",
}
DAYS |= {21: "1404/01/01", 22: "1404/01/02", 23: "1404/01/03"}
BAD_DATES = [
    "1404-01-01",
    "1403/12/31",
    "1403/13/01",
    "1404/1/1",
    "1404/12/30",
    "۱۴۰۴/۰۱/۰۱",
    "",
]


def _random_timestamp(rng):
    hour = rng.choice([0, 0, 0, 2, 9, 12, 12])
    seconds = 30 * rng.randint(-12, 70) + rng.choice([0, 0, 0, 0, 0.5, 1, 29.999999])
    return datetime(2025, 3, rng.choice(list(DAYS)), hour) + timedelta(seconds=seconds)


def _random_login(rng):
    return LOGINS[0] if rng.random() < 1 / 3 else rng.choice(LOGINS)


def _corrupt_message(rng, text):
    lines = text.split("\n")
    key = rng.choice(
        ["server_principal_name", "server_instance_name", "host_name", "action_id"]
    )
    injected_line = (
        rng.choice(["", "", "x_"])
        + key
        + ":"
        + rng.choice(["", "ws2", "db3", "LGIF", "LGO"])
    )
    lines.insert(rng.randint(0, len(lines)), injected_line)
    return rng.choice(
        [
            *["\n".join(lines)] * 4,
            "\n".join(rng.sample(lines, len(lines))),
            text.replace("\n", "\r\n"),
            text.upper(),
            text[: rng.randrange(len(text))],
            "",
            None,
        ]
    )


def _generate_audit_log(rng):
    events = []
    for _ in range(2500):
        action = rng.choice(["LGIS"] * 4 + ["LGIF", "LGO "])
        fields = (
            _random_login(rng),
            rng.choice(SERVERS),
            rng.choice(CLIENTS),
            action,
            rng.randrange(9),
        )
        events.append((_random_timestamp(rng), message(*fields)))
    for _ in range(12):
        start, login = _random_timestamp(rng), _random_login(rng)
        spray = [
            message(f"guess{n}", rng.choice(SERVERS), "pc", "LGIF") for n in range(14)
        ]
        brute_force = [
            message(login, "db3", rng.choice(CLIENTS[:2]), "LGIF") for _ in range(7)
        ]
        sweep = [message(login, server, "ws1") for server in SERVERS]
        hops = [message(login, f"db{n % 2 + 1}", f"db{2 - n % 2}") for n in range(9)]
        for offset, text in enumerate(spray + brute_force + sweep + hops):
            events.append((start + timedelta(seconds=offset), text))

    log = []
    for record_id, (time, text) in zip(rng.sample(range(10**6), len(events)), events):
        delay = rng.choice([0, 0, 1, 1, 1, 30, 60, 240, 299, -45, -900, 100_000])
        machine = rng.choice(["db1", "DB1", "db2", "stray"])
        source = rng.choice(
            [("Application", "MSSQL$NODE", 33205)] * 30
            + [("Security", "MSSQL$NODE", 33205), ("Application", "mssql$node", 33205)]
            + [
                ("Application", "MSSQLSERVER", 33205),
                ("Application", "MSSQL$NODE", 18456),
            ]
        )
        text = _corrupt_message(rng, text) if rng.random() < 0.2 else text
        row = (record_id, time, time + timedelta(seconds=delay), machine, *source, text)
        log += [row] * rng.choice([1] * 12 + [2, 3])
    return log + log[:1] * 200


def _random_principal_state(rng):
    principal_type = rng.choice("UUUSGGGRCK")
    name = rng.choice(GROUPS if principal_type == "G" else LOGINS[1:])
    return rng.choice([name, name.upper()]), principal_type, rng.choice([0, 1, 1, None])


def _generate_principal_changes(rng):
    changes = []
    for change_id in rng.sample(range(1000), 220):
        change_type = rng.choice(["ALTER", "ALTER", "CREATE", "DROP", "drop"])
        principal = rng.choice(SERVERS[:4]), rng.randrange(5, 11)
        time = _random_timestamp(rng)
        state = _random_principal_state(rng)
        if changes and rng.random() < 0.4:
            prior_change = rng.choice(changes)
            principal = prior_change[3:5]
            time, state = rng.choice(
                [(prior_change[1], state), (time, prior_change[5:])]
            )
        changes += [(change_id, time, change_type, *principal, *state)] * rng.choice(
            [1, 1, 2]
        )
    return changes


def _generate_group_members(rng):
    def make_member_row(server, group, member):
        member_type = rng.choice(["user    ", "group   ", None])
        return (
            server,
            member,
            member_type,
            rng.choice(["user     ", "admin    ", None]),
            member,
            group,
        )

    names = [*LOGINS[1:], *GROUPS, None]
    memberships = [
        (rng.choice(SERVERS), rng.choice(GROUPS), rng.choice(names)) for _ in range(110)
    ]
    chain = ["top", *(f"deep{number}" for number in range(10)), LOGINS[0]]
    memberships += [("db3", group, member) for group, member in zip(chain, chain[1:])]
    return [
        make_member_row(*membership) for membership in memberships + memberships[:9]
    ]


def _generate_attendance(rng):
    punches = []
    for _ in range(170):
        jalali_date = rng.choice([*DAYS.values()] * 4 + BAD_DATES + [None])
        minute = rng.choice(
            [0, 1, 4, 20, 130, 540, 545, 725, 740, 1439, 1445, -3, -720, None]
        )
        recorded_at = rng.choice([_random_timestamp(rng), _random_timestamp(rng), None])
        punches.append(
            (rng.choice([1, 2, 3, 4, 5, 6, None]), jalali_date, minute, recorded_at)
        )
    return punches + punches[:12]


def generate_edge_case_fleet(seed, skewed=False):
    """Return rows for every input table. If ``skewed``, one login has many allow-list entries."""
    rng = random.Random(seed)

    def make_source():
        names = rng.choice(SERVERS), _random_login(rng), rng.choice(CLIENTS)
        return tuple(name.upper() for name in names)

    def make_logon_record(logon_id):
        instance, login, client = make_source()
        time = _random_timestamp(rng).replace(microsecond=0)
        batch_time = rng.choice([time.replace(second=0), datetime(2025, 3, 20, 23, 59)])
        instance = rng.choice([instance] * 5 + ["QUIET"])
        return (
            logon_id,
            batch_time,
            time,
            login,
            instance,
            rng.choice([client] * 5 + [None]),
        )

    def make_monitor_event():
        return (
            rng.choice([*SERVERS, None]),
            rng.choice(["Backups", "AdminLogins", "adminlogins", None]),
            rng.choice([_random_timestamp(rng)] * 9 + [None]),
            rng.choice(["ERR", "err", "INF", None]),
            rng.choice(['line\n"break"', None]),
            rng.choice([0, 1, None]),
        )

    def make_known_admin(login):
        return login, rng.choice([1, 2, 3, 4, 5, 7, None]), rng.choice(PATTERNS)

    principals = [
        (server, n, *_random_principal_state(rng))
        for server in SERVERS
        for n in range(8)
    ]
    known_admins = [
        make_known_admin(rng.choice([*LOGINS[:7], None, ""])) for _ in range(40)
    ]
    known_admins += [make_known_admin(LOGINS[0]) for _ in range(60 if skewed else 0)]
    return {
        "audit_log": _generate_audit_log(rng),
        "server_instances": [
            ("db1\\NODE", "db1", "node", "corp.example", "1433,50000"),
            ("db2", "DB2", "mssqlserver", "", ",1433"),
            ("a\\b\\c", "idle", "NODE", None, None),
        ],
        "server_principals": [*principals, ("db3", 99, "top", "G", 1)],
        "principal_changes": _generate_principal_changes(rng),
        "group_members": _generate_group_members(rng),
        "known_admins": known_admins + known_admins[:5],
        "attendance": _generate_attendance(rng),
        "logon_records": [make_logon_record(logon_id) for logon_id in range(400)],
        "monitor_events": [make_monitor_event() for _ in range(300)] * 2,
        "session_reviews": [
            (
                n,
                date(2025, 3, rng.choice(list(DAYS))),
                *make_source(),
                rng.choice([0] * 14 + [1, None]),
            )
            for n in range(1500)
        ],
        "change_authors": [(n, rng.choice([*LOGINS, None])) for n in range(0, 400, 2)]
        * 2,
    }
