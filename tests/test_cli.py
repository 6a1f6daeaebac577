"""Test the command-line interface."""

import pytest

from nightporter.cli import main
from tests.support import (
    at,
    to_multiset,
    record,
    collect_rows,
    write_fleet,
    write_table,
)

TABLES = {
    "audit_log": [record(at("09:03:30"))],
    "server_principals": [("db1", 1, "bob", "U", 0)],
    "attendance": [(1, "1403/12/20", 480, None)],
    "logon_records": [(1, at("07:59"), at("08:00"), "OLD", "DB1", "PC")],
}


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        (
            "run --at 2025-03-10T09:04 --store {other} --events {out} --progress {other}2",
            1,
        ),
        ("replay --alerts {out}", 2),
        ("replay --alerts {out} --count-once", 1),
        ("replay --alerts {out} --interval 2 --lookback 6", 3),
        ("daily --day 2025-03-10 --alerts {out}", 1),
        ("analyze --now 12:00 --alerts {out}", 1),
        ("catch-up --until 2025-03-10T09:05 --events {out} --progress {other}", 1),
        ("land --landed {out}", 1),
        ("evidence --evidence {out}", 1),
        ("roster --domain x.example --port 50 --roster {out}", 1),
        ("archive --store {out}", 2),
        ("ingest-log --logins {out} --quarantine {other}", 1),
        ("ingest-attendance --punches {out} --quarantine {other}", 1),
        ("catalog --catalog {out} --history {other}", 1),
        ("summarize --day 2025-03-10 --summary {out} --progress {other}", 1),
        ("sketch --sketches {out}", 1),
        ("query logon_sessions --out {out}", 1),
    ],
)
def test_job_writes_output_table(spark, tmp_path, command, rows):
    input_dir = write_fleet(tmp_path / "input", **TABLES)
    output_dir = tmp_path / "out"
    main(
        [
            *command.format(out=output_dir, other=tmp_path / "other").split(),
            "--data",
            input_dir,
        ]
    )
    assert spark.read.parquet(str(output_dir)).count() == rows


def test_stream_reads_table_from_overridden_path(spark, tmp_path):
    input_dir = write_fleet(tmp_path / "input")
    write_table(tmp_path / "inbox" / "1.parquet", "audit_log", TABLES["audit_log"])
    options = f"--data {input_dir} --table audit_log={tmp_path}/inbox --folder {tmp_path}/job --once"
    main(["stream", "candidates", *options.split()])
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/job/logins"), "login"
    ) == to_multiset([("ANN",)])


def test_rerun_with_csv_input_and_json_alerts_is_idempotent(spark, tmp_path):
    input_dir = write_fleet(tmp_path / "input", **TABLES)
    (tmp_path / "list.csv").write_text(
        "login;personnel_id;client_pattern\nann;;%\nann;;ws1\n"
    )
    options = f"--data {input_dir} --table known_admins={tmp_path}/list.csv --format known_admins=csv"
    options += (
        f" --option known_admins.sep=; --alerts {tmp_path}/out --alerts-format json"
    )
    for _ in range(2):
        main(["daily", *options.split()])
    assert spark.read.json(f"{tmp_path}/out").count() == 2


def test_queries_are_listed_with_descriptions(capsys):
    main(["query"])
    assert "One login appearing from two different clients" in capsys.readouterr().out
