"""All pages and archives in these tests are synthetic, including the corrupt ones."""

import gzip
import hashlib
import io
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from nightporter.llm.warc import archive_pages, assemble_captures, get_metadata_field
from nightporter.llm.warc_files import (
    find_files,
    parse_records,
    read_files,
    write_files,
    read_manifest,
)
from tests.llm.support import collect_by_id, with_clashing_columns

# A payload that looks like the end of one record and the start of another.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 4


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def record(kind, name, *fields, block=b""):
    lines = [
        "WARC/1.0",
        f"warc-type: {kind}",
        *[f"WARC-Record-ID: {name}"][: bool(name)],
        *fields,
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_pages_round_trip_with_duplicate_payloads_as_revisits(spark, tmp_path):
    rows = [
        (i, f"https://a.example/{i}?q", WARC_LIKE_PAYLOAD) for i in range(200, 6, -1)
    ]
    rows += [
        (1, None, None),
        (2, "x\r\nWARC-Type: no", ""),
        (None, "http://b.example", WARC_LIKE_PAYLOAD),
    ]
    rows += [(3, "u", "s" * 99), (4, "u", "s" * 99), (5, "u", "L" * 3_000_000)]
    pages_df = with_clashing_columns(pages(spark, rows)).repartition(3)
    captures_df = assemble_captures(
        read_files(archive_pages(pages_df, f"file:{tmp_path}/an archive"))
    )
    result = collect_by_id(
        captures_df.withColumns(
            {
                "page": get_metadata_field(col("metadata"), "page-id").cast("long"),
                "origin": get_metadata_field(col("payload.metadata"), "page-id").cast(
                    "long"
                ),
            }
        ),
        "page",
    )
    assert captures_df.count() == len(result) == len(rows)
    for page_id, _, html in rows:
        capture = result[page_id]
        payload = (html or "").encode()
        assert capture.payload[:3] == (
            payload,
            len(payload),
            hashlib.sha256(payload).digest(),
        )
        assert capture.origin == (7 if html == WARC_LIKE_PAYLOAD else page_id)
        assert (capture.response.record_type == "response") == (
            capture.origin == page_id
        )
        assert (len(capture.requests), len(capture.metadata)) == (1, 1)
    assert result[9].requests[0].http_head == "GET /9?q HTTP/1.1\r\nHost: a.example"
    assert result[2].response.target_uri == "x%20%20WARC-Type:%20no"


def test_duplicate_rows_become_separate_captures_with_unique_record_ids(
    spark, tmp_path
):
    rows = (
        [(1, "u", "L" * 3_000_000)] * 2
        + [(2, "u", "small")] * 3
        + [(None, None, WARC_LIKE_PAYLOAD)] * 2
    )
    rows += [(3, "u", WARC_LIKE_PAYLOAD)]
    records_df = read_files(
        archive_pages(pages(spark, rows), str(tmp_path)), payloads=False
    )
    assert records_df.select("record_id").distinct().count() == 3 * len(rows)
    captures_df = assemble_captures(records_df).select(
        get_metadata_field(col("metadata"), "page-id"),
        "response.record_type",
        "payload.body_bytes",
    )
    assert Counter(map(tuple, captures_df.collect())) == {
        ("1", "response", 3_000_000): 1,
        ("1", "revisit", 3_000_000): 1,
        ("2", "response", 5): 3,
        ("3", "response", len(WARC_LIKE_PAYLOAD.encode())): 1,
        (None, "revisit", len(WARC_LIKE_PAYLOAD.encode())): 2,
    }


def test_records_are_joined_across_files_regardless_of_link_direction(spark, tmp_path):
    link = "WARC-Concurrent-To: {}".format
    plain_records = [
        record("warcinfo", "<info>"),
        record("metadata", "<m1>", link("<q1>"), block=b"via: a"),
        record("response", "<r2>", link("<q2>"), link("<m2>"), block=b"two"),
        record("request", "<q1>", "WARC-Concurrent-To:\r\n <r1>"),
        record("request", "<alone>", link("<lost>")),
        record("revisit", "<v>", "WARC-Refers-To: <lost>"),
    ]
    gzip_records = [
        record("request", "<q2>"),
        record("metadata", "<m2>"),
        record("response", "<r1>"),
    ]
    gzip_records += [
        record("metadata", None, link("<r2>"), link("<r1>")),
        plain_records[2],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    captures = assemble_captures(read_files(find_files(spark, str(tmp_path)))).collect()
    assert {
        row.capture_id: (
            [r.record_id for r in row.requests],
            len(row.metadata),
            bool(row.payload),
        )
        for row in captures
    } == {
        "<r1>": (["<q1>"], 2, True),
        "<r2>": (["<q2>"], 1, True),
        "<alone>": (["<alone>"], 0, False),
        "<v>": ([], 0, False),
    }


def test_files_roll_over_between_transactions_and_manifest_excludes_orphan_files(
    spark, tmp_path
):
    rows = [
        ([record("request", f"<q{i}>"), record("response", f"<r{i}>")],)
        for i in range(4)
    ]
    transactions_df = spark.createDataFrame(rows, "records array<binary>").coalesce(1)
    paths = [
        row.path
        for row in write_files(transactions_df, str(tmp_path), file_bytes=1).collect()
    ]
    with open(paths[0], "rb") as file:
        assert zlib.decompressobj(31).decompress(file.read()) == rows[0][0][0]
    (tmp_path / "of-a-failed-attempt.warc.gz").write_bytes(b"")
    assert read_manifest(spark, str(tmp_path)).count() == len(paths) == 4


@pytest.mark.parametrize(
    "data", [b"not a record", record("response", "<r>", block=b"x" * 9)[:-8]]
)
def test_corrupt_record_raises_value_error(data):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(data)))


def test_empty_input_produces_no_captures(spark, tmp_path):
    files_df = archive_pages(pages(spark, []), str(tmp_path))
    assert assemble_captures(read_files(files_df)).collect() == []
