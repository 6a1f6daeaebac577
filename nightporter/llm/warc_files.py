"""Stream records to and from WARC 1.1 files (ISO 28500) in Spark tasks.

Folders must be accessible to pyarrow on every executor: a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from nightporter.llm.batches import SLICE_BYTES, ddl_to_arrow_schema
from nightporter.llm.shipping import ensure_package_shipped
from nightporter.operators.joins import shuffle_width

# `body` is the content after the HTTP headers, or the whole content block for non-HTTP records.
RECORD_SCHEMA = """
    record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, http_head string,
    body binary, body_bytes long, body_sha256 binary
"""
_MANIFEST_FILE = "manifest.parquet"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


def _locate(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )


def write_files(
    transactions: DataFrame, folder: str, file_bytes: int = 1 << 30, level: int = 3
) -> DataFrame:
    """Write each row's ``records``, an array of binary values, and return each file's ``path``.

    Each record is a separate gzip member, and files roll over once they reach ``file_bytes``. Each
    task attempt uses unique file names, and only the files from the successful attempt are listed
    in the folder's manifest. Fails if the manifest already exists.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _locate(folder)
        chunks = (
            b["records"][i : i + 64] for b in batches for i in range(0, len(b), 64)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for first_row in rows:
            name = f"{uuid.uuid4().hex}.warc.gz"
            filesystem.create_dir(base)
            with filesystem.open_output_stream(
                f"{base}/{name}.open", None, 1 << 20
            ) as file:
                for records in chain([first_row], rows):
                    file.write(
                        b"".join(
                            zlib.compress(record, level, _GZIP_WBITS)
                            for record in records
                        )
                    )
                    if file.tell() >= file_bytes:
                        break
            filesystem.move(f"{base}/{name}.open", f"{base}/{name}")
            yield pa.record_batch({"name": [name]})

    names = (
        ensure_package_shipped(transactions)
        .select("records")
        .mapInArrow(write_partition, "name string")
    )
    names.write.parquet(f"{folder}/{_MANIFEST_FILE}")
    return read_manifest(transactions.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each file listed in the manifest created by ``write_files``."""
    names = spark.read.schema("name string").parquet(f"{folder}/{_MANIFEST_FILE}")
    return names.select(concat(lit(f"{folder}/"), "name").alias("path"))


def find_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each ``.warc`` and ``.warc.gz`` file's ``path``, ignoring any manifest."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return spark.read.load(folder, "binaryFile", **options).select("path")


def _read_header(stream: BinaryIO) -> dict[str, list[str]]:
    """Read header fields up to the blank line and return their values keyed by lowercase name."""
    fields, values = {}, [""]
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip())
    return fields


def parse_records(stream: BinaryIO, payloads: bool = True) -> Iterator[dict]:
    """Parse an uncompressed WARC stream into dicts that match ``RECORD_SCHEMA``.

    Raises ``ValueError`` on malformed input.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record cannot begin with {line[:40]!r}")
        fields = _read_header(stream)
        get_field = {name: values[0] for name, values in fields.items()}.get
        length = int(get_field("content-length", ""))
        if len(body := stream.read(length)) != length:
            raise ValueError(f"record {get_field('warc-record-id')} is cut short")
        http_head = None
        if get_field("content-type", "").lower().startswith("application/http"):
            http_head, *rest = _HEADER_END_PATTERN.split(body, 1)
            http_head = http_head.decode(errors="replace")
            body = b"".join(rest)
        yield {
            "record_id": get_field("warc-record-id"),
            "record_type": (record_type := get_field("warc-type", "").lower()),
            "target_uri": get_field("warc-target-uri"),
            "date": get_field("warc-date"),
            "concurrent_to": fields.get("warc-concurrent-to", []),
            "refers_to": get_field("warc-refers-to"),
            "http_head": http_head,
            "body": (
                body
                if payloads or record_type not in ("response", "resource")
                else None
            ),
            "body_bytes": len(body),
            "body_sha256": hashlib.sha256(body).digest(),
        }


def read_files(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read each ``path`` into ``RECORD_SCHEMA`` rows, streaming each file in a single task.

    If ``payloads`` is false, response and resource bodies are omitted, but their sizes and hashes
    are still returned. A corrupt file fails the job with an error that includes its path.
    """
    schema = ddl_to_arrow_schema(RECORD_SCHEMA)

    def read_file(path: str) -> Iterator[pa.RecordBatch]:
        filesystem, fs_path = _locate(path)
        with io.BufferedReader(
            filesystem.open_input_stream(fs_path), 1 << 20
        ) as stream:
            records, batch_bytes = [], 0
            for record in parse_records(stream, payloads):
                records.append(record)
                batch_bytes += record["body_bytes"] + 512
                if batch_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            try:
                yield from read_file(path)
            except (OSError, ValueError) as error:
                raise ValueError(f"cannot read {path}: {error}") from error

    paths = (
        ensure_package_shipped(files).select("path").repartition(shuffle_width(files))
    )
    return paths.mapInArrow(read_partition, RECORD_SCHEMA)
