"""Archive web pages as WARC transactions and reassemble WARC records into captures.

One fetch produces several records: a request, a response or revisit, and metadata. They may appear
in any order and in different files, and are linked by ``WARC-Concurrent-To``.
"""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    get,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from nightporter.llm.warc_files import RECORD_SCHEMA, write_files
from nightporter.operators.joins import skew_join
from nightporter.sources.scratch import materialize

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")


def _format_header_lines(
    start_lines: list[Column], fields: dict[str, Column | str]
) -> Column:
    """Format ``start_lines`` and non-null ``name: value`` fields as CRLF-terminated lines."""
    field_lines = [
        concat(lit(f"{name}: "), lit(value)) for name, value in fields.items()
    ]
    return concat_ws("\r\n", *start_lines, *field_lines, lit("")).cast("binary")


def _build_record(fields: dict[str, Column | str], *block: Column) -> Column:
    length = sum(F.length(part) for part in block)
    header = _format_header_lines(
        [lit("WARC/1.1")], fields | {"Content-Length": length}
    )
    return concat(header, lit(b"\r\n"), *block, lit(b"\r\n\r\n"))


def _record_id(capture_col: str, role: str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same records."""
    digest = md5(concat(col(capture_col), lit(role)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_transaction(date: str) -> Column:
    """Build the request, response or revisit, and metadata records for an ``archive_pages`` row."""
    uri = col("uri")
    primary_id = _record_id("capture", "main")
    is_revisit = col("original").isNotNull()

    def make_record(
        role: str, record_type: Column | str, fields: dict, *block: Column
    ) -> Column:
        id_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id("capture", role),
        }
        return _build_record(
            id_fields | {"WARC-Date": date, "WARC-Target-URI": uri} | fields, *block
        )

    host, path = (
        regexp_extract(uri, "^[^/]*//([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = make_record(
        "request",
        "request",
        {
            "WARC-Concurrent-To": primary_id,
            "Content-Type": "application/http; msgtype=request",
        },
        _format_header_lines(
            [concat(lit("GET /"), path, lit(" HTTP/1.1"))], {"Host": host}
        ),
        lit(b"\r\n"),
    )
    response = make_record(
        "main",
        when(is_revisit, "revisit").otherwise("response"),
        {
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": _record_id("original", "main"),
            "Content-Type": "application/http; msgtype=response",
        },
        _format_header_lines(
            [lit("HTTP/1.1 200 OK")],
            {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": F.length("payload"),
            },
        ),
        lit(b"\r\n"),
        when(is_revisit, lit(b"")).otherwise(col("payload")),
    )
    metadata = make_record(
        "metadata",
        "metadata",
        {"WARC-Concurrent-To": primary_id, "Content-Type": "application/warc-fields"},
        _format_header_lines([], {"page-id": col("page_id")}),
    )
    return array(request, response, metadata)


def _disambiguate_duplicates(df: DataFrame) -> DataFrame:
    """Add ``copy``, a unique suffix for rows that share a ``page_id`` and null for other rows.

    The suffixes are materialized so that they are stable across task retries.
    """
    keyed = df.withColumn("key", xxhash64("page_id"))
    dup_keys = materialize(
        keyed.groupBy("key").count().filter("count > 1").select("key")
    )
    if dup_keys.isEmpty():
        return df.withColumn("copy", lit(None).cast("string"))
    suffix = concat(lit("#"), monotonically_increasing_id())
    dups = materialize(
        skew_join(keyed, dup_keys, ["key"], "left_semi").withColumn("copy", suffix)
    )
    unique = skew_join(keyed, dup_keys, ["key"], "left_anti")
    return unique.unionByName(dups, allowMissingColumns=True).drop("key")


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = 100,
) -> DataFrame:
    """Write one transaction per page (``page_id``, ``url``, ``html``); return each file's ``path``.

    The payload is the UTF-8 encoded HTML (empty if null), and the metadata record holds the page
    id. Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the minimum
    id (nulls last) gets the response record and the others get revisit records. If several rows tie
    for the minimum id, only one gets the response.

    A null URL is written as ``about:blank``, and spaces and control characters in a URL become
    ``%20``. Each duplicate row is a separate capture with its own record ids. Other columns are
    ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    uri = regexp_replace(coalesce("url", lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    df = pages.select("page_id", uri.alias("uri"), payload.alias("payload"))
    df = _disambiguate_duplicates(df).withColumn("digest", sha2("payload", 256))
    df = df.withColumn(
        "capture", md5(concat_ws(" ", "digest", "uri", "page_id", "copy"))
    )

    canonical = F.min(struct(isnull("page_id"), "page_id", "capture"))["capture"]
    eligible = df.filter(F.length("payload") >= revisit_bytes)
    digests = eligible.groupBy("digest").agg(
        canonical.alias("original"), count("*").alias("pages")
    )
    originals = materialize(digests.filter("pages > 1").drop("pages"))
    df = skew_join(df, originals, ["digest"], "left")
    df = df.withColumn("original", nullif("original", "capture"))
    return write_files(df.select(_build_transaction(date).alias("records")), folder)


def _assign_capture_ids(secondary: DataFrame, primary: DataFrame) -> DataFrame:
    """Add ``capture_id``, the id of the nearest primary record, or null if none is reachable.

    Links are treated as undirected, and ties are broken by the minimum id. This is a breadth-first
    search that advances one hop per iteration, so most archives need only one iteration.
    """

    def explode_links(df: DataFrame, is_source: bool, *cols: str | Column) -> DataFrame:
        """Emit a row for each record's own id and for each id it references.

        The two endpoints of a link join on ``id`` and the direction flag ``way``.
        """
        ids = posexplode(array_prepend("concurrent_to", col("record_id"))).alias(
            "at", "id"
        )
        return (
            df.select(*cols, ids)
            .withColumn("way", (col("at") > 0) == is_source)
            .drop("at")
        )

    frontier = primary.withColumn("capture_id", col("record_id"))
    pending = secondary
    matched = []
    while True:
        candidates = explode_links(frontier, True, "capture_id").groupBy("id", "way")
        candidates = candidates.agg(F.min("capture_id").alias("capture_id"))
        assigned = skew_join(
            explode_links(pending, False, "record_id"), candidates, ["id", "way"]
        )
        assigned = assigned.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )
        joined = materialize(pending.join(assigned, "record_id", "left"))
        frontier = joined.filter("capture_id IS NOT NULL")
        pending = joined.filter("capture_id IS NULL").drop("capture_id")
        if pending.isEmpty() or frontier.isEmpty():
            return reduce(DataFrame.unionByName, matched, joined)
        matched.append(frontier)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group WARC records (``RECORD_SCHEMA``) into one nested row per capture.

    - ``response`` and ``capture_id``: a response, revisit or resource record, and its id;
    - ``requests`` and ``metadata``: records linked to it by ``WARC-Concurrent-To``, sorted by id;
    - ``payload``: the ``body``, ``body_bytes`` and ``body_sha256`` of the record or, for a revisit,
      of the referenced record, with that capture's ``metadata``; null if the record is missing.

    An orphaned request or metadata record becomes a capture without a response. Records are
    deduplicated by id, and a missing id is replaced by a digest of the record. Other record types
    are ignored.
    """
    record_id = coalesce("record_id", md5(to_json(struct("*"))))
    records = records.select(StructType.fromDDL(RECORD_SCHEMA).names).withColumn(
        "record_id", record_id
    )
    records = materialize(records.dropDuplicates(["record_id"]))
    record_type = col("record_type")
    record = struct(*records.drop("concurrent_to").columns)
    primary = records.filter(record_type.isin(*_PRIMARY_RECORD_TYPES))
    secondary = _assign_capture_ids(
        records.filter(record_type.isin("request", "metadata")), primary
    )

    def collect_records(*record_types: str) -> Column:
        return sort_array(collect_list(when(record_type.isin(*record_types), record)))

    combined = secondary.unionByName(primary, allowMissingColumns=True)
    captures = combined.groupBy(
        coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(
        get(collect_records(*_PRIMARY_RECORD_TYPES), 0).alias("response"),
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )
    return _resolve_revisit_payloads(captures)


def _resolve_revisit_payloads(captures: DataFrame) -> DataFrame:
    captures = materialize(captures)
    is_revisit = col("response.record_type").eqNullSafe("revisit")
    payload = struct(
        "response.body", "response.body_bytes", "response.body_sha256", "metadata"
    )
    non_revisits = captures.filter(~is_revisit)
    non_revisits = non_revisits.withColumn(
        "payload", when(col("response").isNotNull(), payload)
    )
    revisits = captures.filter(is_revisit).withColumn(
        "original", col("response.refers_to")
    )
    originals = non_revisits.select(col("capture_id").alias("original"), "payload")
    return non_revisits.unionByName(
        skew_join(revisits, originals, ["original"], "left").drop("original")
    )


def get_metadata_field(metadata: Column, name: str) -> Column:
    """Return the value of the first ``name: value`` line in a capture's metadata, or null."""
    text = array_join(
        transform(metadata, lambda record: record["body"].cast("string")), "\n"
    )
    return nullif(regexp_extract(text, rf"(?im)^\Q{name}\E:[ \t]*(.*)", 1), lit(""))
