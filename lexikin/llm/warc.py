"""Read and write WARC files (ISO 28500) and deduplicate their payloads.

A *records* DataFrame has the columns it needs from ``FIELD_NAMES``, an optional ``other_fields``
map, and the content block split into two binary columns, ``http_head`` and ``payload``. Identifiers
are stored without angle brackets, and dates are timezone-naive timestamps in UTC.
"""

import re
from datetime import datetime, timezone
from hashlib import sha1
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.llm.archive_files import (
    TARGET_FILE_BYTES,
    ParsedHeader,
    ArchiveStream,
    decode_header,
    read_records,
    write_records,
)
from lexikin.operators.joins import lookup_join
from lexikin.sources.scratch import materialize, release

VERSION = "WARC/1.1"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Maps column names to WARC header field names.
FIELD_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_ID_COLUMNS = ("record_id", "refers_to")
_DATE_COLUMNS = ("date", "refers_to_date")
_URI_COLUMNS = ("target_uri", "refers_to_uri")

# Spark's conv() uses a different base32 alphabet from the standard one in RFC 4648.
_SPARK_BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC4648_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_FIELD_TO_COLUMN = {name.lower(): column for column, name in FIELD_NAMES.items()}
_VERSION_LINE = re.compile(rb"WARC/[0-9]+\.[0-9]+\r?\n")
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
_DOUBLE_CRLF = "\r\n\r\n"


def labelled_digest(content: Column) -> Column:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``, or null for null input."""
    hex_chunks = [F.substring(F.sha1(content), start, 10) for start in range(1, 40, 10)]
    digits = F.concat(*[F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks])
    return F.concat(
        F.lit("sha1:"),
        F.translate(digits, _SPARK_BASE32_ALPHABET, _RFC4648_BASE32_ALPHABET),
    )


def mark_revisits(
    records: DataFrame, min_bytes: int = 1, precedence: Column | None = None
) -> DataFrame:
    """Convert HTTP responses with duplicate payloads of at least ``min_bytes`` to revisit records.

    The response with the highest ``precedence`` is kept as the original, by default the earliest.
    Nulls rank last, and the greatest ``record_id`` breaks ties; rows with the same id are treated
    identically. A revisit keeps its HTTP headers and payload digest. Payloads are compared by two
    hashes because SHA-1 collisions can be forged. The input is scanned twice, and grouping by
    payload hash shuffles only identifying metadata. Other columns are preserved.
    """
    if precedence is None:
        precedence = F.expr(
            "timestampdiff(MICROSECOND, date, timestamp_ntz'1970-01-01')"
        )
    responses = records.filter("record_type = 'response' AND length(http_head) > 0")
    captures = materialize(
        responses.filter(F.length("payload") >= min_bytes).select(
            F.struct("payload_digest", F.xxhash64("payload").alias("hash")).alias(
                "content"
            ),
            F.struct(
                precedence.alias("first"), "record_id", "target_uri", "date"
            ).alias("capture"),
        )
    )
    originals = materialize(
        captures.groupBy("content")
        .agg(F.expr("if(count(*) > 1, max(capture), null) AS kept"))
        .filter("kept IS NOT NULL")
    )
    revisits = materialize(
        lookup_join(captures, originals, ["content"])
        .filter("capture.record_id != kept.record_id")
        .groupBy("capture.record_id")
        .agg(F.max("kept").alias("_original"))
    )
    release(captures, originals)
    original = revisits["_original"]
    overrides = {
        "record_type": F.lit("revisit"),
        "profile": F.lit(IDENTICAL_PAYLOAD_PROFILE),
        "refers_to": original["record_id"],
        "refers_to_uri": original["target_uri"],
        "refers_to_date": original["date"],
        "payload": F.lit(b""),
    }
    columns = {name: records[f"`{name}`"] for name in records.columns}
    for name, value in overrides.items():
        columns[name] = F.when(original.isNotNull(), value).otherwise(columns.get(name))
    joined = records.join(revisits, "record_id", "left")
    return joined.select(*[value.alias(name) for name, value in columns.items()])


def write_warc(
    records: DataFrame, output_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write records to a new directory as ``.warc.gz`` files, each starting with a ``warcinfo``.

    Block lengths and digests are computed on write. Null block parts are treated as empty. Null
    fields are omitted, except the date, which the standard requires and which defaults to the Unix
    epoch. Line breaks in fields and spaces in URIs are percent-encoded. Duplicate rows are all
    written, and other columns are ignored. Tasks need memory for several times the largest record.
    """
    block = F.concat(
        *[F.coalesce(part, F.lit(b"")) for part in ("http_head", "payload")]
    )
    values = {name: F.col(name) for name in FIELD_NAMES if name in records.columns} | {
        "date": F.expr("coalesce(date, timestamp_ntz'1970-01-01')"),
        "block_digest": labelled_digest(block),
        "content_length": F.length(block).cast("string"),
    }
    lines = [
        _format_header_line(
            F.lit(FIELD_NAMES[name]), _format_field_value(name, values[name])
        )
        for name in values
    ]
    if "other_fields" in records.columns:
        other_fields = F.map_entries("other_fields")
        lines.append(
            F.transform(
                other_fields,
                lambda field: _format_header_line(field["key"], field["value"]),
            )
        )
    header = F.concat(
        F.concat_ws("\r\n", F.lit(VERSION), *lines), F.lit(_DOUBLE_CRLF)
    ).cast("binary")
    serialized = records.select(
        F.concat(header, block, F.lit(_DOUBLE_CRLF.encode())).alias("record")
    )
    now = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    write_records(
        serialized,
        output_dir,
        ".warc.gz",
        lambda first: _build_warcinfo_record(first, now),
        file_bytes,
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files into a records DataFrame using ``archive_files.read_records``.

    Field names are case-insensitive, and the values of a repeated field are joined with commas.
    ``is_intact`` is whether the block matches its declared SHA-1, or null if none is declared.
    """
    fields = [
        *(f"{name} string" for name in FIELD_NAMES),
        "other_fields map<string, string>",
    ]
    records = read_records(spark, path, lambda: _parse_header, ", ".join(fields))
    block = F.concat("http_head", "payload")
    declared = F.upper("block_digest")
    hex_digest = F.concat(F.lit("sha1:"), F.sha1(block))
    computed = F.when(F.length(declared) > 37, hex_digest).otherwise(
        labelled_digest(block)
    )
    return records.withColumns(
        {
            name: F.regexp_replace(name, r"^<(.*)>\z", "$1")
            for name in (*_ID_COLUMNS, *_URI_COLUMNS)
        }
        | {name: F.col(name).try_cast("timestamp_ntz") for name in _DATE_COLUMNS}
        | {
            "content_length": F.col("content_length").cast("long"),
            "is_intact": F.when(
                declared.startswith("SHA1:"), declared == F.upper(computed)
            ),
        }
    )


def list_payloads(records: DataFrame, label: Column) -> DataFrame:
    """Return ``payload_bytes`` and hexadecimal ``payload_sha1`` per capture, resolving revisits.

    Each response, resource and revisit yields a row with its ``record_type``, ``target_uri`` and
    ``label``. A revisit takes its payload size, hash and ``original_label`` from the record it
    refers to. These three columns are null if that record is missing.
    """
    captures = materialize(
        records.filter("record_type IN ('response', 'resource', 'revisit')").select(
            *["record_id", "refers_to", "record_type", "target_uri"],
            label.alias("label"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_sha1"),
        )
    )
    non_revisits = captures.filter("record_type != 'revisit'")
    revisits = captures.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_sha1"
    )
    originals = (
        non_revisits.groupBy(F.col("record_id").alias("refers_to"))
        .agg(
            F.expr(
                "max(struct(payload_bytes, payload_sha1, label AS original_label)) AS own"
            )
        )
        .select("refers_to", "own.*")
    )
    resolved_revisits = lookup_join(revisits, originals, ["refers_to"], "left")
    return non_revisits.unionByName(resolved_revisits, allowMissingColumns=True)


def _format_field_value(name: str, value: Column) -> Column:
    if name in _ID_COLUMNS:
        return F.concat(F.lit("<"), value, F.lit(">"))
    if name in _DATE_COLUMNS:
        return F.concat(F.translate(value.cast("string"), " ", "T"), F.lit("Z"))
    return _percent_encode(value, " \t") if name in _URI_COLUMNS else value


def _format_header_line(name: Column, value: Column) -> Column:
    return _percent_encode(F.concat(name, F.lit(": "), value), "\r\n")


def _percent_encode(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return text


def _build_warcinfo_record(first_record: bytes, date: str) -> bytes:
    block = f"software: lexikin\r\nformat: {VERSION}\r\n"
    fields = {
        "record_type": "warcinfo",
        "record_id": f"<{uuid5(NAMESPACE_URL, sha1(first_record).hexdigest()).urn}>",
        "date": date,
        "content_type": "application/warc-fields",
        "content_length": len(block),
    }
    header = "\r\n".join(
        [VERSION, *(f"{FIELD_NAMES[name]}: {fields[name]}" for name in fields)]
    )
    return f"{header}{_DOUBLE_CRLF}{block}{_DOUBLE_CRLF}".encode()


def _parse_header(stream: ArchiveStream) -> ParsedHeader | None:
    line = stream.line()
    if not _VERSION_LINE.fullmatch(line):
        return None
    header_length = len(line)
    while line.strip(b"\r\n"):
        line = stream.line(header_length)
        header_length += len(line)
    known_fields, other_fields = {}, {}
    for field in _LINE_FOLD_PATTERN.sub(
        " ", decode_header(stream.peek(header_length))
    ).split("\n")[1:]:
        name, colon, value = field.partition(":")
        if colon:
            column = _FIELD_TO_COLUMN.get(name.lower())
            fields = known_fields if column else other_fields
            name = column or name
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not _LENGTH_PATTERN.fullmatch(known_fields.get("content_length", "")):
        return None
    return (
        known_fields | {"other_fields": other_fields},
        header_length,
        int(known_fields["content_length"]),
        _DOUBLE_CRLF.encode(),
    )
