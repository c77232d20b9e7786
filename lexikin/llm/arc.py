"""Read ARC web archives (Burner and Kahle, 1996) and convert them to the successor format, WARC.

A record consists of a header line, a body of the declared length, and a line feed. The first record
of a file is its version block, which determines the fields of subsequent header lines.
"""

import re
from uuid import NAMESPACE_URL

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.llm.archive_files import (
    TARGET_FILE_BYTES,
    ParsedHeader,
    ArchiveStream,
    decode_header,
    read_records,
)
from lexikin.llm.warc import (
    HTTP_RESPONSE_CONTENT_TYPE,
    labelled_digest,
    mark_revisits,
    write_warc,
)

# Header line patterns for each version. They tolerate known crawler quirks: spaces in URLs and
# content types, and dates that are not 14 digits long.
_CAPTURE_PATTERN = r"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:-]+) (?P<date>[0-9]{8,17}) (?P<content_type>.*?)"
_RESULT_PATTERN = (
    r"(?P<status>[0-9]{1,9}|-) (?P<checksum>\S+) (?P<location>\S+) (?:[0-9]+|-) \S+"
)
_LENGTH_PATTERN = r"(?P<length>[0-9]{1,18})\r?\n"
HEADER_PATTERNS = {
    1: re.compile(f"{_CAPTURE_PATTERN} {_LENGTH_PATTERN}", re.ASCII),
    2: re.compile(f"{_CAPTURE_PATTERN} {_RESULT_PATTERN} {_LENGTH_PATTERN}", re.ASCII),
}
_VERSION_LINE = re.compile(rb"([0-9]{1,4}) [0-9]+\s")

_HEADER_SCHEMA = (
    "version int, is_version_block boolean, header_line string, url string, ip string,"
    " date string, content_type string, status string, checksum string, location string"
)


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int | None = None,
    precedence: Column | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Convert the ARC files at ``source`` to WARC files in the new directory ``target``.

    Chains ``read_arc``, ``to_warc_records`` and ``write_warc`` in one pass without a shuffle. If
    ``min_revisit_bytes`` is set, an earlier pass finds duplicate payloads for ``mark_revisits``.
    """
    records = to_warc_records(read_arc(spark, source))
    if min_revisit_bytes is not None:
        records = mark_revisits(records, min_revisit_bytes, precedence)
    write_warc(records, target, file_bytes)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read ARC v1 or v2 files, including concatenated ones, with ``archive_files.read_records``.

    Each record has ``version``, ``is_version_block``, ``header_line`` and the parsed header fields
    ``url``, ``ip``, ``date`` (UTC), ``content_type`` and, in version 2, ``status``, ``checksum``
    and ``location``. Fields equal to "-" and invalid dates become null. If the version is unknown,
    each line is parsed as version 2, falling back to version 1. Empty files produce no rows.
    """
    padded_date = F.rpad("date", 14, "0")
    date_parts = [
        F.substring(padded_date, 1, 4),
        *[F.substring(padded_date, pos, 2) for pos in range(5, 14, 2)],
    ]
    date = F.try_make_timestamp_ntz(*[part.cast("int") for part in date_parts])
    records = read_records(spark, path, _HeaderParser, _HEADER_SCHEMA)
    return records.withColumns({"date": date, "status": F.col("status").cast("int")})


def to_warc_records(arc_records: DataFrame) -> DataFrame:
    """Convert each ``read_arc`` row to a WARC record in the schema ``warc.write_warc`` expects.

    HTTP and DNS responses become ``response`` records, and other captures become ``resource``
    records. Version blocks and corrupt records become ``metadata``, so nothing is dropped silently.
    The record id is a name-based UUID of the file, offset and header line, so it is stable across
    reruns. Those three values are also stored in ``other_fields``. Other columns are ignored.
    """
    is_http = F.length("http_head") > 0
    is_corrupt = F.isnotnull("fault")
    provenance = {
        "ARC-File": F.col("file"),
        "ARC-Offset": F.col("offset").cast("string"),
        "ARC-Header-Line": F.col("header_line"),
        "ARC-Fault": F.col("fault"),
    }
    fields = F.create_map(
        *[part for name in provenance for part in (F.lit(name), provenance[name])]
    )
    return arc_records.select(
        _uuid5_urn(F.concat_ws(" ", *provenance.values())).alias("record_id"),
        F.when(is_corrupt | F.col("is_version_block"), "metadata")
        .when(is_http | F.col("url").startswith("dns:"), "response")
        .otherwise("resource")
        .alias("record_type"),
        "date",
        F.col("url").alias("target_uri"),
        F.when(~F.col("ip").isin("0", "0.0.0.0"), F.col("ip")).alias("ip"),
        F.when(is_http, HTTP_RESPONSE_CONTENT_TYPE)
        .when(F.col("content_type").contains("/"), F.col("content_type"))
        .alias("content_type"),
        labelled_digest(F.col("payload")).alias("payload_digest"),
        F.map_filter(fields, lambda _, value: value.isNotNull()).alias("other_fields"),
        "http_head",
        "payload",
    )


class _HeaderParser:
    """Parses one file's header lines using the version from the most recent version block."""

    def __init__(self):
        self._version = None

    def __call__(self, stream: ArchiveStream) -> ParsedHeader | None:
        raw_line = stream.line()
        version_match = raw_line.startswith(b"filedesc:") and _VERSION_LINE.match(
            stream.line(len(raw_line))
        )
        if version_match:
            self._version = int(version_match[1])
        line = decode_header(raw_line)
        for version in [self._version] if self._version in HEADER_PATTERNS else [2, 1]:
            if header_match := HEADER_PATTERNS[version].fullmatch(line):
                fields = {
                    name: value
                    for name, value in header_match.groupdict().items()
                    if value != "-"
                }
                fields |= {"version": version, "is_version_block": bool(version_match)}
                fields["header_line"] = line.rstrip("\r\n")
                # Only some writers include the version block's trailing line feed in its length.
                return (
                    fields,
                    len(raw_line),
                    int(header_match["length"]),
                    b"" if version_match else b"\n",
                )
        return None


def _uuid5_urn(name: Column) -> Column:
    """Return the version 5 UUID of ``name`` as a URN."""
    digest = F.sha1(F.concat(F.lit(NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_pattern = r"(.)(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.concat(variant, digest), uuid_pattern, "urn:uuid:$2-$3-5$4-$1$5-$6"
    )
