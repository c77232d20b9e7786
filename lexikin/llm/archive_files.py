"""Read and write web archive files: length-prefixed records, uncompressed or in gzip members.

I/O uses Spark's built-in readers and writers, so any Spark-supported file system works and task
retries do not produce duplicate output. Each task holds one raw file in memory and decompresses
only as much at a time as a record needs, even if a corrupt header declares a bogus length. Spark
limits files read this way to 2 GB.
"""

import gzip
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from urllib.parse import quote_from_bytes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexikin.session import run_concurrently
from lexikin.sources.files import HadoopFiles, escape_glob

TARGET_FILE_BYTES = 1 << 26
COMPRESSION_LEVEL = 3

_BATCH_BYTES = 1 << 23
_CHUNK_BYTES = 1 << 13
_MAX_UNVERIFIED_BYTES = 1 << 23
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_HTTP_HEADERS_PATTERN = re.compile(rb"HTTP/\d[^\n]*\n(?:[^\n]*\n)*?\r?\n")

# Result of parsing the record header at the current stream position: the header fields, the header
# length, the declared block length, and the terminator that must follow the block.
ParsedHeader = tuple[dict, int, int, bytes]


class ArchiveStream:
    """Buffered reader that decompresses a file lazily and skips corrupt gzip members."""

    def __init__(self, content: memoryview):
        self.offset = 0
        self.n_damaged = 0
        self._content = content
        self._scout: ArchiveStream | None = None
        self._held = bytearray()
        self._chunks = (
            self._inflated(content)
            if _GZIP_MAGIC.match(content)
            else _iter_chunks(content, 0)
        )

    def peek(self, length: int, start: int = 0) -> bytes:
        """Return up to ``length`` bytes from ``start`` without consuming them."""
        while len(self._held) < start + length and self._fetch():
            pass
        return bytes(self._held[start : start + length])

    def glance(self, length: int, start: int) -> bytes:
        """Like ``peek``, but use a lookahead stream to avoid buffering up to a distant ``start``."""
        if start <= max(len(self._held), _MAX_UNVERIFIED_BYTES):
            return self.peek(length, start)
        target_offset = self.offset + start
        if self._scout is None or self._scout.offset > target_offset:
            self._scout = ArchiveStream(self._content)
        lookahead = self._scout
        while lookahead.offset < target_offset and (
            lookahead._held or lookahead._fetch()
        ):
            lookahead.skip(min(len(lookahead._held), target_offset - lookahead.offset))
        return lookahead.peek(length)

    def line(self, start: int = 0) -> bytes:
        """Peek at the bytes from ``start`` through the next line feed, or to the end of the file."""
        search_from = start
        while (end := self._held.find(b"\n", search_from)) < 0:
            search_from = max(len(self._held), start)
            if not self._fetch():
                return bytes(self._held[start:])
        return bytes(self._held[start : end + 1])

    def skip(self, length: int) -> None:
        """Consume ``length`` bytes, which must already be buffered."""
        del self._held[:length]
        self.offset += length

    def _fetch(self) -> bool:
        chunk = next(self._chunks, None)
        self._held += chunk or b""
        return chunk is not None

    def _inflated(self, content: memoryview) -> Iterator[bytes]:
        end = 0
        while magic_match := _GZIP_MAGIC.search(content, end):
            self.n_damaged += any(content[end : magic_match.start()])
            decompressor = zlib.decompressobj(wbits=31)
            end = magic_match.start()
            try:
                for chunk in _iter_chunks(content, end):
                    yield decompressor.decompress(chunk)
                    end += len(chunk) - len(decompressor.unused_data)
                    if decompressor.eof:
                        break
            except zlib.error:
                pass
            if not decompressor.eof:
                self.n_damaged += 1
                end = magic_match.end()
        self.n_damaged += any(content[end:])


def read_records(
    spark: SparkSession,
    path: str,
    parser_factory: Callable[[], Callable],
    header_ddl: str,
) -> DataFrame:
    """Read the records of a file, or of all files under a directory, recursively.

    ``parser_factory`` is called once per file and returns a function that gives the stream's next
    ``ParsedHeader``, or None. Each row has the header fields declared in ``header_ddl``, the
    ``file`` path relative to the directory, the ``offset`` in the decompressed file, and the record
    block split into ``http_head`` (empty unless the block starts with an HTTP response) and
    ``payload``. An unreadable byte range yields one row with ``fault`` set, and parsing resumes at
    the next header. The fault is "header", "length" or, for corrupt gzip data, "compression".
    """
    schema = StructType.fromDDL(
        f"file string, offset long, fault string, {header_ddl}, http_head binary, payload binary"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, content in chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            stream = ArchiveStream(memoryview(content.as_buffer()).cast("B"))
            buffer = []
            flushed_offset = 0
            file_field = {"file": file_name.as_py()}
            for record in _iter_records(stream, parser_factory()):
                buffer.append(record | file_field)
                if stream.offset - flushed_offset >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, flushed_offset = [], stream.offset
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    root = F.lit(HadoopFiles(spark).qualified(path).rstrip("/") + "/")
    relative_path = F.substr("path", F.length(root) + 1)
    basename = F.substring_index("path", "/", -1)
    file_col = F.when(F.startswith("path", root), relative_path).otherwise(basename)
    files = spark.read.load(escape_glob(path), "binaryFile", recursiveFileLookup=True)
    return files.select(file_col.alias("file"), "content").mapInArrow(
        parse_files, schema
    )


def write_records(
    records: DataFrame,
    output_dir: str,
    extension: str,
    make_file_header: Callable[[bytes], bytes],
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write serialized records to numbered files in a new directory, one gzip member per record.

    ``records`` must have a single column. Each file starts with the result of calling
    ``make_file_header`` on its first record, and rolls over once it reaches ``target_file_bytes``.
    An empty DataFrame produces one empty file.
    """

    def pack_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = bytearray()
        for record in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            for member in [record] if content else [make_file_header(record), record]:
                content += gzip.compress(member, COMPRESSION_LEVEL, mtime=0)
            if len(content) >= target_file_bytes:
                yield _to_text_writer_row(content)
                content = bytearray()
        if content:
            yield _to_text_writer_row(content)

    file_contents = records.toDF("record").mapInArrow(pack_files, "content binary")
    writer = file_contents.selectExpr("string(content)").write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    fs = HadoopFiles(records.sparkSession)
    part_files = [name for name in fs.names(output_dir) if name.endswith(".txt")]
    renames = [
        (f"{output_dir}/{name}", f"{output_dir}/{i:08}{extension}")
        for i, name in enumerate(part_files)
    ]
    run_concurrently(records.sparkSession, lambda paths: fs.move(*paths), renames)


def decode_header(raw: bytes) -> str:
    """Decode header bytes as UTF-8, falling back to percent-encoding the non-ASCII bytes."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return quote_from_bytes(raw, safe=bytes(range(128)))


def _iter_records(
    stream: ArchiveStream, parse_header: Callable[[ArchiveStream], ParsedHeader | None]
) -> Iterator[dict]:
    is_resyncing, n_damaged = False, 0
    while True:
        line = stream.line()
        if stream.n_damaged > n_damaged and not is_resyncing:
            yield {"offset": stream.offset, "fault": "compression"}
            is_resyncing = True
        n_damaged = stream.n_damaged
        if not line:
            return
        if not line.strip():
            stream.skip(len(line))
            continue
        header = parse_header(stream)
        block = header and _read_block(stream, *header[1:])
        if block is None:
            if not is_resyncing:
                yield {
                    "offset": stream.offset,
                    "fault": "length" if header else "header",
                }
            stream.skip(len(line))
        else:
            payload_start = (
                http_match.end()
                if (http_match := _HTTP_HEADERS_PATTERN.match(block))
                else 0
            )
            block_fields = {
                "offset": stream.offset,
                "http_head": block[:payload_start],
                "payload": block[payload_start:],
            }
            yield header[0] | block_fields
            stream.skip(header[1] + len(block))
        is_resyncing = block is None


def _read_block(
    stream: ArchiveStream, start: int, length: int, terminator: bytes
) -> bytes | None:
    """Return the block if it is complete and followed by ``terminator`` or EOF, otherwise None."""
    tail = stream.glance(1 + len(terminator), start + length - 1)
    is_complete = tail and terminator.startswith(tail[1:])
    return stream.peek(length, start) if is_complete else None


def _iter_chunks(content: memoryview, start: int) -> Iterator[memoryview]:
    return (
        content[offset : offset + _CHUNK_BYTES]
        for offset in range(start, len(content), _CHUNK_BYTES)
    )


def _to_text_writer_row(content: bytearray) -> pa.RecordBatch:
    """Wrap a file's content in one row, minus the final zero byte that Spark's text writer appends.

    A gzip member ends in a zero byte unless its uncompressed size is 16 MiB or more. In that case
    an empty member is appended first.
    """
    zero_terminated = content + gzip.compress(b"", mtime=0) if content[-1] else content
    return pa.record_batch(
        {"content": pa.array([memoryview(zero_terminated)[:-1]], pa.binary())}
    )
