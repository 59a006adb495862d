"""Write WARC files and split existing ones into records, tolerating corruption."""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from itertools import chain
from typing import NamedTuple
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from plangap.llm.tasks import create_file, map_batches
from plangap.sources import folders
from plangap.sources.parquet import write_table

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_HEADER_BYTES = 2**16
_STEP_BYTES = 2**13
_WINDOW_BYTES = 2**22

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\nContent-Length: *(\d{1,18})\r\n", re.IGNORECASE
)
_TARGET_URI_PATTERN = re.compile(rb"\r\nWARC-Target-URI: *([^\r]*)\r\n", re.IGNORECASE)


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, target_file_bytes: int = 2**30
) -> DataFrame:
    """Write each page's `html` as a gzipped resource record and return the record index.

    The index has page_id, file, offset and length, and is written last, as the table `index`. The
    folder must not exist yet, and must be in storage shared by all executors. Pages are
    hash-partitioned into one file per shuffle partition, or more if the files would exceed
    `target_file_bytes` uncompressed.

    Null html produces an empty record, and a null url omits the target URI header. Control
    characters and spaces in a url are percent-encoded. Duplicate rows and null ids are written
    normally. Empty input produces no WARC files. Other columns are ignored.
    """
    spark = pages.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(folder)
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "binary(url) AS url",
        "binary(coalesce(html, '')) AS html",
    )
    n_bytes = pages.selectExpr("zeroifnull(sum(octet_length(html)))").first()[0]
    n_files = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-n_bytes // target_file_bytes),
    )
    partitioned = pages.repartition(n_files, "page_id", "url").sortWithinPartitions(
        *pages.columns
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = "page_id long, file string, offset long, length long"
    index = map_batches(partitioned, partial(_write_file, folder, date), schema)
    return write_table(index, folder, "index")


def build_resource_record(
    record_id: str, url: bytes | None, date: str, content: bytes
) -> bytes:
    """Build an uncompressed WARC 1.1 resource record."""
    header_lines = [
        b"WARC/1.1",
        b"WARC-Type: resource",
        f"WARC-Record-ID: <urn:uuid:{record_id}>".encode(),
        f"WARC-Date: {date}".encode(),
        b"WARC-Block-Digest: sha1:" + b32encode(sha1(content).digest()),
        b"Content-Type: text/html; charset=utf-8",
        b"Content-Length: %d" % len(content),
    ]
    if url is not None:
        escaped_url = re.sub(
            rb"[\x00-\x20\x7f]", lambda match: b"%%%02X" % match[0][0], url
        )
        header_lines.append(b"WARC-Target-URI: " + escaped_url)
    return b"\r\n".join(header_lines) + _BLANK_LINE + content + _BLANK_LINE


class Span(NamedTuple):
    """A byte range in a file: either a valid record or the unparseable bytes between records."""

    offset: int
    length: int
    is_record: bool
    target_uri: str | None = None


class WarcFile:
    """WARC reader with a bounded buffer, for uncompressed files or one gzip member per record."""

    def __init__(self, file: pa.NativeFile, is_gzipped: bool):
        self._file = file
        self._size = file.size()
        self._is_gzipped = is_gzipped
        self._window, self._window_at = b"", 0

    def spans(self) -> Iterator[Span]:
        """Yield contiguous spans covering the file. After corruption, resume at the next record."""
        prev_end = pos = 0
        while pos < self._size:
            end, header = (
                self._member_at(pos) if self._is_gzipped else self._record_at(pos)
            )
            if not header.startswith(_RECORD_START):
                pos = self._find(
                    _GZIP_MAGIC if self._is_gzipped else _RECORD_START, pos + 1
                )
                continue
            if prev_end < pos:
                yield Span(prev_end, pos - prev_end, False)
            uri_match = _TARGET_URI_PATTERN.search(
                header.partition(_BLANK_LINE)[0] + b"\r\n"
            )
            yield Span(
                pos,
                end - pos,
                True,
                uri_match and uri_match[1].decode(errors="replace"),
            )
            prev_end = pos = end
        if prev_end < self._size:
            yield Span(prev_end, self._size - prev_end, False)

    def content(self, span: Span) -> Iterator[bytes]:
        """Yield the raw bytes of a span in chunks."""
        end = span.offset + span.length
        for pos in range(span.offset, end, _WINDOW_BYTES):
            yield self._read(pos, min(_WINDOW_BYTES, end - pos))

    def _member_at(self, pos: int) -> tuple[int, bytes]:
        """Return the end offset and leading decompressed bytes of the gzip member at `pos`.

        The bytes are empty unless the member passes its checksum.
        """
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        header = b""
        while not decompressor.eof and (chunk := self._read(pos, _STEP_BYTES)):
            try:
                header += decompressor.decompress(chunk)[: _HEADER_BYTES - len(header)]
            except zlib.error:
                break
            pos += len(chunk) - len(decompressor.unused_data)
        return pos, header if decompressor.eof else b""

    def _record_at(self, pos: int) -> tuple[int, bytes]:
        """Return the end offset and header of the uncompressed record at `pos`.

        The header is empty if Content-Length is missing or incorrect.
        """
        content_start = self._find(_BLANK_LINE, pos) + len(_BLANK_LINE)
        header = self._read(pos, min(content_start - pos, _HEADER_BYTES))
        if not (length_match := _CONTENT_LENGTH_PATTERN.search(header)):
            return pos, b""
        content_end = content_start + int(length_match[1])
        is_terminated = self._read(content_end, len(_BLANK_LINE)) == _BLANK_LINE
        return content_end + len(_BLANK_LINE), header if is_terminated else b""

    def _find(self, marker: bytes, start: int) -> int:
        for pos in range(start, self._size, _STEP_BYTES):
            if (
                index := self._read(pos, _STEP_BYTES + len(marker) - 1).find(marker)
            ) >= 0:
                return pos + index
        return self._size

    def _read(self, pos: int, n_bytes: int) -> bytes:
        end = min(pos + n_bytes, self._size)
        if pos >= end:
            return b""
        if pos < self._window_at or end > self._window_at + len(self._window):
            self._window = self._file.read_at(min(_WINDOW_BYTES, self._size - pos), pos)
            self._window_at = pos
        return self._window[pos - self._window_at : end - self._window_at]


def _write_file(
    folder: str, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():07d}.warc.gz"
    with create_file(f"{folder}/{file_name}") as file:
        for pages in chain([first_batch], batches):
            offsets, lengths = [], []
            for url, html in zip(pages["url"], pages["html"]):
                offsets.append(file.tell())
                record_id = uuid5(NAMESPACE_URL, f"{date}/{file_name}/{offsets[-1]}")
                record = build_resource_record(
                    str(record_id), url.as_py(), date, html.as_py()
                )
                lengths.append(file.write(zlib.compress(record, 3, _GZIP_FORMAT)))
            columns = [
                pages["page_id"],
                pa.repeat(file_name, len(pages)),
                offsets,
                lengths,
            ]
            yield pa.record_batch(
                columns, names=["page_id", "file", "offset", "length"]
            )
