"""Read and write WARC archives (ISO 28500), uncompressed or with one gzip member per record.

Files are distributed across tasks, with large files split at record boundaries. They are streamed,
so a task holds one record at a time. Corrupt data never fails a read: unparseable bytes up to the
next record are reported as a single unreadable byte range.
"""

import gzip
import hashlib
import io
import re
import sys
import uuid
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import pairwise
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankloom.llm.files import BUFFER_BYTES, SharedFolder
from rankloom.llm.tasks import iter_slices
from rankloom.llm.text import sanitize_text
from rankloom.session import create_local_df
from rankloom.sources.storage import require_paths_absent

SUFFIXES = (".warc", ".warc.gz")
RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, sha256 binary, is_readable boolean,"
    " headers map<string, string>, block binary"
)
GZIP_MAGIC = b"\x1f\x8b\x08"
WARC_MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
HEADER_FIELD = re.compile(r"\r\n([^:\s]+):[ \t]*([^\r]*(?:\r\n[ \t][^\r]*)*)")
MAX_HEADER_BYTES = 1 << 20
# Read compressed input in small chunks, since it can expand by a factor of 1000.
INFLATE_BYTES = 4096
BATCH_BYTES = 4 << 20
# Crawlers rotate files at about 1 GB, so typical crawl files are not split.
SPLIT_BYTES = 2 << 30
SPAN_SCHEMA = "file string, start bigint, stop bigint"
# Adds the start offset of a span's first record (`stop` if none) and the end offset of its last.
PROBE_SCHEMA = f"{SPAN_SCHEMA}, first bigint, end bigint"


class Span(NamedTuple):
    """A byte range in a file."""

    file: str
    start: int
    stop: int


class Record(NamedTuple):
    """A parsed record: its end offset, headers keyed by lowercase name, and content block."""

    end: int
    headers: dict[str, str]
    block: bytes | None


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    *,
    compress: bool = True,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one ``resource`` record per row to a new folder, one file per non-empty partition.

    Null URLs and pages are written as empty, and control characters in a URL are percent-encoded.
    Record ids are derived from the row's id and URL, so task retries write identical bytes.
    Duplicate rows are preserved, other columns are ignored, and empty input produces an empty
    folder.
    """
    require_paths_absent(pages.sparkSession, path)
    folder = SharedFolder.at(pages.sparkSession, path)
    folder.make()
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def serialize_records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for row_slice in iter_slices(batch["body"]):
                for row in batch[row_slice].to_pylist():
                    record = _format_record(date, **row)
                    yield (
                        gzip.compress(record, compresslevel=1, mtime=0)
                        if compress
                        else record
                    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():06d}{SUFFIXES[compress]}"
        records = serialize_records(batches)
        if first_record := next(records, None):
            with folder.create(file_name) as stream:
                stream.write(first_record)
                stream.writelines(records)
            yield pa.record_batch({"file": [file_name]})

    columns = [
        F.col(id_column).cast("string").alias("key"),
        sanitize_text(url).alias("url"),
        F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("body"),
    ]
    pages.select(*columns).mapInArrow(write_partition, "file string").count()


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    blocks: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read all WARC files under a folder, returning one row per record or unreadable byte range.

    A file's rows cover each of its bytes exactly once, and ``sha256`` is computed over the raw
    stored bytes. ``headers`` and ``block`` are null where ``is_readable`` is false, and ``block``
    is always null if ``blocks`` is false. An empty folder or file produces no rows.

    Files larger than ``split_bytes`` are split across tasks. This requires an extra pass to find
    record boundaries and does not affect the result.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be at least 1")
    folder = SharedFolder.at(spark, path)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_span(stream: BinaryIO, span: Span) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in _Scanner(stream, span, blocks).rows():
            rows.append(row)
            buffered_bytes += max(row["length"], len(row.get("block") or b""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return _map_spans(
        spark,
        folder,
        _compute_file_splits(spark, folder, split_bytes),
        read_span,
        RECORD_SCHEMA,
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read ``url`` and ``html`` from ``resource`` and ``response`` records, minus HTTP headers."""
    warc_type = F.col("headers")["warc-type"]
    block = sanitize_text(F.col("block").cast("string"))
    body = F.get(F.split(block, BLANK_LINE.decode(), 2), 1)
    return (
        read_warc(spark, path)
        .where(warc_type.isin("resource", "response"))
        .select(
            "file",
            "offset",
            F.col("headers")["warc-target-uri"].alias("url"),
            F.when(warc_type == "response", body).otherwise(block).alias("html"),
        )
    )


def _compute_file_splits(
    spark: SparkSession, folder: SharedFolder, split_bytes: int
) -> list[Span]:
    """Compute file splits aligned to the record boundaries that a sequential read would find.

    All splits are probed in parallel, each from its start offset. A record may contain a nested
    archive, so a probe is accepted only if it found nothing inside the last record of the preceding
    splits. Otherwise it is retried from that record's end. One row per split is collected to the
    driver.
    """
    file_sizes = {
        name: size for name, size in folder.sizes().items() if name.endswith(SUFFIXES)
    }
    splits = [
        Span(name, *bounds)
        for name, size in file_sizes.items()
        if size > split_bytes
        for bounds in pairwise([*range(0, size, split_bytes), size])
    ]
    pending, probes, confirmed = splits, {}, []
    while pending:
        probe_results = _map_spans(
            spark, folder, pending, _probe, PROBE_SCHEMA
        ).collect()
        probes |= {(probe.file, probe.stop): probe for probe in probe_results}
        pending = []
        confirmed = []
        end_offsets = Counter()
        for name, start, stop in splits:
            probe, resume_offset = probes[name, stop], max(start, end_offsets[name])
            if resume_offset >= stop:
                continue
            if not probe.start <= resume_offset <= probe.first:
                pending.append(Span(name, resume_offset, stop))
            elif probe.first < stop:
                confirmed.append(probe)
            end_offsets[name] = probe.end
    split_points = {name: {0, size} for name, size in file_sizes.items()}
    for probe in confirmed:
        split_points[probe.file].add(probe.first)
    return [
        Span(name, *bounds)
        for name in split_points
        for bounds in pairwise(sorted(split_points[name]))
    ]


def _probe(stream: BinaryIO, span: Span) -> Iterator[pa.RecordBatch]:
    first_offset, end_offset = span.stop, span.start
    for offset, record in _Scanner(stream, span, with_blocks=False).records():
        first_offset = min(first_offset, offset)
        end_offset = record.end
    yield pa.RecordBatch.from_pylist(
        [span._asdict() | {"first": first_offset, "end": end_offset}]
    )


def _map_spans(
    spark: SparkSession,
    folder: SharedFolder,
    spans: list[Span],
    func: Callable[[BinaryIO, Span], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each span and its open file, using one task per span."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for span in (Span(**row) for batch in batches for row in batch.to_pylist()):
            with io.BufferedReader(folder.open(span.file), BUFFER_BYTES) as stream:
                yield from func(stream, span)

    indexed_spans = ((index, *span) for index, span in enumerate(spans))
    return (
        create_local_df(spark, indexed_spans, f"number int, {SPAN_SCHEMA}")
        .repartitionById(max(len(spans), 1), "number")
        .drop("number")
        .mapInArrow(process_partition, schema)
    )


def _format_record(date: str, key: str | None, url: str, body: bytes) -> bytes:
    target_uri = re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url)
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {key}').urn}>\r\n"
        f"WARC-Date: {date}\r\n"
        f"WARC-Target-URI: {target_uri}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(body)}"
    )
    return header.encode() + BLANK_LINE + body + BLANK_LINE


def _parse_header(raw_header: bytes) -> tuple[dict[str, str], int] | None:
    """Return a WARC header's fields and content length, or ``None`` if the header is invalid."""
    text = raw_header.decode(errors="replace")
    headers = {name.lower(): value for name, value in HEADER_FIELD.findall(text)}
    length_match = re.fullmatch(r"[0-9]{1,18}\s*", headers.get("content-length", ""))
    return (
        (headers, int(length_match[0]))
        if length_match and raw_header.startswith(WARC_MAGIC)
        else None
    )


class _Scanner:
    """Parses a span of an open file into records and unreadable byte ranges."""

    def __init__(self, stream: BinaryIO, span: Span, with_blocks: bool):
        self._stream = stream
        self._span = span
        self._with_blocks = with_blocks
        self._size = stream.seek(0, io.SEEK_END)
        is_gzip = span.file.endswith(".gz")
        self._magic = GZIP_MAGIC if is_gzip else WARC_MAGIC
        self._record_at = self._gzip_record_at if is_gzip else self._plain_record_at

    def records(self) -> Iterator[tuple[int, Record]]:
        """Yield ``(offset, record)`` for records starting in the span. The last may end past it."""
        _, offset, stop = self._span
        while offset < stop:
            if (record := self._record_at(offset)) is None:
                offset = self._find(self._magic, offset + 1, stop)
            else:
                yield offset, record
                offset = record.end

    def rows(self) -> Iterator[dict]:
        _, position, stop = self._span
        for offset, record in self.records():
            if position < offset:
                yield self._stretch(position, offset)
            record_fields = {
                "is_readable": True,
                "headers": record.headers,
                "block": record.block,
            }
            yield self._stretch(offset, record.end) | record_fields
            position = record.end
        if position < stop:
            yield self._stretch(position, stop)

    def _stretch(self, start: int, end: int) -> dict:
        hasher = hashlib.sha256()
        for offset in range(start, end, BUFFER_BYTES):
            hasher.update(self._read(offset, min(BUFFER_BYTES, end - offset)))
        location = {"file": self._span.file, "offset": start, "length": end - start}
        return location | {"sha256": hasher.digest(), "is_readable": False}

    def _plain_record_at(self, offset: int) -> Record | None:
        header_end = self._find(
            BLANK_LINE, offset, min(offset + MAX_HEADER_BYTES, self._size)
        )
        if not (parsed := _parse_header(self._read(offset, header_end - offset))):
            return None
        (headers, size), start = parsed, header_end + len(BLANK_LINE)
        end = start + size + len(BLANK_LINE)
        if end > self._size or self._read(start + size, len(BLANK_LINE)) != BLANK_LINE:
            return None
        return Record(
            end, headers, self._read(start, size) if self._with_blocks else None
        )

    def _gzip_record_at(self, offset: int) -> Record | None:
        inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        content = bytearray()
        inflated_bytes = 0
        max_buffer_bytes = sys.maxsize if self._with_blocks else MAX_HEADER_BYTES
        self._stream.seek(offset)
        try:
            while not inflater.eof and (compressed := self._stream.read(INFLATE_BYTES)):
                chunk = inflater.decompress(compressed)
                content += chunk[: max_buffer_bytes - len(content)]
                inflated_bytes += len(chunk)
        except zlib.error:
            return None
        header_end = content.find(BLANK_LINE, 0, MAX_HEADER_BYTES)
        if (
            not inflater.eof
            or header_end < 0
            or not (parsed := _parse_header(content[:header_end]))
        ):
            return None
        (headers, size), start = parsed, header_end + len(BLANK_LINE)
        if not start + size <= inflated_bytes <= start + size + len(BLANK_LINE):
            return None
        block = bytes(content[start : start + size]) if self._with_blocks else None
        return Record(self._stream.tell() - len(inflater.unused_data), headers, block)

    def _find(self, pattern: bytes, start: int, end: int) -> int:
        for offset in range(start, end, INFLATE_BYTES):
            if (
                index := self._read(offset, INFLATE_BYTES + len(pattern) - 1).find(
                    pattern
                )
            ) >= 0:
                return offset + index
        return end

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
