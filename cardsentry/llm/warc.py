"""WARC archives in zstandard form: one frame per record, dictionary in a leading skippable frame."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.common import stored
from cardsentry.llm.shared_files import one_task_each, open_existing, open_new
from cardsentry.session import new_run_dir

#: Magic numbers of the dictionary frame, of ordinary frames and of dictionaries.
DICTIONARY_FRAME, FRAME, DICTIONARY = b"\x5d\x2a\x4d\x18", b"\x28\xb5\x2f\xfd", b"\x37\xa4\x30\xec"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
_SAMPLE_BYTES, _DICTIONARY_BYTES, _READ_BYTES = 4 << 20, 32 << 10, 1 << 20


class WarcError(ValueError):
    """An archive breaks the format."""


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes

    @property
    def http(self) -> tuple[dict[str, str], bytes]:
        """Headers and body of the HTTP message in the block."""
        head, _, body = self.block.partition(b"\r\n\r\n")
        return _headers(head.decode("utf-8").split("\r\n")[1:]), body


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(lines: list[str]) -> dict[str, str]:
    found = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not name.strip():
            raise WarcError(f"no header line: {line[:80]!r}")
        found[name.strip().lower()] = value.strip()
    return found


def parse_record(data: bytes) -> Record:
    """Check one decoded frame: version, required headers, length, closing blank lines."""
    head, end, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not end or version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcError(f"no WARC record: {data[:20]!r}")
    headers = _headers(lines)
    if absent := [name for name in REQUIRED if name not in headers]:
        raise WarcError(f"record without {', '.join(absent)}")
    length = headers["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise WarcError(f"{headers['warc-record-id']}: Content-Length {length}, but {len(rest) - 4} bytes")
    record = Record(headers, rest[:-4])
    if headers["warc-type"] == "response" and "warc-payload-digest" in headers:
        if headers["warc-payload-digest"] != f"sha1:{payload_digest(record.http[1])}":
            raise WarcError(f"{headers['warc-record-id']}: payload digest differs")
    return record


def read_archive(uri: str) -> Iterator[Record]:
    """Stream the records of one archive; memory holds one record at a time."""
    with open_existing(uri) as source:
        data = source.read(8)
        unpacker = zstandard.ZstdDecompressor()
        if data[:4] == DICTIONARY_FRAME:
            content = source.read(int.from_bytes(data[4:], "little"))
            if content[:4] == FRAME:
                content = zstandard.ZstdDecompressor().decompress(content)
            if content[:4] != DICTIONARY:
                raise WarcError(f"{uri}: the first frame holds no dictionary")
            unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            data = b""
        while data := data or source.read(_READ_BYTES):
            frame, parts = unpacker.decompressobj(), []
            while True:
                try:
                    parts.append(frame.decompress(data))
                except zstandard.ZstdError as error:
                    raise WarcError(f"{uri}: broken frame: {error}") from error
                if frame.eof:
                    data = frame.unused_data
                    break
                if not (data := source.read(_READ_BYTES)):
                    raise WarcError(f"{uri}: it ends within a record")
            yield parse_record(b"".join(parts))


def _record_bytes(page: dict, payload: bytes, digest: str) -> bytes:
    """A response, or a revisit with the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    url = "".join(c for c in page["url"] or "" if c.isprintable())
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page['id']}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for the file's records, or none where there is too little to learn from."""
    if len(samples) < 16 or sum(map(len, samples)) < 8 * _DICTIONARY_BYTES:
        return None
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return None


class _Writer:
    """One archive; its first records are held back to train the dictionary on."""

    def __init__(self, uri: str):
        self.uri, self.held, self.size, self.count = uri, [], 0, 0
        self.out, self.packer = None, None

    def add(self, record: bytes) -> None:
        self.count += 1
        self.size += len(record)
        if self.packer:
            self.out.write(self.packer.compress(record))
        else:
            self.held.append(record)
            if self.size >= _SAMPLE_BYTES:
                self._start()

    def _start(self) -> None:
        self.out, learned = open_new(self.uri), _dictionary(self.held)
        self.packer = zstandard.ZstdCompressor(level=3, dict_data=learned) if learned else zstandard.ZstdCompressor(level=3)
        if learned:
            content = zstandard.ZstdCompressor().compress(learned.as_bytes())
            self.out.write(DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content)
        for record in self.held:
            self.out.write(self.packer.compress(record))
        self.held = []

    def close(self) -> None:
        if not self.packer:
            self._start()
        self.out.close()


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = 0, archive_bytes: int = 1 << 28) -> DataFrame:
    """Write a record for every page; returns ``path`` and ``n_records`` of each archive.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest id is stored in full and the others refer to it. A null
    html is an empty payload. Rows without an id are stored in full. Rows that
    repeat the largest id are all stored in full. A task that is tried
    again writes under new names, and only archives in the returned list count.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).cast("binary").alias("payload")).withColumn("sha1", F.sha1("payload"))
    same = (rows.where((F.length("payload") >= min_revisit_bytes) & F.col("id").isNotNull())
            .groupBy("sha1").agg(F.max("id").alias("newest"), F.min("id").alias("oldest"))
            .where("newest > oldest").select("sha1", "newest"))
    rows = rows.join(stored(same, "equal-payloads"), "sha1", "left").select(
        "id", "url", "payload", F.expr("nullif(newest, id)").alias("refers_to"))
    folder = new_run_dir(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, writer = [], None
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                for page in batch.slice(start, 64).to_pylist():
                    writer = writer or _Writer(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                    if page["id"] is None:
                        page["refers_to"] = None
                    writer.add(_record_bytes(page, page["payload"], payload_digest(page["payload"])))
                    if writer.size >= archive_bytes:
                        writer.close()
                        done, writer = [*done, (writer.uri, writer.count)], None
        if writer:
            writer.close()
            done.append((writer.uri, writer.count))
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.string()),
                                          pa.array([x[1] for x in done], pa.int64())], names=["path", "n_records"])

    return stored(rows.mapInArrow(write, "path string, n_records long"), "archive-list")


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the listed archives, checked as it is read.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` and ``payload_bytes`` (both of the full payload, for
    revisits too) and ``payload`` (null for revisits). A broken archive fails.
    """
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for record in read_archive(path):
                    http, body = record.http
                    kind = record.headers["warc-type"]
                    rows.append({
                        "page_id": _page_id(record.headers["warc-record-id"]),
                        "url": record.headers.get("warc-target-uri"), "record_type": kind,
                        "refers_to": _page_id(record.headers.get("warc-refers-to")),
                        "payload_digest": record.headers.get("warc-payload-digest", "").removeprefix("sha1:"),
                        "payload_bytes": int(http["content-length"]), "payload": None if kind == "revisit" else body})
                    size += len(body) + 200
                    if size >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return archives.select("path").repartition(one_task_each(archives)).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
              "payload_bytes long, payload binary")
