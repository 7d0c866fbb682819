"""Token files: ids in fixed-size blocks, split into byte planes, each plane compressed.

Layout of a file: the magic bytes, the blocks, a footer, the footer's length (8
bytes, little-endian) and the magic again. A block holds ``BLOCK`` ids (the last
one fewer) as four planes: the lowest bytes of all ids, then the next ones, up
to the highest. Each plane is a zstandard frame. The footer is two Arrow tables:
the index of blocks (offset, ids, bytes of each plane) and the documents in
order with their numbers of ids.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from cardsentry.llm.common import stored
from cardsentry.llm.shared_files import one_task_each, open_existing, open_new
from cardsentry.llm.word_encoder import word_encoder
from cardsentry.session import new_run_dir

MAGIC = b"TOKPLANE"
BLOCK = 1 << 16
_FILES = "part int, seq int, path string, n_docs long, n_tokens long"


def _table_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _squeezed(ids: np.ndarray) -> bytes:
    """Ids of one document in byte planes, compressed, for their way between tasks."""
    return zstandard.compress(np.ascontiguousarray(ids.view(np.uint8).reshape(len(ids), -1).T).tobytes(), 1)


def _expanded(packed: bytes, width: np.dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(width.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(width).ravel()


class TokenFileWriter:
    """Writes documents' ids to one file."""

    def __init__(self, uri: str):
        self.uri, self.out = uri, open_new(uri)
        self.out.write(MAGIC)
        self.packer = zstandard.ZstdCompressor(level=1)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_tokens = 0
        self.index: list[dict] = []
        self.docs: list[int | None] = []
        self.sizes: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.sizes.append(len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_tokens += len(ids)
        if self.n_waiting >= BLOCK:
            joined = np.concatenate(self.waiting)
            whole = len(joined) // BLOCK * BLOCK
            for start in range(0, whole, BLOCK):
                self._block(joined[start:start + BLOCK])
            self.waiting, self.n_waiting = [joined[whole:]], len(joined) - whole

    def _block(self, ids: np.ndarray) -> None:
        planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
        packed = [self.packer.compress(np.ascontiguousarray(plane)) for plane in planes]
        self.index.append({"offset": self.out.tell(), "n_ids": len(ids), "bytes": [len(p) for p in packed]})
        self.out.write(b"".join(packed))

    def close(self) -> None:
        if self.n_waiting:
            self._block(np.concatenate(self.waiting))
        index = pa.Table.from_pylist(self.index, pa.schema(
            [("offset", pa.int64()), ("n_ids", pa.int64()), ("bytes", pa.list_(pa.int64()))]))
        docs = pa.table({"doc_id": pa.array(self.docs, pa.int64()), "n_ids": pa.array(self.sizes, pa.int64())})
        first, second = _table_bytes(index), _table_bytes(docs)
        footer = len(first).to_bytes(8, "little") + first + second
        self.out.write(footer + len(footer).to_bytes(8, "little") + MAGIC)
        self.out.close()


class TokenFileReader:
    """Reads a token file: all documents in order, or any single block."""

    def __init__(self, uri: str):
        self.source = open_existing(uri)
        size = self.source.size()
        tail = self.source.read_at(16, size - 16) if size >= 24 else b""
        if tail[8:] != MAGIC or self.source.read_at(8, 0) != MAGIC:
            raise ValueError(f"{uri} is no whole token file")
        length = int.from_bytes(tail[:8], "little")
        footer = self.source.read_at(length, size - 16 - length)
        cut = 8 + int.from_bytes(footer[:8], "little")
        self.index = pa.ipc.open_stream(footer[8:cut]).read_all().to_pylist()
        self.docs = pa.ipc.open_stream(footer[cut:]).read_all()
        self.unpacker = zstandard.ZstdDecompressor()

    def block(self, number: int) -> np.ndarray:
        entry = self.index[number]
        packed = self.source.read_at(sum(entry["bytes"]), entry["offset"])
        planes, at = np.empty((4, entry["n_ids"]), np.uint8), 0
        for i, length in enumerate(entry["bytes"]):
            planes[i] = np.frombuffer(self.unpacker.decompress(packed[at:at + length]), np.uint8)
            at += length
        return np.ascontiguousarray(planes.T).view("<u4").ravel()

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        held, number = np.empty(0, np.uint32), 0
        for doc_id, size in zip(self.docs["doc_id"].to_pylist(), self.docs["n_ids"].to_pylist(), strict=True):
            parts, missing = [held[:size]], size - len(held)
            held = held[size:]
            while missing > 0:
                held = self.block(number)
                number += 1
                parts.append(held[:missing])
                held, missing = held[missing:], missing - len(held)
            yield doc_id, np.concatenate(parts)


def write_token_files(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 1, file_tokens: int = 1 << 26,
                      shuffled: bool = False) -> DataFrame:
    """Encode whole texts and write them in ascending id order, or in a random one; returns the list of files.

    Each document's ids end with ``end_id``; a null text has that id alone.
    Rows without an id come first, and rows that repeat an id stand side by
    side. Columns: ``path``, ``n_docs``, ``n_tokens`` and ``start`` (number of
    ids in all files before). A task that is tried again writes under new names,
    and only files in the returned list count.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as source:
        definition = source.read()
    folder = new_run_dir(docs.sparkSession, "token-files")
    largest = max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id)
    width = np.dtype("<u2" if largest < 1 << 16 else "<u4")

    pack, unpack = (_squeezed, _expanded) if shuffled else (np.ndarray.tobytes, np.frombuffer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            ids = [np.append(np.frombuffer(encoder.encode(text.as_py()), np.uint32), np.uint32(end_id)).astype(width)
                   for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(map(pack, ids), pa.binary())], names=["id", "place", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, done = TaskContext.get().partitionId(), None, []
        for batch in batches:
            for doc_id, ids in zip(batch.column(0), batch.column(2), strict=True):
                if writer is None:
                    writer = TokenFileWriter(f"{folder}/{part:06d}-{len(done):04d}-{uuid.uuid4().hex}.tok")
                writer.add(doc_id.as_py(), unpack(ids.as_py(), width).astype(np.uint32))
                if writer.n_tokens >= file_tokens:
                    writer.close()
                    done, writer = [*done, writer], None
        if writer:
            writer.close()
            done.append(writer)
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "seq": i, "path": w.uri, "n_docs": len(w.docs), "n_tokens": w.n_tokens}
             for i, w in enumerate(done)],
            pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()),
                       ("n_tokens", pa.int64())]))

    doc_id = F.col(id_col).cast("long")
    if shuffled:
        # Ids take less room than texts, so texts are encoded before they move.
        place = F.xxhash64(doc_id, F.monotonically_increasing_id())
        encoded = docs.select(doc_id.alias("id"), place.alias("place"), F.col(text_col).alias("text")).mapInArrow(
            encode, "id long, place long, ids binary")
        written = encoded.repartition("place").sortWithinPartitions("place").mapInArrow(write, _FILES)
    else:
        # Finding the ranges reads the ids twice, so texts are encoded after they have moved.
        rows = docs.select(doc_id.alias("id"), doc_id.alias("place"), F.col(text_col).alias("text"))
        written = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
            lambda batches: write(encode(batches)), _FILES)
    files = stored(written, "token-list")
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).drop("part", "seq")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                start, rows, size = entry["start"], [], 0
                for doc_id, ids in TokenFileReader(entry["path"]).documents():
                    rows.append((doc_id, start, len(ids), ids.tobytes()))
                    start, size = start + len(ids), size + len(ids)
                    if size >= 1 << 20:
                        yield _documents(rows)
                        rows, size = [], 0
                yield _documents(rows)

    return (files.select("path", "start").repartition(one_task_each(files))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=["doc_id", "start", "n_tokens", "ids"])
