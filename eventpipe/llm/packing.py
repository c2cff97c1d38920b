"""Packing of documents into token sequences of one size, in bounded memory.

Each partition keeps a fixed number of open windows.  A document's whole windows are emitted at
once; its rest goes to the open window that it fills best.  If it fits none and all windows are
in use, the fullest one is completed with the head of the rest and emitted.  At the end of the
partition the open windows are merged into full ones, and the last tokens are cut into
sequences whose lengths are powers of two.  So no sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.llm.tokens import default_tokenizer, encode_all
from eventpipe.sources.tables import read_table

#: document id, its ids before the piece, the piece's ids (little-endian unsigned 32-bit), the document's ids in all
Piece = tuple[int | None, int, bytes, int]
WIDTH = 4
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def _cut(piece: Piece, n: int) -> tuple[Piece, Piece]:
    doc, start, ids, total = piece
    return (doc, start, ids[:n * WIDTH], total), (doc, start + n, ids[n * WIDTH:], total)


def _length(piece: Piece) -> int:
    return len(piece[2]) // WIDTH


class Packer:
    """Packs the pieces of one partition; both methods yield complete sequences as lists of pieces."""

    def __init__(self, size: int, windows: int):
        if size < 1 or windows < 1:
            raise ValueError("size and windows must be positive")
        self.size, self.windows = size, windows
        self.open: list[list[Piece]] = []
        self.space: list[int] = []

    def _close(self, k: int) -> list[Piece]:
        del self.space[k]
        return self.open.pop(k)

    def add(self, doc: int | None, ids: bytes) -> Iterator[list[Piece]]:
        piece: Piece = (doc, 0, ids, len(ids) // WIDTH)
        while (left := _length(piece)) >= self.size:
            whole, piece = _cut(piece, self.size)
            yield [whole]
        while left := _length(piece):
            fits = [s for s in self.space if s >= left]
            if fits:
                k = self.space.index(min(fits))
                self.open[k].append(piece)
                self.space[k] -= left
                if not self.space[k]:
                    yield self._close(k)
                return
            if len(self.open) < self.windows:
                self.open.append([piece])
                self.space.append(self.size - left)
                return
            k = self.space.index(min(self.space))
            head, piece = _cut(piece, self.space[k])
            self.open[k].append(head)
            yield self._close(k)

    def finish(self) -> Iterator[list[Piece]]:
        rest = [p for _, window in sorted(zip(self.space, self.open, strict=True), key=lambda x: x[0]) for p in window]
        left = sum(map(_length, rest))
        self.open, self.space = [], []
        while left:
            room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                piece = rest.pop(0)
                if _length(piece) > room:
                    piece, tail = _cut(piece, room)
                    rest.insert(0, tail)
                sequence.append(piece)
                room -= _length(piece)
            yield sequence


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 2048, windows: int = 32,
                   end_id: int = 1) -> DataFrame:
    """Pieces of all documents with the sequence and the offset where each lies.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A document is the ids of its whole text
    followed by ``end_id``, so a null or empty text is one id.  Repeated rows are packed as often as they
    occur, a null ``doc_id`` stays null, and an empty table gives no pieces.  ``ids`` holds a piece's ids as
    little-endian unsigned 32-bit integers.
    """
    path = tokenizer or default_tokenizer()
    end = end_id.to_bytes(WIDTH, "little")

    def rows(sequences: Iterable[list[Piece]], number: Iterator[int]) -> Iterator[tuple]:
        for sequence in sequences:
            n, offset = next(number), 0
            for piece in sequence:
                doc, start, ids, total = piece
                yield doc, start, _length(piece), ids, total, n, offset
                offset += _length(piece)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        number = iter(range(first, first + (1 << 40)))
        packer, out = Packer(size, windows), []
        schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in
                            ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")])
        full = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
        for batch in batches:
            docs = batch["doc_id"].to_pylist()
            texts = (t.as_py() for t in batch["text"])
            for doc, ids in zip(docs, encode_all(path, texts), strict=True):
                out += rows(packer.add(doc, ids + end), number)
                if len(out) >= 4096:
                    yield full(out)
                    out = []
        out += rows(packer.finish(), number)
        if out:
            yield full(out)

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents of a data folder packed into sequences of 2048 ids; each piece with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, base, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
