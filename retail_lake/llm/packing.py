"""Training sequences of several permitted lengths, packed from whole documents.

Documents are measured in tokens of one UTF-8 byte, plus one that ends each document.
Those longer than the longest sequence are cut into pieces.  Pieces go from large
to small into the open sequence with the tightest room.  Where none has room, a
new one is opened in the length that costs least per token that can still be
filled, and in the end each sequence shrinks to the shortest permitted length
that holds its content.  A sequence costs its length, a fixed overhead, and
attention that grows with the square of the length.

Every task packs its own documents in blocks, so texts are not shuffled.
Missing and empty texts take one token.  No row is dropped, and repeated rows are packed each.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from retail_lake.llm.capacity import CapacityTree
from retail_lake.llm.tokens import slices, text_buffer

LENGTHS = (2048, 4096, 8192, 16384)
#: Documents, or bytes of text, packed together; more fill the sequences better and take more memory.
BLOCK_ROWS, BLOCK_BYTES = 20_000, 1 << 25
SCHEMA = "doc_id long, piece int, start long, size long, sequence string, length int, offset int, content binary"


def cost(length: int, overhead: int = 512, attention: int = 65_536) -> float:
    """Cost of training on one sequence, in units of one token outside attention."""
    return length + overhead + length * length / attention


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Sequence number and offset of each size, and the length of each sequence; sizes fit the longest length."""
    lengths = sorted(lengths)
    tree = CapacityTree(lengths[-1])
    place, offset = [0] * len(sizes), [0] * len(sizes)
    opened: list[int] = []
    rooms: list[int] = []
    left = sum(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        found = tree.take_tightest(size)
        if found is None:
            permitted = lengths[bisect_left(lengths, size):]
            length = min(permitted, key=lambda n: (cost(n) / min(n, left), n))
            found = len(opened), length
            opened.append(length)
            rooms.append(length)
        number, room = found
        place[i], offset[i] = number, opened[number] - room
        rooms[number] = room - size
        tree.put(number, room - size)
        left -= size
    return place, offset, [lengths[bisect_left(lengths, n - room)] for n, room in zip(opened, rooms)]


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """The pieces of all documents with their place in a training sequence.

    A piece is bytes ``start`` to ``start + size`` of its document, whose last byte is
    the end mark; ``content`` leaves that mark out.  It lies at ``offset`` in ``sequence``, which is
    ``length`` long.
    """
    longest = max(lengths)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, (ids, texts) in enumerate(_blocks(batches)):
            data, ends = text_buffer(texts)
            sizes = np.diff(ends) + 1
            pieces = -(-sizes // longest)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            size = np.minimum(sizes[row] - piece * longest, longest)
            place, offset, length = pack(size.tolist(), lengths)
            names = np.array([f"{part}-{number}-{i}" for i in range(len(length))], dtype=object)
            # Pieces follow each other in the texts' buffer.
            cuts = np.append(np.minimum(ends[row] + piece * longest, ends[row + 1]), len(data)).astype(np.int32)
            content = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
            yield pa.record_batch(
                [ids.take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(piece * longest), pa.array(size),
                 pa.array(names[place], pa.string()), pa.array(np.array(length, np.int32)[place]),
                 pa.array(np.array(offset, np.int32)), content],
                ["doc_id", "piece", "start", "size", "sequence", "length", "offset", "content"])

    return docs.select("doc_id", "text").mapInArrow(packed, SCHEMA)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    waiting: list[pa.RecordBatch] = []
    rows = size = 0
    for batch in slices(batches, "text", BLOCK_BYTES // 4):
        waiting.append(batch)
        rows, size = rows + len(batch), size + batch["text"].nbytes
        if rows >= BLOCK_ROWS or size >= BLOCK_BYTES:
            yield _joined(waiting)
            waiting, rows, size = [], 0, 0
    if rows:
        yield _joined(waiting)


def _joined(waiting: list[pa.RecordBatch]) -> tuple[pa.Array, pa.Array]:
    return tuple(pa.concat_arrays([batch[name] for batch in waiting]) for name in ("doc_id", "text"))
