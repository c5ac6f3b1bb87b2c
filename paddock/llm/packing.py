"""Packing tokenized documents into sequences of fixed length.

Every partition packs its documents as they come.  It keeps a fixed number of
sequences open, puts a document where it leaves the least room, and closes
the fullest one when none has room; that one is first filled up with the
beginning of the document.  What is still open at the end is merged.  Only
the last sequence of a partition is left partly empty.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.texts import sliced
from paddock.llm.word_lexicon import TOGETHER, share_lexicon, shared_encoder

@dataclass
class Sequence:
    """A sequence that still has room."""

    room: int
    pieces: list[tuple] = field(default_factory=list)


class Packer:
    """Packs pieces (document, start, packed ids, tokens of the document) into sequences."""

    def __init__(self, length: int, opened: int, least: int, first_id: int) -> None:
        self.length, self.most, self.least, self.next_id = length, opened, least, first_id
        self.open: list[Sequence] = []  # by room
        self.rows: list[tuple] = []

    def _close(self, sequence: Sequence) -> None:
        offset = 0
        for document, start, ids, total in sequence.pieces:
            self.rows.append((document, start, len(ids) // 4, ids, total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, document: int | None, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while start < total:
            left = total - start
            k = bisect_left(self.open, left, key=lambda s: s.room)
            if left >= self.length or k == len(self.open) and len(self.open) < self.most:
                sequence = Sequence(self.length)
            elif k < len(self.open):
                sequence = self.open.pop(k)
            else:
                sequence = self.open.pop(0)
                if sequence.room < self.least:
                    self._close(sequence)
                    continue
            end = min(total, start + sequence.room)
            sequence.pieces.append((document, start, ids[4 * start:4 * end], total))
            sequence.room -= end - start
            start = end
            if sequence.room:
                insort(self.open, sequence, key=lambda s: s.room)
            else:
                self._close(sequence)

    def finish(self) -> None:
        """Merge what is open into full sequences, cutting pieces, and one that may not be full."""
        merged = Sequence(self.length)
        for document, start, ids, total in (piece for s in self.open for piece in s.pieces):
            while ids:
                part, ids = ids[:4 * merged.room], ids[4 * merged.room:]
                merged.pieces.append((document, start, part, total))
                start += len(part) // 4
                merged.room -= len(part) // 4
                if not merged.room:
                    self._close(merged)
                    merged = Sequence(self.length)
        self.open = []
        if merged.pieces:
            self._close(merged)

    def taken(self) -> pa.RecordBatch:
        """The rows of closed sequences, which are then forgotten."""
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        columns = zip(*self.rows, strict=True) if self.rows else [()] * len(kinds)
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                           ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        self.rows = []
        return batch


def _pack(tokenizer, lexicon: str, end_id: int, length: int, opened: int,
          least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(tokenizer.value, lexicon, special=False), np.array([end_id], np.uint32).tobytes()
        packer = Packer(length, opened, least, TaskContext.get().partitionId() << 33)
        for batch in sliced(batches, "text", TOGETHER):
            ids, offsets = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            ids, offsets = ids.astype(np.uint32).tobytes(), (4 * offsets).tolist()
            for document, a, b in zip(batch.column("id").to_pylist(), offsets, offsets[1:], strict=False):
                packer.add(document, ids[a:b] + end)
            yield packer.taken()
        packer.finish()
        yield packer.taken()
    return run


def pack(documents: DataFrame, tokenizer_json: str, end_id: int = 2, length: int = 4096, opened: int = 64,
         least: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` tokens.

    ``tokenizer_json`` describes a tokenizer of :mod:`paddock.llm.word_lexicon`;
    names of its special tokens are ordinary text.  A document is its ids and
    then ``end_id``; a null or empty text is only that.  Columns: the id,
    ``start`` (ids of the document before the piece), ``length``, ``ids`` (32-bit integers, least byte first), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Documents are cut only
    where they exceed a sequence or fill one up; room for fewer than
    ``least`` tokens is left empty instead.  Null and repeated ids are packed
    like others; further columns are ignored.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    lexicon = share_lexicon(documents.sparkSession, tokenizer_json)
    return (texts.mapInArrow(_pack(sent, lexicon, end_id, length, opened, least),
                        "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
            .withColumnRenamed("id", id_column))
