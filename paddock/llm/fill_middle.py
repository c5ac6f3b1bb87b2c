"""Documents rearranged for training models to fill in a missing middle, and put back.

A document is cut twice at places drawn from its id, and its parts follow
each other behind sentinels: prefix, suffix, middle (form ``psm``), or suffix,
prefix, middle (``spm``).  Some documents stay as they are (``plain``).

Nothing is copied to cut or rearrange a text.  A piece table lists *pieces*,
each a range of one of two buffers that never change: the texts and the
sentinels.  Cutting splits a piece, a form is a permutation of pieces, the
inverse permutation restores the text, and digests read piece after piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.texts import column_bytes, sliced, with_fields

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
SENTINELS = PREFIX + MIDDLE + SUFFIX

# Where the pieces (prefix, middle, suffix and the sentinel of each) go.
FORMS = {"psm": (3, 0, 5, 2, 4, 1), "spm": (5, 2, 3, 0, 4, 1)}

ADDED = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "sha256": "string"}

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


@dataclass(frozen=True)
class PieceTable:
    """A text as pieces (buffer, start, end) in order."""

    buffers: tuple[memoryview, ...]
    pieces: tuple[tuple[int, int, int], ...]

    def cut(self, places: Sequence[int]) -> PieceTable:
        """Split the only piece at ascending places of its buffer."""
        (buffer, start, end), = self.pieces
        edges = [start, *places, end]
        return PieceTable(self.buffers, tuple((buffer, a, b) for a, b in zip(edges, edges[1:], strict=False)))

    def with_sentinels(self) -> PieceTable:
        """Append the sentinels, which are the second buffer."""
        return PieceTable(self.buffers, (*self.pieces, (1, 0, 3), (1, 3, 6), (1, 6, 9)))

    def permuted(self, order: Sequence[int]) -> PieceTable:
        return PieceTable(self.buffers, tuple(self.pieces[k] for k in order))

    def parts(self) -> Iterator[memoryview]:
        return (self.buffers[buffer][a:b] for buffer, a, b in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.parts():
            digest.update(part)
        return digest.hexdigest()

    def text(self) -> str:
        return b"".join(self.parts()).decode()


def arranged(table: PieceTable, form: str, cuts: Sequence[int]) -> PieceTable:
    """The whole text of ``table`` in a form, cut at two places of its buffer."""
    return table if form == "plain" else table.cut(cuts).with_sentinels().permuted(FORMS[form])


def restored(table: PieceTable, form: str) -> PieceTable:
    """The text that was rearranged to the text of ``table``.

    A sentinel can't begin or end inside a part that holds none, so each is
    found where it was put.
    """
    if form not in FORMS:
        return table
    (buffer, start, end), = table.pieces
    text, places = bytes(table.buffers[buffer][start:end]), []
    for k in FORMS[form]:
        if k > 2:
            at = text.index(SENTINELS[3 * k - 9:3 * k - 6])
            places += [start + at, start + at + 3]
    inverse = np.argsort(FORMS[form]).tolist()
    return table.cut(places[1:]).permuted(inverse[:3])


def _unit_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where characters start, and where units start: runs of A-Z and a-z, and all other characters."""
    char = (data & 0xC0) != 0x80
    letter = _LETTER[data]
    inner = np.zeros(len(data), bool)
    inner[1:] = letter[1:] & letter[:-1]
    inner[offsets[:-1][offsets[:-1] < len(data)]] = False
    return np.flatnonzero(char), np.flatnonzero(char & ~inner)


def _arrange(column: str, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, column):
            data, offsets = column_bytes(batch.column(column))
            chars, units = _unit_starts(data, offsets)
            first = np.searchsorted(units, offsets)
            n = np.diff(first)
            draws = [batch.column(c).to_numpy() % (n + 1) for c in ("_one", "_other")]
            units = np.append(units, len(data))
            low, high = units[first[:-1] + np.minimum(*draws)], units[first[:-1] + np.maximum(*draws)]
            counts = np.diff(np.searchsorted(chars, np.stack([offsets[:-1], low, high])), axis=0)
            buffers = memoryview(data), memoryview(SENTINELS)
            forms, texts, digests = batch.column("_form").to_pylist(), [], []
            for form, a, b, *cuts in zip(forms, offsets[:-1].tolist(), offsets[1:].tolist(), low.tolist(), high.tolist(),
                                         strict=True):
                table = arranged(PieceTable(buffers, ((0, a, b),)), form, cuts)
                texts.append(table.text())
                digests.append(table.sha256())
            plain = np.array([form == "plain" for form in forms], bool)
            new = {column: pa.array(texts, pa.string()), "n": pa.array(n), "form": pa.array(forms, pa.string()),
                   "prefix_chars": pa.array(counts[0], mask=plain), "middle_chars": pa.array(counts[1], mask=plain),
                   "sha256": pa.array(digests, pa.string())}
            names = [*keep, *ADDED]
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in names], names)
    return run


def _draw(id_column: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns, with the texts rearranged.

    Texts are cut between units: words of A-Z and a-z, and all other
    characters one by one.  ``plain_percent`` of the documents stay plain, and
    so do empty texts and those that hold a sentinel; of the others,
    ``suffix_first_percent`` take the form ``spm``.  Adds ``n`` (units),
    ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain) and
    ``sha256`` of the new text; columns already named so are replaced.  Null
    counts as an empty text, and as an id of its own; repeated ids are cut at
    places drawn alike.
    """
    one, other, stays, order = _draw(id_column, seed)
    text = F.coalesce(text_column, F.lit(""))
    marked = reduce(Column.__or__, [F.contains(text, F.lit(s.decode())) for s in (PREFIX, MIDDLE, SUFFIX)])
    form = (F.when((text == "") | marked | (stays % 100 >= 100 - plain_percent), "plain")
            .when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rest = documents.drop(*(c for c in ADDED if c not in (id_column, text_column)))
    return (rest.withColumns({"_one": one, "_other": other, "_form": form})
            .mapInArrow(_arrange(text_column, rest.columns), with_fields(rest.schema, **ADDED)))


def _restore(column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, column):
            data, offsets = column_bytes(batch.column(column))
            texts, digests, buffers = [], [], (memoryview(data),)
            for form, a, b in zip(batch.column("form").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                table = restored(PieceTable(buffers, ((0, a, b),)), form)
                texts.append(table.text())
                digests.append(table.sha256())
            new = {column: pa.array(texts, pa.string()), "sha256": pa.array(digests, pa.string())}
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in names], names)
    return run


def restore(arranged_documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of :func:`fill_middle` with their first texts, built from text and ``form`` alone, and their ``sha256``."""
    return arranged_documents.mapInArrow(_restore(text_column), arranged_documents.schema)
