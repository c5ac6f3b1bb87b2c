"""Document fingerprints from chains of words that follow common words.

A spot signature is a common word, such as an article, and the next three
content words.  Running text is full of them and boilerplate has few, so the
set of a document's signatures tells what its prose is.  Likeness is the
Jaccard similarity of two such sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.texts import column_bytes, hashed_words, mix, sliced, with_fields

# Common words of English, French, Spanish and German, which anchor signatures.
COMMON = ("a an the is are was be of to in and or that this it for on with as by from at not "
          "le la les un une des du de et est dans que qui pour sur par au "
          "el los las una y es en por con para se del "
          "der die das ein eine und ist von zu mit den im für auf nicht").split()

CHAIN = 3

# Letters and digits; everything else parts words.
_PLAIN = np.zeros(256, np.uint8)
_PLAIN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def _common_hashes() -> np.ndarray:
    words = sorted(set(COMMON))
    return np.sort(hashed_words(*column_bytes(pa.array([" ".join(words)])), _PLAIN)[0])


def signatures(texts: pa.Array, common: np.ndarray) -> list[np.ndarray]:
    """The sorted 32-bit signatures of each text."""
    words, first = hashed_words(*column_bytes(texts), _PLAIN)
    if not len(words):
        return [np.zeros(0, np.uint32)] * len(texts)
    anchors = common[np.minimum(np.searchsorted(common, words), len(common) - 1)] == words
    content, spots = np.flatnonzero(~anchors), np.flatnonzero(anchors)
    nearest = np.searchsorted(content, spots)
    end = first[np.searchsorted(first, spots, "right")]
    last = nearest + CHAIN - 1
    whole = last < len(content)
    whole[whole] = content[last[whole]] < end[whole]
    spots, nearest = spots[whole], nearest[whole]
    value = words[spots].copy()
    for k in range(CHAIN):
        value = value * np.uint64(0x9E3779B97F4A7C15) + words[content[nearest + k]]
    value = (mix(value) >> np.uint64(32)).astype(np.uint32)
    at = np.searchsorted(spots, first)
    out = []
    for k, (a, b) in enumerate(zip(at, at[1:], strict=False)):
        own = words[first[k]:first[k + 1]]
        if a == b and len(own):
            # No chain at all: one signature stands for the words and their order.
            order = np.arange(1, 2 * len(own), 2, dtype=np.uint64)
            out.append((mix((own * order).sum(keepdims=True)) >> np.uint64(32)).astype(np.uint32))
        else:
            out.append(np.unique(value[a:b]))
    return out


def _fingerprints(columns: dict[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = _common_hashes()
        for batch in sliced(batches, next(iter(columns))):
            new = [pa.array([s.astype(">u4").tobytes() for s in signatures(batch.column(c), common)], pa.binary())
                   for c in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *columns.values()])
    return run


def fingerprint(documents: DataFrame, columns: dict[str, str]) -> DataFrame:
    """All rows and columns with a fingerprint for each text column: ``columns`` maps text to new column.

    A fingerprint holds the text's distinct signatures in ascending order,
    four bytes each.  A text with words but without a whole chain has one
    signature for all its words; one without words, or null, has none.
    """
    rest = documents.drop(*columns.values())
    return rest.mapInArrow(_fingerprints(columns), with_fields(rest.schema, **dict.fromkeys(columns.values(), "binary")))


def jaccard(a: bytes, b: bytes, at_least: float = 0.0) -> float:
    """Likeness of two fingerprints; 0 without a comparison where their lengths rule out ``at_least``."""
    if a == b:
        return 1.0
    if not a or not b or min(len(a), len(b)) / max(len(a), len(b)) < at_least:
        return 0.0
    common = len(np.intersect1d(np.frombuffer(a, ">u4"), np.frombuffer(b, ">u4"), assume_unique=True))
    return common / ((len(a) + len(b)) // 4 - common)


def _compare(pairs: Sequence[tuple[str, str, str]],
             at_least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [pa.array([jaccard(x or b"", y or b"", at_least) for x, y in zip(
                batch.column(a).to_pylist(), batch.column(b).to_pylist(), strict=True)], pa.float64())
                for a, b, _ in pairs]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *(name for *_, name in pairs)])
    return run


def likeness(fingerprints: DataFrame, pairs: Sequence[tuple[str, str, str]], at_least: float = 0.0) -> DataFrame:
    """All rows and columns with the likeness, 0 to 1, of pairs of fingerprints: (column, column, new column).

    Equal fingerprints are alike even if empty.  Likeness below ``at_least``
    may be given as 0.
    """
    rest = fingerprints.drop(*(name for *_, name in pairs))
    return rest.mapInArrow(_compare(pairs, at_least),
                           with_fields(rest.schema, **{name: "double" for *_, name in pairs}))


def fingerprint_pairs(documents: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and how like the first is to that of ``edited`` and of ``next_text``."""
    named = {"text": "_own", "edited": "_edited", "next_text": "_next"}
    found = fingerprint(documents.select("doc_id", *named), named).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        *named.values())
    return likeness(found, [("_own", "_edited", "near_edited"), ("_own", "_next", "near_next")]).select(
        "doc_id", "n_chars", "edited_sha256", F.lower(F.hex("_own")).alias("fingerprint"),
        F.lower(F.hex("_edited")).alias("edited_fingerprint"), "near_edited", "near_next")
