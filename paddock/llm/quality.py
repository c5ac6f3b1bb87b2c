"""A quality classifier: logistic regression over hashed word n-grams.

Features are the shares that single words and pairs of neighbours have in a
text, under hashed numbers.  Words are runs of letters, of digits or of
other signs, so that ornaments and separators count apart from the words they
cling to.  A pair of equal words is hashed without the word, and stutter
counts alike whatever is repeated.

Models are trained with follow-the-regularised-leader updates, which keep
a rate for each weight and leave weights of rare features at zero.  Each learns
from one part of the labelled documents, and their mean is the classifier.  A
text's score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.texts import SPACED, column_bytes, hashed_words, lists, mix, sliced, with_fields

_KINDS = SPACED.copy()
_KINDS[SPACED == 1] = 3
_KINDS[0x30:0x3A] = 2
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


# Documents are kept from this score on.
KEEP_FROM = 0.3

# Bits that mark the hashes of labelled ids; one of Spark's bitmaps holds 32,768.
_MARKS, _BITMAP = 1 << 26, 1 << 15


@dataclass(frozen=True)
class Training:
    """``rows`` is about how many labelled documents each of the averaged models learns from."""

    rows: int = 8192
    epochs: int = 4
    bits: int = 18
    scale: float = 30.0
    rate: float = 0.3
    smoothing: float = 1.0
    l1: float = 0.05
    l2: float = 0.01


def _features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, and the n+1 offsets of the texts in them."""
    words, first = hashed_words(*column_bytes(texts), _KINDS)
    pairs = np.zeros_like(words)
    if len(words):
        pairs[1:] = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
        pairs[1:][words[1:] == words[:-1]] = 1
        starts = first[:-1][first[:-1] < first[1:]]
        pairs[starts] = words[starts] * np.uint64(0x9E3779B97F4A7C15)  # nothing before the first word
    out = np.stack([words, mix(pairs)], axis=1).ravel() >> np.uint64(64 - bits)
    return out.astype(np.int32), 2 * first


def _packed(numbers: np.ndarray) -> bytes:
    """Small integers by byte position, so that the many zeros lie together and compress."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _marks(known: DataFrame) -> np.ndarray:
    """Bits, packed, that are set for every ``place``; few others are set while ids are fewer than the bits."""
    mark = F.pmod("place", F.lit(_MARKS))
    found = (known.select(F.floor(mark / _BITMAP).alias("bitmap"), (mark % _BITMAP).alias("bit"))
             .groupBy("bitmap").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow())
    marks = np.zeros((_MARKS // _BITMAP, _BITMAP // 8), np.uint8)
    for number, bits in zip(found.column("bitmap").to_pylist(), found.column("bits").to_pylist(), strict=True):
        marks[number] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _examples(marks, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per marked text its distinct features, as steps from one to the next, and how often each occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.frombuffer(marks.value, np.uint8)

        def labelled(batch: pa.RecordBatch) -> pa.RecordBatch:
            mark = batch.column("place").to_numpy() & (_MARKS - 1)
            return batch.filter(pa.array((marked[mark >> 3] >> (mark & 7) & 1).astype(bool)))

        for batch in sliced(map(labelled, batches), "text"):
            found, first = _features(batch.column("text"), bits)
            sets = [np.unique(found[a:b], return_counts=True) for a, b in zip(first, first[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("place"),
                 pa.array([_packed(np.diff(n, prepend=0)) for n, _ in sets], pa.binary()),
                 pa.array([_packed(count) for _, count in sets], pa.binary())], ["id", "place", "steps", "counts"])
    return run


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, float]], rule: Training) -> np.ndarray:
    """Weights from examples (feature numbers, values, label 0 or 1); the last weight is the intercept."""
    size = (1 << rule.bits) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        own = z[at]
        return -np.sign(own) * np.maximum(np.abs(own) - rule.l1, 0) / (
            (rule.smoothing + np.sqrt(n[at])) / rule.rate + rule.l2)

    for _ in range(rule.epochs):
        for at, values, label in examples:
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            more = n[at] + slope * slope
            z[at] += slope - (np.sqrt(more) - np.sqrt(n[at])) / rule.rate * w
            n[at] = more
    return weights(slice(None))


def _train(rule: Training) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Weights learnt from one part, its examples and labels; number -1 counts the part, if it has examples."""
    def run(examples: pa.Table, known: pa.Table) -> pa.Table:
        labelled = examples.join(known.select(["id", "label"]), "id", join_type="inner", use_threads=False).sort_by("place")
        rows = []
        for label, steps, counts in zip(*(labelled.column(c).to_pylist() for c in ("label", "steps", "counts")), strict=True):
            numbers, n = np.cumsum(_unpacked(steps), dtype=np.int32), _unpacked(counts)
            shares = (n / max(1, n.sum())).astype(np.float32)
            rows.append((np.append(numbers, np.int32(1 << rule.bits)), np.append(shares * rule.scale, 1.0), float(label)))
        weights = follow_the_leader(rows, rule).astype(np.float32)
        used = np.flatnonzero(weights)
        return pa.table({"number": np.append(used, -1), "weight": np.append(weights[used].astype(float), min(1, len(rows)))})
    return run


def train(documents: DataFrame, labels: DataFrame, rule: Training = Training(), id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "quality") -> np.ndarray:
    """Weights learnt from all labelled documents.

    A hash of their id deals them into parts of about ``rule.rows``.  Labels
    other than 0 and 1 and rows without an id are left out.  Without examples
    all weights are zero.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    known = (labels.select(F.col(id_column).try_cast(kind).alias("id"), F.col(label_column).cast("int").alias("label"))
             .where("label in (0, 1) and id is not null").withColumn("place", F.xxhash64("id")))
    parts = max(1, round(known.count() / rule.rows))
    part = F.pmod("place", F.lit(parts)).alias("part")
    marks = documents.sparkSession.sparkContext.broadcast(_marks(known).tobytes())
    # Only features of labelled documents are shuffled, and once: by part, where they meet their labels.
    examples = (documents.select(F.col(id_column).alias("id"), F.xxhash64(id_column).alias("place"), F.col(text_column).alias("text"))
                .mapInArrow(_examples(marks, rule.bits), f"id {kind}, place long, steps binary, counts binary"))
    learnt = (examples.groupBy(part).cogroup(known.dropDuplicates(["id"]).groupBy(part))
              .applyInArrow(_train(rule), "number long, weight double")
              .groupBy("number").agg(F.sum("weight").alias("weight")).toArrow())
    # One number more, so that the count of the parts is the last one.
    total = np.zeros((1 << rule.bits) + 2)
    total[learnt.column("number").to_numpy()] = learnt.column("weight").to_numpy()
    return (total[:-1] / max(1, total[-1])).astype(np.float32)


def _scores(weights, rule: Training) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = np.frombuffer(weights.value, np.float32)
        for batch in sliced(batches, "_text"):
            found, first = _features(batch.column("_text"), rule.bits)
            total = np.r_[0.0, np.cumsum(w[found], dtype=np.float64)]
            mean = (total[first[1:]] - total[first[:-1]]) / np.maximum(1, np.diff(first))
            scores = 1 / (1 + np.exp(-np.clip(rule.scale * mean + float(w[-1]), -30, 30)))
            kept = [c for c in batch.schema.names if c != "_text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, "score"])
    return run


def score(documents: DataFrame, weights: np.ndarray, rule: Training = Training(), text_column: str = "text") -> DataFrame:
    """All rows and columns with ``score``, the probability of label 1.

    A text without words, or null, gets the score of the intercept.  A column
    that is already named ``score`` is replaced.
    """
    rest = documents.drop("score")
    sent = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32).tobytes())
    return (rest.withColumn("_text", F.col(text_column))
            .mapInArrow(_scores(sent, rule), with_fields(rest.schema, score="double")))


def held_out(column: str, parts: int) -> Column:
    """Whether the CRC-32 of an id, as text, leaves no remainder: one row in ``parts``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts == 0
