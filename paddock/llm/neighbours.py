"""Nearest neighbours through learned partitions.

A sample of the vectors is linked to its nearest neighbours, and this graph is
cut into parts of equal size that break few links.  A small network learns to
tell from a vector in which parts its neighbours lie.  Every vector is filed
under the part it most probably belongs to; a query is compared, exactly, with
the vectors of its several most probable parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.texts import lists
from paddock.session import shared_dir


@dataclass(frozen=True)
class Partitions:
    """``sample`` bounds the vectors the parts are learnt from, ``block`` those compared at once.

    Queries look into as many parts as the sample needs for ``recall``.
    """

    parts: int = 16
    sample: int = 6000
    links: int = 10
    hidden: int = 128
    steps: int = 400
    recall: float = 0.98
    block: int = 20_000


def balanced_parts(near: np.ndarray, parts: int) -> np.ndarray:
    """Cuts a neighbour graph, one row of neighbours a node, into parts of nearly equal size."""
    n = len(near)
    room = int(np.ceil(1.05 * n / parts))
    part, size = np.full(n, -1), np.zeros(parts, int)
    linked = [set(row.tolist()) for row in near]
    for i, row in enumerate(near):
        for j in row:
            linked[j].add(i)
    start = 0
    for p in range(parts):  # grow each part along the links
        queue: list[int] = []
        while size[p] < min(room, -(-n // parts)) and start < n:
            if not queue:
                while start < n and part[start] >= 0:
                    start += 1
                if start == n:
                    break
                queue = [start]
            i = queue.pop(0)
            if part[i] < 0:
                part[i] = p
                size[p] += 1
                queue += [j for j in linked[i] if part[j] < 0]
    part[part < 0] = parts - 1
    size = np.bincount(part, minlength=parts)
    for _ in range(12):  # then move nodes to where most of their neighbours are
        moved = 0
        for i in range(n):
            count = np.bincount(part[list(linked[i])], minlength=parts)
            count[(size >= room) & (np.arange(parts) != part[i])] = -1
            to = int(count.argmax())
            if count[to] > count[part[i]]:
                size[part[i]] -= 1
                size[to] += 1
                part[i], moved = to, moved + 1
        if not moved:
            break
    return part


class Router:
    """A network with one hidden layer that gives each vector's most probable parts."""

    def __init__(self, vectors: np.ndarray, target: np.ndarray, rule: Partitions) -> None:
        rng = np.random.default_rng(5)
        shapes = ((vectors.shape[1], rule.hidden), (rule.hidden, target.shape[1]))
        self.weights = [rng.normal(0, shape[0] ** -0.5 * 1.4, shape) for shape in shapes]
        self.biases = [np.zeros(shape[1]) for shape in shapes]
        values = [*self.weights, *self.biases]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, rule.steps + 1):
            some = rng.integers(0, len(vectors), min(len(vectors), 512))
            x = vectors[some]
            hidden = np.maximum(x @ self.weights[0] + self.biases[0], 0)
            logits = hidden @ self.weights[1] + self.biases[1]
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            slope = (chance / chance.sum(axis=1, keepdims=True) - target[some]) / len(some)
            back = (slope @ self.weights[1].T) * (hidden > 0)
            for k, g in enumerate((x.T @ back, hidden.T @ slope, back.sum(axis=0), slope.sum(axis=0))):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                values[k] -= 0.01 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """All parts, the most probable first."""
        hidden = np.maximum(vectors @ self.weights[0] + self.biases[0], 0)
        return np.argsort(-(hidden @ self.weights[1] + self.biases[1]), axis=1, kind="stable")


def learn(vectors: np.ndarray, rule: Partitions) -> tuple[Router, int]:
    """The router, and how many parts a query must look into."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.empty((len(unit), min(rule.links, len(unit) - 1)), np.int64)
    for low in range(0, len(unit), 1000):
        close = unit[low:low + 1000] @ unit.T
        close[np.arange(len(close)), low + np.arange(len(close))] = -2
        near[low:low + 1000] = np.argpartition(-close, near.shape[1] - 1, axis=1)[:, :near.shape[1]]
    part = balanced_parts(near, rule.parts)
    target = np.zeros((len(unit), rule.parts))
    np.add.at(target, (np.arange(len(unit))[:, None], part[near]), 1 / (near.shape[1] + 1))
    target[np.arange(len(unit)), part] += 1 / (near.shape[1] + 1)
    router = Router(unit, target, rule)
    order = router.parts(unit)
    place = np.argsort(order, axis=1)[np.arange(len(unit))[:, None], order[near, 0]]
    found = np.cumsum(np.bincount(place.ravel(), minlength=rule.parts)) / place.size
    return router, int(np.searchsorted(found, rule.recall)) + 1


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _routed(router, probes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch.column("vector"))
            parts = router.value.parts(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))[:, :probes]
            column = lists(parts.astype(np.int32).ravel(), np.arange(len(parts) + 1) * parts.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "parts"])
    return run


def _nearest(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per query and block the k nearest; a block's vectors come before its queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, vectors, lengths, ids = None, [], None, None, []
        for batch in batches:
            if not len(batch):
                continue
            own = _matrix(batch.column("vector"))
            numbers = batch.column("ids").to_pylist()
            keys = np.stack([batch.column(c).to_numpy() for c in ("part", "block", "asks")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                if tuple(keys[a, :2]) != key:
                    key, held, vectors, ids = tuple(keys[a, :2]), [], None, []
                if not keys[a, 2]:
                    held.append(own[a:b])
                    ids += numbers[a:b]
                    continue
                if not held:
                    continue
                if vectors is None:
                    vectors = np.concatenate(held)
                    lengths = np.linalg.norm(vectors, axis=1)
                rows = []
                for low in range(a, b, 256):
                    some = own[low:min(b, low + 256)]
                    close = some @ vectors.T / (np.linalg.norm(some, axis=1)[:, None] * lengths)
                    # One more than asked for, since a query may find itself.
                    least = -np.partition(-close, min(k, close.shape[1] - 1), axis=1)[:, min(k, close.shape[1] - 1)]
                    for i, j in zip(*np.nonzero(close >= least[:, None]), strict=True):
                        rows += [(numbers[low + i][0], x, float(close[i, j])) for x in ids[j] if x != numbers[low + i][0]]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.float64()),
                                                        strict=True)], ["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, rule: Partitions = Partitions(),
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k nearest vectors by cosine found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A query is never its own neighbour; ties go to the smaller id.  Equal
    vectors are compared once.  Vectors that are null, zero, of another length
    than most, or hold a component that is null or not finite take no part,
    nor do rows without an id.
    """
    spark = vectors.sparkSession
    shared_dir(spark)

    def usable(table: DataFrame) -> DataFrame:
        components = F.col("vector")
        return (table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
                .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
                .where(F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
                .where(F.exists(components, lambda x: x != 0)))

    known = usable(vectors)
    lengths = known.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = known.where(F.size("vector") == lengths.n)
    asked = usable(queries).where(F.size("vector") == lengths.n).select("id", "vector")
    # The k + 1 smallest ids of equal vectors are all that can be among the k nearest.
    same = Window.partitionBy("vector").orderBy("id")
    distinct = (known.withColumn("r", F.row_number().over(same)).where(F.col("r") <= k + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint())
    total = distinct.count()
    share = min(1.0, rule.sample / total)
    sample = distinct.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector", "ids")
    rows = np.array([r.vector for r in sample.orderBy(F.col("ids")[0]).collect()], np.float64)
    if len(rows) > 4 * rule.parts:
        router, probes = learn(rows, rule)
    else:
        router, probes = learn(np.eye(max(2, lengths.n))[:, :lengths.n] + 0.01, Partitions(parts=1, steps=1))
    sent = spark.sparkContext.broadcast(router)

    filed = (distinct.mapInArrow(_routed(sent, 1), "vector array<float>, ids array<long>, parts array<int>")
             .select(F.col("parts")[0].alias("part"), "vector", "ids").checkpoint())
    sizes = {r.part: -(-r["count"] // rule.block) for r in filed.groupBy("part").count().collect()}
    blocks = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))
    filed = filed.select("part", F.pmod(F.xxhash64("vector"), blocks[F.col("part")]).cast("int").alias("block"),
                         F.lit(0).alias("asks"), "vector", "ids")
    asked = (asked.select("vector", F.array("id").alias("ids"))
             .mapInArrow(_routed(sent, probes), "vector array<float>, ids array<long>, parts array<int>")
             .select(F.explode("parts").alias("part"), "vector", "ids").where(blocks[F.col("part")].isNotNull())
             .select("part", F.explode(F.sequence(F.lit(0), blocks[F.col("part")] - 1)).alias("block"),
                     F.lit(1).alias("asks"), "vector", "ids"))
    found = (filed.unionByName(asked).repartition("part", "block").sortWithinPartitions("part", "block", "asks")
             .mapInArrow(_nearest(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
