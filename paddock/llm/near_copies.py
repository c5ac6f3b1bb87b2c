"""Near copies of documents: tensored MinHash tables, exact verification, components.

Candidates come from locality-sensitive tables whose keys combine one value
from each of two small collections of MinHash values.  With ``m`` values in
either collection there are ``m * m`` tables, yet only ``2 * m`` values are
computed.  Candidates are confirmed on their full shingle sets.

Steps:

1. Every text becomes its set of word shingles, a digest of that set and the
   two collections.  Texts with equal sets are one from here on.
2. Members of a table's bucket are handed to the bucket's least member.  All
   pairs of a bucket thereby meet in the group of one document, and the
   number of rows stays linear in the size of a bucket.
3. Groups are cut into blocks of bounded size, and each pair of blocks is a
   unit of work, which returns a spanning forest of its confirmed links and
   never the pairs themselves.
4. Connected components of the forests are the groups of near copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.texts import column_bytes, hashed_words, lists, mix, shingle_set, sliced
from paddock.session import shared_dir


@dataclass(frozen=True)
class Similarity:
    """When two documents are near copies, and how hard to look for them.

    Two sets are linked from ``percent`` per cent of Jaccard similarity on.
    Two documents at 85 per cent share no table with a probability of 0.0004
    (0.00002 at 90 per cent), with 9 values of 3 MinHashes in either collection.
    """

    shingle: int = 5
    percent: int = 85
    values: int = 9
    hashes: int = 3
    block: int = 1 << 18


def _multipliers(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(8191)
    return (rng.integers(0, 2**63, (n, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1),
            rng.integers(0, 2**63, (n, 1), dtype=np.uint64))


def _min_hashes(shingles: np.ndarray, times: np.ndarray, plus: np.ndarray) -> np.ndarray:
    least = np.full(len(times), np.uint64(2**64 - 1))
    for low in range(0, len(shingles), 2048):
        least = np.minimum(least, (times * shingles[low:low + 2048] + plus).min(axis=1))
    return least


def _collections(shingles: np.ndarray, rule: Similarity, times: np.ndarray, plus: np.ndarray) -> np.ndarray:
    """The values of both collections, each a hash of a few MinHashes."""
    least = _min_hashes(shingles, times, plus).reshape(2 * rule.values, rule.hashes)
    out = np.arange(1, 2 * rule.values + 1, dtype=np.uint64)
    for k in range(rule.hashes):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + least[:, k])
    return out.view(np.int64)


def _profiles(rule: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, plus = _multipliers(2 * rule.values * rule.hashes)
        for batch in sliced(batches, "text"):
            words, first = hashed_words(*column_bytes(batch.column("text")))
            sizes, digests, values = [], [], []
            for a, b in zip(first, first[1:], strict=False):
                s = shingle_set(words[a:b], rule.shingle)
                sizes.append(len(s))
                digests.append((int(s.sum()), int(mix(s + np.uint64(7)).sum())))
                values.append(_collections(s, rule, times, plus) if len(s) else np.zeros(0, np.int64))
            two = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            ends = np.r_[0, np.cumsum([len(v) for v in values])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(two[:, 0]), pa.array(two[:, 1]),
                 lists(np.concatenate([*values, np.zeros(0, np.int64)]), ends)],
                ["id", "n_shingles", "digest", "digest2", "minhashes"])
    return run


def _sets(rule: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", 1 << 21):
            words, first = hashed_words(*column_bytes(batch.column("text")))
            sets = [shingle_set(words[a:b], rule.shingle).view(np.int64)
                    for a, b in zip(first, first[1:], strict=False)]
            ends = np.r_[0, np.cumsum([len(s) for s in sets])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("places"), lists(np.concatenate([*sets, np.zeros(0, np.int64)]), ends)],
                ["id", "places", "shingles"])
    return run


def spanning_forest(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (member, root) that connect what confirmed similarities connect.

    A search from each root compares one set at a time with all that are not
    reached yet.  Sets with too many shingles of their own can't be similar to
    any other and are left out first.
    """
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        near = 100 * common >= percent * (len(sets[0]) + len(sets[1]) - common)
        return [(int(ids.max()), int(ids.min()))] if near else []
    sizes = np.array([len(s) for s in sets])
    _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    shared = np.bincount(shingles)[shingles] > 1
    able = 100 * np.add.reduceat(shared, ends - sizes, dtype=np.int64) >= percent * sizes
    own = [shingles[e - n:e] for e, n in zip(ends, sizes, strict=True)]
    rest = np.flatnonzero(able)[np.argsort(ids[able], kind="stable")]
    marked, links = np.zeros(int(shingles.max()) + 1, bool), []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        queue, flat = [root], None
        while queue and len(rest):
            if flat is None:
                flat, at = np.concatenate([own[i] for i in rest]), np.r_[0, np.cumsum(sizes[rest])[:-1]]
            x = queue.pop()
            marked[own[x]] = True
            common = np.add.reduceat(marked[flat], at, dtype=np.int64)
            marked[own[x]] = False
            near = 100 * common >= percent * (sizes[x] + sizes[rest] - common)
            if near.any():
                queue += rest[near].tolist()
                links += [(int(ids[i]), int(ids[root])) for i in rest[near]]
                rest, flat = rest[~near], None
    return links


def _confirmed(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within each group of a partition that is sorted by group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets, links = None, [], [], []
        for batch in batches:
            groups = list(zip(*(batch.column(c).to_pylist() for c in ("center", "i", "j")), strict=True))
            flat = batch.column("shingles").flatten().to_numpy().view(np.uint64)
            at = np.r_[0, np.cumsum(batch.column("shingles").value_lengths().to_numpy())]
            for k, (group, x) in enumerate(zip(groups, batch.column("id").to_pylist(), strict=True)):
                if group != key:
                    if len(ids) > 1:
                        links += spanning_forest(np.array(ids), sets, percent)
                    key, ids, sets = group, [], []
                ids.append(x)
                sets.append(flat[at[k]:at[k + 1]].copy())
            if len(links) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], ["a", "b"])
                links = []
        if len(ids) > 1:
            links += spanning_forest(np.array(ids), sets, percent)
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], ["a", "b"])
    return run


def _candidates(distinct: DataFrame, rule: Similarity) -> DataFrame:
    """Which documents meet in the group of which center, and in which pairs of blocks."""
    half = rule.values
    keys = (distinct.select("id", "n_shingles", F.slice("minhashes", 1, half).alias("left"),
                            F.slice("minhashes", half + 1, half).alias("right"))
            .select("id", "n_shingles", F.explode("left").alias("x"), "right")
            .select("id", "n_shingles", "x", F.explode("right").alias("y"))
            .select("id", "n_shingles", F.xxhash64("x", "y").alias("key")))
    groups = keys.groupBy("key").agg(F.min("id").alias("center"), F.max("id").alias("last")).where("center != last")
    members = (keys.join(groups.select("key", "center"), "key")
               .groupBy("center", "id").agg(F.first("n_shingles").alias("n_shingles")).checkpoint())
    sizes = (members.groupBy("center").agg(F.sum("n_shingles").alias("size"))
             .select("center", F.ceil(F.col("size") / rule.block).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (members.join(sizes, "center").withColumn("block", block)
            .select("id", "center", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "block")
            .select("id", F.struct("center", F.least("block", "other").alias("i"),
                                   F.greatest("block", "other").alias("j")).alias("place")))


def near_copy_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     rule: Similarity = Similarity()) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the least id that confirmed links reach, and ``kept``
    marks the one document of each group that has it.  A text without words,
    or null, has no shingles and is linked with nothing; one with fewer words
    than a shingle holds is a single shingle.  Ids are whole numbers that each
    stand for one text; rows that repeat both get equal results.  Rows with a
    null id are left out, and other columns are ignored.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
             .where("id is not null"))
    profiles = texts.mapInArrow(
        _profiles(rule), "id long, n_shingles long, digest long, digest2 long, minhashes array<long>").checkpoint()
    same = ["digest", "digest2", "n_shingles"]
    first = profiles.where("n_shingles > 0").groupBy(same).agg(F.min("id").alias("first"))
    distinct = profiles.join(first.select(F.col("first").alias("id")), "id", "left_semi")

    places = _candidates(distinct, rule).groupBy("id").agg(F.collect_list("place").alias("places"))
    place = "array<struct<center:long,i:int,j:int>>"
    blocks = (texts.join(places, "id")
              .mapInArrow(_sets(rule), f"id long, places {place}, shingles array<long>")
              .select("id", "shingles", F.explode("places").alias("p")).select("p.*", "id", "shingles"))
    links = (blocks.repartition("center", "i", "j").sortWithinPartitions("center", "i", "j")
             .mapInArrow(_confirmed(rule.percent), "a long, b long"))
    components = connected_components(links)

    named = (first.join(components, F.col("first") == F.col("node"), "left")
             .select(*same, F.coalesce("component", "first").alias("component_id")))
    return (profiles.select("id", *same).join(named, same, "left")
            .withColumn("component_id", F.coalesce("component_id", "id"))
            .select(F.col("id").alias(id_column), "n_shingles", "component_id",
                    (F.col("id") == F.col("component_id")).alias("kept")))
