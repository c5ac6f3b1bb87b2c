"""Groups of documents with nearly the same prose, by a join of their fingerprints.

Fingerprints are sets of signatures, and two of them are linked from a given
Jaccard similarity on.  The join is exact: it finds every link.

1. Equal fingerprints are one from here on.
2. Sets are parted by length, each part reaching several times as far as two
   linked lengths can lie apart.  A set near the upper end of its part is also
   looked up in the next one.
3. In a common order, rare signatures first, linked sets share one of their
   first few signatures.  Only those are joined, within a part.
4. All sets that share such a signature are compared with the least document
   among them, and where that leaves none over the group is done.  So a large
   group of near copies takes time in proportion to its size.
5. Sets that are left over are compared with the whole group, block by block.
6. Connected components of the links are the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.near_copies import spanning_forest
from paddock.llm.spot_signatures import likeness
from paddock.llm.texts import lists
from paddock.session import shared_dir

# Signatures are counted by their leading bits.  A coarse count changes the order, not the links.
COUNTED_BITS = 17
# Signatures in a block.
BLOCK = 1 << 18
# A part of lengths spans this many times the distance of two linked lengths.
SPAN = 4


def digest(fingerprint: str | Column) -> Column:
    """Stands for a fingerprint in joins."""
    return F.unhex(F.md5(fingerprint))


def length_parts(percent: int) -> np.ndarray:
    """The least length of each part, for all lengths that fit into 32 bits."""
    starts = [1]
    while starts[-1] < 1 << 32:
        start = starts[-1]
        for _ in range(SPAN):
            start = 100 * start // percent + 1
        starts.append(start)
    return np.array(starts, np.int64)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All signatures of a column of fingerprints, and how many each has."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), ">u4").astype(np.uint32), np.array([len(r) // 4 for r in rows], np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << COUNTED_BITS, np.int64)
    for batch in batches:
        total += np.bincount(_flat(batch.column("signatures"))[0] >> (32 - COUNTED_BITS), minlength=len(total))
    slots = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])


def first_signatures(column: pa.Array, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which each fingerprint meets all that it may be linked with, and the row of each key."""
    values, sizes = _flat(column)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((values, frequency[values >> (32 - COUNTED_BITS)], rows))
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # Linked sets share at least this share of either, so one of the others at most can come first.
    first = place <= (sizes - -(-percent * sizes // 100))[rows]
    values, rows = values[order][first].astype(np.int64), rows[first]
    starts = length_parts(percent)
    part = np.searchsorted(starts, sizes, "right") - 1
    reaches = 100 * sizes >= percent * starts[part + 1]
    also = reaches[rows]
    return (np.concatenate([part[rows] << 32 | values, (part[rows[also]] + 1) << 32 | values[also]]),
            np.concatenate([rows, rows[also]]))


def _keys(frequency, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = first_signatures(batch.column("signatures"), frequency.value, percent)
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("id").take(pa.array(rows))], ["key", "id"])
    return run


def _links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links that connect what is linked among the members of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(0, 0)][:0]
            for members in batch.column("members"):
                ids, sets = zip(*((m["id"], np.frombuffer(m["signatures"], ">u4").astype(np.uint32))
                                  for m in members.as_py()), strict=True)
                if len(ids) > 1:
                    found += spanning_forest(np.array(ids), list(sets), percent)
            yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in found], pa.int64()) for k in (0, 1)], ["a", "b"])
    return run


def _left_over(members: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Links of groups in which some aren't linked with the center."""
    size = F.sum("size")
    blocks = (members.groupBy("center").agg(
        F.sum(F.when(~F.col("linked"), F.col("size"))).alias("open"), size.alias("all")).where("open is not null")
        .select("center", F.ceil(F.col("open") / BLOCK).cast("int").alias("open"),
                F.ceil((F.col("all") - F.col("open")) / BLOCK).cast("int").alias("done")))
    spread = F.xxhash64("id")
    block = F.when(F.col("linked"), F.col("open") + F.pmod(spread, F.col("done"))).otherwise(F.pmod(spread, F.col("open")))
    last = F.when(F.col("linked"), F.col("open")).otherwise(F.col("open") + F.col("done")) - 1
    return (members.join(blocks, "center").withColumn("block", block.cast("int"))
            .select("id", "center", "block", F.explode(F.sequence(F.lit(0), last)).alias("other"))
            .join(distinct, "id")
            .groupBy("center", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
            .agg(F.collect_list(F.struct("id", "signatures")).alias("members")).select("members")
            .mapInArrow(_links(percent), "a long, b long"))


def prose_groups(fingerprints: DataFrame, id_column: str = "doc_id", fingerprint_column: str = "fingerprint",
                 percent: int = 80) -> DataFrame:
    """One row per fingerprint that isn't alone: its ``digest`` and ``component_id``.

    ``component_id`` is the least id that links of at least ``percent`` per
    cent reach.  Documents whose fingerprint has no row here are alike to no
    other.  Empty and null fingerprints are linked with nothing.  Rows that
    repeat an id and a fingerprint count as one, rows without an id are left
    out, and other columns are ignored.
    """
    spark = fingerprints.sparkSession
    shared_dir(spark)
    size = (F.length("signatures") / 4).cast("long")
    distinct = (fingerprints.select(F.col(id_column).cast("long").alias("id"), F.col(fingerprint_column).alias("signatures"))
                .where("id is not null and length(signatures) > 0")
                .groupBy("signatures").agg(F.min("id").alias("id"), F.max("id").alias("last")).checkpoint())
    # Different sets this short can't be linked.
    able = distinct.where(100 * size >= percent * (size + 1)).select("id", "signatures")

    frequency = np.zeros(1 << COUNTED_BITS, np.int64)
    counted = able.mapInArrow(_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    rank = spark.sparkContext.broadcast(np.minimum(frequency, 2**32 - 1).astype(np.uint32))

    keys = able.mapInArrow(_keys(rank, percent), "key long, id long")
    shared = keys.groupBy("key").agg(F.min("id").alias("center"), F.max("id").alias("last")).where("center != last")
    pairs = keys.join(shared.select("key", "center"), "key").select("center", "id").distinct()
    centers = able.select(F.col("id").alias("center"), F.col("signatures").alias("central"))
    members = (likeness(pairs.join(able, "id").join(centers, "center"), [("signatures", "central", "near")], percent / 100)
               .select("center", "id", size.alias("size"), (F.col("near") >= percent / 100).alias("linked")).checkpoint())
    links = (members.where("linked and id != center").select(F.col("id").alias("a"), F.col("center").alias("b"))
             .unionByName(_left_over(members, able, percent)))
    return (distinct.select("id", "last", digest("signatures").alias("digest"))
            .join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
            .where("component is not null or id != last")
            .select("digest", F.coalesce("component", "id").alias("component_id")))


def with_groups(documents: DataFrame, groups: DataFrame, id_column: str = "doc_id",
                fingerprint_column: str = "fingerprint", most: int = 1 << 18) -> DataFrame:
    """All rows and columns with ``component_id``; a table of up to ``most`` groups goes to every task."""
    groups = groups.select(F.col("digest").alias("_digest"), "component_id").checkpoint()
    small = groups.limit(most + 1).count() <= most
    return (documents.drop("component_id")
            .join(F.broadcast(groups) if small else groups, digest(fingerprint_column) == F.col("_digest"), "left")
            .drop("_digest").withColumn("component_id", F.coalesce("component_id", F.col(id_column).cast("long"))))
