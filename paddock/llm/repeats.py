"""Removal of long passages that occur more than once, within or across documents.

A passage is a string of a given number of bytes.  Each byte covered by one that also
starts anywhere else is removed.

Strings that are equal have the same smallest hash among their short
substrings, at the same place.  So every document is cut into *stretches*: the
strings in a row whose smallest hash lies at one place.  Equal strings are
found among the stretches that share this hash:

1. Equal texts, and equal stretches, are counted and represented by one.
2. Stretches that share the hash with different ones are written as rows of
   16-byte blocks, aligned to the place of the hash.  A suffix array of the
   blocks brings together all block positions from which as many blocks agree
   as every string holds, which any two equal strings imply.
3. The strings that begin up to 15 bytes before such a position are compared.

Hashes of 64 bits stand for strings throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.suffixes import suffix_array
from paddock.llm.texts import BYTE_KEYS, CHUNK, column_bytes, lists, mix, range_hashes, sliced, with_fields
from paddock.session import shared_dir

LENGTH, SHORT, BLOCK = 400, 64, 16
PLACE = np.uint64((1 << 22) - 1)

# Different stretches with one hash that are compared in one task; beyond
# that their strings are counted one by one across tasks.
TOGETHER = 20_000

_STEPS = np.random.default_rng(31).integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _gram_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of SHORT and of ``length`` bytes, by doubling."""
    level, size, kept = BYTE_KEYS[data], 1, {}
    while True:
        if size & (length | SHORT):
            kept[size] = level
        if 2 * size > length or len(level) <= size:
            break
        level = level[:-size] * _STEPS[size.bit_length()] + level[size:]
        size *= 2
    n = max(0, len(data) - length + 1)
    whole, at = np.zeros(n, np.uint64), 0
    for size in sorted(kept, reverse=True):
        if n and size & length:
            whole = whole * _STEPS[0] + kept[size][at:at + n]
            at += size
    return mix(kept[SHORT]) if SHORT in kept else np.zeros(0, np.uint64), mix(whole)


def _stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last string of every stretch, the place of its hash, the hash, and a digest of its bytes.

    ``ends`` gives for each byte where its document ends.
    """
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    short, _ = _gram_hashes(data, length)
    least, width, span = (short & ~PLACE) | np.arange(len(short), dtype=np.uint64), 1, length - SHORT + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[span - width:span - width + n])
    own = np.flatnonzero(ends[:n] - np.arange(n) >= length)
    place = (least[own] & PLACE).astype(np.int64)
    if not len(own):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    cut = np.flatnonzero(place[1:] != place[:-1]) + 1
    first, last = own[np.r_[0, cut]], own[np.r_[cut, len(own)] - 1]
    place = place[np.r_[0, cut]]
    digest = range_hashes(BYTE_KEYS[data], first, last + length)
    digest = mix(digest + (place - first).astype(np.uint64) * _STEPS[1] + (last - first).astype(np.uint64) * _STEPS[2])
    return first, last, place, short[place], digest


def _pieces(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Bytes handled together: (first byte, last, first text, last).  Long texts come in overlapping pieces."""
    text, n = 0, len(offsets) - 1
    while text < n:
        low = int(offsets[text])
        after = max(text + 1, int(np.searchsorted(offsets, low + CHUNK, "right")) - 1)
        high = int(offsets[after])
        while high - low > CHUNK:
            yield low, low + CHUNK, text, after
            low += CHUNK - length + 1
        yield low, high, text, after
        text = after


_STRETCH = "value:long,digest:long,first:long,left:int,strings:int,copies:int"


def _profiles(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Per text its stretches, each content once, and the ranges of strings that repeat within the text."""
    for batch in sliced(batches, "text", 4 * CHUNK):
        data, offsets = column_bytes(batch.column("text"))
        found = []
        for low, high, a, b in _pieces(offsets, length):
            owner = np.repeat(np.arange(a, b), np.diff(np.clip(offsets[a:b + 1], low, high)))
            first, last, place, value, digest = _stretches(data[low:high], offsets[owner + 1] - low, length)
            text = owner[first] if len(first) else first
            found.append((text, first + low - offsets[text], last - first + 1, place - first, value, digest))
        text, first, strings, left, value, digest = (np.concatenate(x) for x in zip(*found, strict=True))
        key = mix(digest + text.astype(np.uint64) * _STEPS[3])
        _, at, which, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        again = np.flatnonzero(count[which] > 1)
        again, at_sorted = again[np.argsort(text[again], kind="stable")], np.sort(at)
        copies = np.minimum(count[which[at_sorted]], 2)
        stretches = pa.StructArray.from_arrays(
            [pa.array(value[at_sorted].view(np.int64)), pa.array(digest[at_sorted].view(np.int64)),
             pa.array(first[at_sorted]), pa.array(left[at_sorted].astype(np.int32)),
             pa.array(strings[at_sorted].astype(np.int32)), pa.array(copies.astype(np.int32))],
            ["value", "digest", "first", "left", "strings", "copies"])
        own = pa.StructArray.from_arrays([pa.array(first[again]), pa.array(first[again] + strings[again])], ["a", "b"])
        all_texts = np.arange(len(offsets))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("sha"),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(text[again], all_texts).astype(np.int32)), own),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(text[at_sorted], all_texts).astype(np.int32)), stretches)],
            ["id", "sha", "own", "stretches"])


def _contents(batches: Iterator[pa.RecordBatch], column: str, length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that are listed for each text, if any are."""
    for batch in sliced((b.filter(b.column("_listed").is_valid()) for b in batches), column, 1 << 21):
        data, offsets = column_bytes(batch.column(column))
        counts = batch.column("_listed").value_lengths().to_numpy()
        flat = batch.column("_listed").flatten()
        start = np.repeat(offsets[:-1], counts) + flat.field("first").to_numpy()
        end = start + flat.field("strings").to_numpy() + length - 1
        found = [data[a:b].tobytes() for a, b in zip(start, end, strict=True)]
        names = ["value", "digest", "left", "strings", "copies", "large"]
        yield pa.RecordBatch.from_arrays([*(flat.field(c) for c in names), pa.array(found, pa.binary())], [*names, "bytes"])


def _repeated(left: np.ndarray, strings: np.ndarray, copies: np.ndarray, parts: list[bytes],
              length: int) -> np.ndarray:
    """For each string of some stretches, in a row, whether it occurs again among them."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = strings + length - 1
    begin = np.cumsum(sizes) - sizes
    shift = left % BLOCK
    blocks = (sizes - shift) // BLOCK
    # A separator of its own follows each stretch; the last symbol is the smallest.
    ends = np.cumsum(blocks + 1) - 1
    which = np.repeat(np.arange(len(parts)), blocks + 1)
    number = np.arange(len(which)) - np.repeat(ends - blocks, blocks + 1)
    is_block = number < blocks[which]
    offset = np.minimum(begin[which] + shift[which] + BLOCK * number, len(data) - BLOCK)
    level, size = BYTE_KEYS[data], 1
    while size < BLOCK:
        level = level[:-size] * _STEPS[size.bit_length()] + level[size:]
        size *= 2
    symbols = np.zeros(len(which) + 1, np.int64)
    symbols[:-1][is_block] = np.unique(level[offset[is_block]], return_inverse=True)[1] + len(parts) + 1
    symbols[:-1][~is_block] = np.arange(1, len(parts) + 1)
    order = suffix_array(symbols)
    near = np.arange(len(order) - 1)
    for k in range((length - BLOCK + 1) // BLOCK):  # whole aligned blocks in every string
        a, b = order[near] + k, order[near + 1] + k
        inside = np.maximum(a, b) < len(symbols)
        near = near[inside][symbols[a[inside]] == symbols[b[inside]]]
    same = np.zeros(len(order) + 1, bool)
    same[near + 1] = True
    groups = np.cumsum(~same[:-1])
    member = same[:-1] | same[1:]
    at, group = order[member], groups[member]

    out = np.repeat(copies > 1, strings)
    # The strings that begin in the block before such a position.
    string = (shift[which[at]] + BLOCK * number[at])[:, None] - np.arange(BLOCK)
    own = which[at][:, None] + np.zeros(BLOCK, np.int64)
    valid = (string >= 0) & (string < strings[own]) & (string + np.arange(BLOCK) <= left[own])
    string, own, group = string[valid], own[valid], np.broadcast_to(group[:, None], valid.shape)[valid]
    _, whole = _gram_hashes(data, length)
    key = mix(whole[begin[own] + string] + group.astype(np.uint64) * _STEPS[4])
    _, which_key, count = np.unique(key, return_inverse=True, return_counts=True)
    again = count[which_key] > 1
    out[(np.cumsum(strings) - strings)[own[again]] + string[again]] = True
    return out


def _ranges(strings: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of flagged strings: the stretch, the first string and the one after the last."""
    ends = np.cumsum(strings)
    edge = np.zeros(len(flags) + 1, bool)
    edge[0] = edge[-1] = True
    edge[1:-1] = flags[1:] != flags[:-1]
    edge[ends] = True
    at = np.flatnonzero(edge)
    a, b = at[:-1][flags[at[:-1]]], at[1:][flags[at[:-1]]]
    own = np.searchsorted(ends, a, "right")
    return own, a - (ends - strings)[own], b - (ends - strings)[own]


def _compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated strings of the stretches of a partition that is sorted by hash."""
    rows: list[tuple] = []
    size = 0

    def result() -> pa.RecordBatch:
        value, digest, left, strings, copies, parts = zip(*rows, strict=True)
        strings = np.array(strings, np.int64)
        own, a, b = _ranges(strings, _repeated(np.array(left, np.int64), strings, np.array(copies), list(parts), length))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(value, np.int64)[own]), pa.array(np.array(digest, np.int64)[own]), pa.array(a), pa.array(b)],
            ["value", "digest", "a", "b"])

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("value", "digest", "left", "strings", "copies", "bytes")),
                       strict=True):
            if size > 2 * CHUNK and row[0] != rows[-1][0]:
                yield result()
                rows, size = [], 0
            rows.append(row)
            size += len(row[-1])
    if rows:
        yield result()


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Hashes of all strings of each stretch."""
    for batch in batches:
        hashes = [_gram_hashes(np.frombuffer(x.as_py(), np.uint8), length)[1].view(np.int64) for x in batch.column("bytes")]
        ends = np.r_[0, np.cumsum([len(h) for h in hashes])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("value"), batch.column("digest"), batch.column("copies"),
             lists(np.concatenate([*hashes, np.zeros(0, np.int64)]), ends)], ["value", "digest", "copies", "hashes"])


def _counted(stretches: DataFrame, length: int) -> DataFrame:
    """What ``_compared`` finds, by counting every string across tasks."""
    each = (stretches.mapInArrow(lambda b: _strings(b, length), "value long, digest long, copies int, hashes array<long>")
            .select("value", "digest", "copies", F.posexplode("hashes").alias("a", "hash")))
    again = each.groupBy("hash").agg(F.sum("copies").alias("n")).where("n > 1")
    return (each.join(again, "hash").select("value", "digest", F.col("a").cast("long").alias("a"),
                                            (F.col("a") + 1).cast("long").alias("b")))


def _cut(id_names: list[str], column: str, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, column):
            texts = batch.column(column).to_pylist()
            rows = []
            for text, whole, *ranges in zip(texts, *(batch.column(c).to_pylist() for c in ("_whole", "_own", "_ranges")),
                                            strict=True):
                data = (text or "").encode()
                spans: list[list[int]] = [[0, len(data)]] if whole and len(data) >= length else []
                if not whole:
                    for r in sorted(((r["a"], r["b"]) for some in ranges for r in some or ())):
                        end = r[1] + length - 1
                        if spans and r[0] <= spans[-1][1]:
                            spans[-1][1] = max(end, spans[-1][1])
                        else:
                            spans.append([r[0], end])
                at, kept = 0, []
                for a, b in spans:
                    kept.append(data[at:a])
                    at = b
                kept.append(data[at:])
                rows.append((len(data), sum(b - a for a, b in spans), len(spans), b"".join(kept)))
            new = zip(*rows, strict=True) if rows else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in id_names), *(pa.array(x, k) for x, k in zip(new, kinds, strict=True))],
                [*id_names, "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = LENGTH, together: int = TOGETHER) -> DataFrame:
    """All rows and columns, with what is left of each text without strings of ``length`` bytes that occur again.

    ``length`` is 128 at least.
    Adds ``n_bytes`` of the text as UTF-8, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept``, the remaining bytes joined; a cut can part a character.
    Columns already named so are replaced.  Null counts as an empty text.  Rows
    that repeat an id and its text are one document: they don't count as
    copies of each other, and each gets the same result.  An id must not stand
    for different texts; a row without an id is neither compared nor cut.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = (documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
             .where("id is not null"))
    kind = documents.schema[id_column].dataType.simpleString()
    profiles = texts.withColumn("sha", F.sha2("text", 256)).mapInArrow(
        lambda b: _profiles(b, length), f"id {kind}, sha string, own array<struct<a:long,b:long>>, stretches array<struct<{_STRETCH}>>"
    ).checkpoint()
    sources = documents
    if not profiles.groupBy("id").count().where("count > 1").isEmpty():
        sources, profiles = documents.dropDuplicates([id_column]), profiles.dropDuplicates(["id"]).checkpoint()
    same = profiles.groupBy("sha").agg(F.min("id").alias("id"), F.count("*").alias("texts"))
    stretches = (profiles.join(same.select("id", "texts"), "id").select("id", "texts", F.explode("stretches").alias("s"))
                 .select("id", "texts", "s.*").withColumn("copies", F.when(F.col("texts") > 1, 2).otherwise(F.col("copies"))))

    shared = stretches.groupBy("value").agg(F.sum("copies").alias("n")).where("n > 1").select("value")
    places = stretches.join(shared, "value").checkpoint()
    content = places.groupBy("value", "digest").agg(
        F.min(F.struct("id", "first", "left", "strings")).alias("at"), F.sum("copies").alias("copies"))
    kinds = places.groupBy("value", "digest").count().groupBy("value").agg(F.count("*").alias("kinds"))
    content = (content.join(kinds, "value").withColumn("copies", F.least("copies", F.lit(2)).cast("int"))
               .withColumn("large", F.col("kinds") > together).checkpoint())

    listed = content.where("kinds > 1").groupBy(F.col("at.id").alias("_id")).agg(F.collect_list(F.struct(
        "value", "digest", "at.first", "at.left", "at.strings", "copies", "large")).alias("_listed"))
    # All rows and columns are joined, as in the last step, so that both steps read one shuffle of the texts.
    parts = sources.join(listed, F.col(id_column) == F.col("_id"), "left").mapInArrow(
        lambda b: _contents(b, text_column, length), "value long, digest long, left int, strings int, copies int, large boolean, bytes binary")
    if content.where("large").isEmpty():
        found = parts
    else:
        parts = parts.checkpoint()
        found = parts.where("not large")
    repeated = (found.drop("large").repartition("value").sortWithinPartitions("value")
                .mapInArrow(lambda b: _compared(b, length), "value long, digest long, a long, b long"))
    if found is not parts:
        repeated = repeated.unionByName(_counted(parts.where("large"), length))
    repeated = repeated.unionByName(content.where("kinds = 1").select(
        "value", "digest", F.lit(0).cast("long").alias("a"), F.col("at.strings").cast("long").alias("b")))

    ranges = (places.where("texts = 1").select("id", "value", "digest", "first").join(repeated, ["value", "digest"])
              .groupBy("id").agg(F.collect_list(F.struct(
                  (F.col("first") + F.col("a")).alias("a"), (F.col("first") + F.col("b")).alias("b"))).alias("_ranges")))
    marks = (profiles.select("id", "sha", F.col("own").alias("_own"))
             .join(same.select("sha", (F.col("texts") > 1).alias("_whole")), "sha").drop("sha")
             .join(ranges, "id", "left").withColumnRenamed("id", "_id"))
    rest = documents.drop("n_bytes", "n_removed", "n_spans", "kept")
    schema = with_fields(rest.schema, n_bytes="long", n_removed="long", n_spans="long", kept="binary")
    return (documents.join(marks, F.col(id_column) == F.col("_id"), "left")
            .mapInArrow(_cut(rest.columns, text_column, length), schema))
