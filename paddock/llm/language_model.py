"""Scoring texts with a hierarchical Pitman-Yor model and a unigram baseline.

The model predicts a text byte by byte: its words in lower case, each followed
by a space, and an end.  Every context of up to six bytes is a restaurant in
the Chinese-restaurant picture.  Customers are the bytes that followed the
context in the training texts, and each table sends one customer to the
restaurant of the context that is a byte shorter, which all its longer ones
share.  Seating is sampled by Gibbs sweeps, and the predictive probabilities
are averages over the sweeps after the first few.

Every context of the training texts has its restaurant, however rare it is.
Restaurants whose contexts end in the same three bytes depend on others only
through the shorter contexts, so tasks seat them in parallel:

1. Texts are dealt into parts, each of which lists its distinct contexts.
2. The lists are dealt by the last three bytes of the context and seated, which
   gives the customers of the shorter contexts.  Those number no more than
   there are strings of three bytes, and are seated at once.
3. The long contexts are seated again, given the short ones.  Each part gets
   the probabilities that its own texts ask for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.texts import LOWER, SPACED, column_bytes, hashed_words, mix, sliced
from paddock.session import shared_dir

ORDER = 6
ROOT = 3  # contexts from this length on are seated by tasks
END = 0x0A
PART = 1 << 24  # bytes of text in a part
SINGLY = 4  # customers of a group that are drawn one by one
TOGETHER = 256  # texts scored at once: one byte tells them apart


@dataclass(frozen=True)
class Seating:
    """Values that steer the sampler."""

    sweeps: int = 8
    skipped: int = 3
    discount: float = 0.5
    strength: float = 1.0
    # Words whose counts are kept in every task, chosen from so many texts.
    # Both bear on speed only: all other words are counted across tasks.
    common_words: int = 1 << 17
    common_texts: int = 8192


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with those before it, and the n+1 offsets of the texts.

    The texts must end in two spaces: one for the last word, one for the end.
    """
    data, offsets = column_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = SPACED[data] == 1
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    kept[offsets[:-1]] = inside[offsets[:-1]]
    stream = np.where(inside, LOWER[data], 0x20)
    stream[offsets[1:] - 1] = END
    kept[offsets[1:] - 1] = True
    offsets = np.r_[0, np.cumsum(kept)][offsets]
    stream = stream[kept].astype(np.int64)
    codes = stream.copy()
    for k in range(1, ORDER + 1):
        codes[k:] |= stream[:-k] << (8 * k)
    # Nothing before a text bears on it: ends stand there instead.
    ends = sum(END << (8 * k) for k in range(1, ORDER + 1))
    for k in range(ORDER):
        at, own = offsets[:-1] + k, (1 << (8 * (k + 1))) - 1
        at = at[at < offsets[1:]]
        codes[at] = codes[at] & own | ends & ~own
    return codes, offsets


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each different value of an ordered array begins."""
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; sorting alone is several times faster than ``np.unique`` on many numbers."""
    values = np.sort(values)
    return values[_firsts(values)]


def _by_code(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes of up to ``TOGETHER`` texts, how often each occurs, and the text of each occurrence by code."""
    codes, offsets = _codes(texts)
    # A code has seven bytes.  The text takes the eighth, so that plain numbers are sorted and no order is kept.
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    rows = np.sort(codes.view(np.uint64) << np.uint64(8) | text)
    codes = (rows >> np.uint64(8)).view(np.int64)
    first = _firsts(codes)
    return codes[first], np.diff(first, append=len(codes)).astype(np.int32), rows.astype(np.uint8)


def _by_bucket(codes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of codes by bucket, and the n+1 offsets of the buckets."""
    bucket = mix(((codes >> 8) & ((1 << (8 * ROOT)) - 1)).astype(np.uint64)) % np.uint64(buckets)
    bucket = bucket.astype(np.min_scalar_type(buckets))  # small numbers sort faster
    return np.argsort(bucket, kind="stable"), np.r_[0, np.cumsum(np.bincount(bucket, minlength=buckets))]


def _room(texts: pa.Table) -> np.ndarray:
    """Space for the codes of a part's texts.

    Only what is filled takes memory, and unlike that of many small arrays all of it is given back.
    """
    return np.empty(pc.sum(pc.binary_length(texts.column("text"))).as_py() or 0, np.int64)


def _part_counts(texts: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each byte follows each of the longest contexts in a part's training texts; 0 if only in others.

    Codes and counts are ordered by bucket, then by code; the n+1 offsets of the buckets come last.
    """
    # Sorted in place, as copies of a whole part's codes would take most of a task's memory.
    marked, n = _room(texts), 0
    for batch in sliced(texts.to_batches(), "text", 1 << 21):
        codes, offsets = _codes(batch.column("text"))
        learnt = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        marked[n:n + len(codes)] = 2 * codes + np.repeat(learnt, np.diff(offsets))
        n += len(codes)
    marked = marked[:n]
    marked.sort()
    first = _firsts(marked)
    codes, counts = marked[first] >> 1, np.diff(first, append=n) * (marked[first] & 1)
    del marked
    first = _firsts(codes)
    codes, counts = codes[first], np.add.reduceat(counts, first)
    order, ends = _by_bucket(codes, buckets)
    return codes[order], counts[order], ends


def _packed(*columns: np.ndarray) -> bytes:
    """Numbers in little room: their first, second and further bytes stand together, and are compressed."""
    rows = b"".join(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns)
    return len(columns[0]).to_bytes(8, "little") + pa.compress(rows, "zstd", asbytes=True)


def _unpacked(packed: bytes, *kinds: type) -> list[np.ndarray]:
    n, out, at = int.from_bytes(packed[:8], "little"), [], 0
    sizes = [np.dtype(kind).itemsize for kind in kinds]
    rows = np.frombuffer(pa.decompress(packed[8:], n * sum(sizes), "zstd", asbytes=True), np.uint8)
    for kind, size in zip(kinds, sizes, strict=True):
        out.append(np.ascontiguousarray(rows[at:at + n * size].reshape(size, n).T).view(kind).reshape(n))
        at += n * size
    return out


def _byte_counts(buckets: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """The counts of a part, one row for each bucket."""
    def run(key: tuple, texts: pa.Table) -> pa.Table:
        codes, counts, ends = _part_counts(texts, buckets)
        # Neighbouring codes differ little.
        rows = [_packed(np.diff(codes[a:b], prepend=0), counts[a:b].astype(np.uint32)) for a, b in zip(ends, ends[1:], strict=False)]
        return pa.table({"part": pa.array([key[0].as_py()] * buckets, pa.int64()), "bucket": pa.array(range(buckets), pa.int64()),
                         "counts": pa.array(rows, pa.binary())})
    return run


def _seated(rule: Seating, shorter) -> Callable[[pa.Table], pa.Table]:
    """Seats a bucket's restaurants.

    Without the ``shorter`` ones, returns the customers sent to them, and else
    the log probabilities of each part's codes, in the part's own order.
    """
    def run(given: pa.Table) -> pa.Table:
        parts = [_unpacked(row, np.int64, np.uint32) for row in given.column("counts").to_pylist()]
        ends = np.cumsum([0, *(len(n) for _, n in parts)])
        codes, which = np.unique(np.concatenate([np.cumsum(c) for c, _ in parts]), return_inverse=True)
        n = np.bincount(which, np.concatenate([n for _, n in parts]), len(codes))

        def above(cells: np.ndarray) -> np.ndarray:
            return 10 ** log_chances(cells & ((1 << (8 * ROOT)) - 1), shorter.value if shorter else [])

        # The customers sent are those of one seating, the first that would be averaged.
        steps = rule if shorter else replace(rule, sweeps=rule.skipped + 1)
        levels = sample_seating(np.full(len(codes), ORDER), codes, n, steps, ROOT, above)
        if not shorter:
            cells, at = np.unique(levels[ROOT].cells & ((1 << (8 * ROOT)) - 1), return_inverse=True)
            return pa.table({"cell": cells, "n": np.bincount(at, levels[ROOT].tables, len(cells)).astype(np.int64)})
        logs = log_chances(codes, levels, above(codes)).astype(np.float32)[which]
        return pa.table({"part": given.column("part"), "bucket": given.column("bucket"),
                         "logs": pa.array([_packed(logs[a:b]) for a, b in zip(ends, ends[1:], strict=False)], pa.binary())})
    return run


def _tables(customers: np.ndarray, others: np.ndarray, chance: np.ndarray, rule: Seating,
            rng: np.random.Generator) -> np.ndarray:
    """Tables at which the customers of each dish sit, seated one after another.

    ``others`` are the restaurant's tables with other dishes and ``chance`` the
    dish's probability in the parent.  Beyond the first few, customers come in
    groups of an eighth of those already seated.
    """
    tables = np.minimum(customers, 1.0)
    # Dishes with the most customers first: those with some left to seat are always the first ones.
    several = np.flatnonzero(customers > 1)
    several = several[np.argsort(-customers[several])]
    left, chance, at = -customers[several], chance[several], tables[several]
    fixed, seated, active = rule.strength + rule.discount * others[several], 1, len(several)
    while active:
        here, group = at[:active], max(1, seated // 8)
        seats = rule.discount * here
        new = (fixed[:active] + seats) * chance[:active]
        share = new / (new + seated - seats)
        if group <= SINGLY:
            # Drawing a few customers one by one costs less than a binomial draw.
            for k in range(group):
                some = np.searchsorted(left[:active], -seated - k)
                here[:some] += rng.random(some) < share[:some]
        else:
            here += rng.binomial(np.minimum(group, -left[:active] - seated).astype(np.int64), share)
        seated += group
        active = np.searchsorted(left[:active], -seated)
    tables[several] = at
    return tables


class Restaurants:
    """All restaurants of contexts of one length: cells are pairs of context and byte, in order."""

    def __init__(self, cells: np.ndarray, own: np.ndarray) -> None:
        self.cells, self.own = cells, own
        self.contexts, self.where = np.unique(cells >> 8, return_inverse=True)
        self.kept, self.left = np.zeros(len(cells)), np.zeros(len(self.contexts))
        self.tables = np.zeros(len(cells))

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.where, values, len(self.contexts))


def _even(cells: np.ndarray) -> np.ndarray:
    return np.full(len(cells), 1 / 256)


def sample_seating(at: np.ndarray, cell: np.ndarray, n: np.ndarray, rule: Seating, root: int = 0,
                   above: Callable[[np.ndarray], np.ndarray] = _even) -> list[Restaurants]:
    """Restaurants by context length, with averaged shares; those shorter than ``root`` are empty.

    A byte's probability is ``kept`` of its cell plus ``left`` of the context
    times its probability in the parent.  ``above`` gives the latter for cells
    of the shortest contexts.
    """
    rng = np.random.default_rng(17)
    levels: list[Restaurants] = []
    sent = np.zeros(0, np.int64)
    for order in range(ORDER, root - 1, -1):
        here = at == order
        cells = _distinct(np.concatenate([cell[here], sent]))
        own = np.zeros(len(cells))
        own[np.searchsorted(cells, cell[here])] = n[here]
        levels.insert(0, Restaurants(cells, own))
        sent = _distinct(cells & ((1 << (8 * order)) - 1)) if order else sent
    levels = [Restaurants(np.zeros(0, np.int64), np.zeros(0)) for _ in range(root)] + levels
    up = {k: np.searchsorted(levels[k - 1].cells, levels[k].cells & ((1 << (8 * k)) - 1)) for k in range(root + 1, ORDER + 1)}
    for level in levels:
        level.tables = np.minimum(level.own, 1.0) + (level.own == 0)
    chance, first = [_even(x.cells) for x in levels], above(levels[root].cells)
    for sweep in range(rule.sweeps):
        customers: list[np.ndarray] = [np.zeros(0)] * (ORDER + 1)
        for k in range(ORDER, root - 1, -1):
            level = levels[k]
            customers[k] = level.own + (np.bincount(up[k + 1], levels[k + 1].tables, len(level.cells)) if k < ORDER else 0)
            parent = chance[k - 1][up[k]] if k > root else first
            others = level.total(level.tables)[level.where] - level.tables
            level.tables = _tables(customers[k], others, parent, rule, rng)
        for k in range(root, ORDER + 1):
            level = levels[k]
            whole = rule.strength + level.total(customers[k])
            kept = (customers[k] - rule.discount * level.tables) / whole[level.where]
            left = (rule.strength + rule.discount * level.total(level.tables)) / whole
            parent = chance[k - 1][up[k]] if k > root else first
            chance[k] = kept + left[level.where] * parent
            if sweep >= rule.skipped:
                level.kept += kept / (rule.sweeps - rule.skipped)
                level.left += left / (rule.sweeps - rule.skipped)
    return levels


def log_chances(codes: np.ndarray, levels: list[Restaurants], above: np.ndarray | None = None) -> np.ndarray:
    """Log10 probability of the last byte of each code after the bytes before it; ``above`` is that without ``levels``."""
    chance = _even(codes) if above is None else above
    for k, level in enumerate(levels):
        if not len(level.cells):
            continue
        cell = codes & ((1 << (8 * (k + 1))) - 1)
        context = np.minimum(np.searchsorted(level.contexts, cell >> 8), len(level.contexts) - 1)
        known = level.contexts[context] == cell >> 8
        at = np.minimum(np.searchsorted(level.cells, cell), len(level.cells) - 1)
        kept = np.where(level.cells[at] == cell, level.kept[at], 0.0)
        chance = np.where(known, kept + level.left[context] * chance, chance)
    return np.log10(chance)


def _common(training: DataFrame, rule: Seating) -> np.ndarray:
    """Hashes of words that are common in a bounded sample of texts, in ascending order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            words, counts = np.unique(hashed_words(*column_bytes(batch.column("text")))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    share = min(1.0, rule.common_texts / max(1, training.count()))
    rows = (training.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("text")
            .mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
            .orderBy(F.desc("n"), "word").limit(rule.common_words).select("word").toArrow())
    return np.sort(rows.column("word").to_numpy().view(np.uint64))


def _is_common(words: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(common):
        return np.zeros(len(words), bool), np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(common, words), len(common) - 1)
    return common[at] == words, at


def _word_counts(common) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of word, text and count in it; for common words one row per task, without a text."""
    names = ["word", "id", "n", "learnt"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(common.value), np.int64)
        for batch in sliced(batches, "text"):
            words, first = hashed_words(*column_bytes(batch.column("text")))
            text = np.repeat(np.arange(len(batch)), np.diff(first))
            learnt = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            found, at = _is_common(words, common.value)
            total += np.bincount(at[found & learnt[text]], minlength=len(total))
            words, text = words[~found], text[~found]
            _, one, counts = np.unique(mix(words + text.astype(np.uint64) * np.uint64(0x94D049BB133111EB)),
                                       return_index=True, return_counts=True)
            ids = batch.column("id").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[one].view(np.int64)), pa.array(ids[text[one]]), pa.array(counts),
                 pa.array(np.where(learnt[text[one]], counts, 0))], names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(common.value.view(np.int64)), pa.nulls(len(total), pa.int64()), pa.array(total), pa.array(total)], names)
    return run


def _text_scores(common, counts, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Per text of a part the model's score, and what common words add to the baseline."""
    def run(texts: pa.Table, model: pa.Table) -> pa.Table:
        logs, out = np.log10(counts.value + 0.1), []
        batches = [batch.slice(k, TOGETHER) for batch in sliced(texts.to_batches(), "text", 1 << 21)
                   for k in range(0, len(batch), TOGETHER)]
        codes, ends, coded = _room(texts), [0], []
        for batch in batches:
            distinct, *rest = _by_code(batch.column("text"))
            ends.append(ends[-1] + len(distinct))
            codes[ends[-2]:ends[-1]] = distinct
            coded.append(rest)
        # The model gives chances alone, in the order in which the part's texts gave their codes.
        known = _distinct(codes[:ends[-1]])
        chances = np.empty(len(known), np.float32)
        chances[_by_bucket(known, buckets)[0]] = np.concatenate(
            [_unpacked(row.as_py(), np.float32)[0] for row in model.sort_by("bucket").column("logs")])
        for batch, start, end, (times, by_code) in zip(batches, ends, ends[1:], coded, strict=False):
            score = np.bincount(by_code, np.repeat(chances[np.searchsorted(known, codes[start:end])], times), len(batch))
            words, first = hashed_words(*column_bytes(batch.column("text")))
            found, at = _is_common(words, common.value)
            text = np.repeat(np.arange(len(batch)), np.diff(first))[found]
            at = at[found]
            out.append(pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(np.diff(first) + 1), pa.array(score),
                 pa.array(np.bincount(text, logs[at], len(batch)) if len(at) else np.zeros(len(batch))),
                 pa.array(np.bincount(text[counts.value[at] > 0], minlength=len(batch)))],
                ["id", "held_out", "n_tokens", "score", "common_logs", "common_known"]))
        return pa.Table.from_batches(out)
    return run


def score_texts(documents: DataFrame, held_out: Column, rule: Seating = Seating(), id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row per document with its probability under a model learnt from those that aren't held out.

    Columns: the id; ``held_out``; ``n_tokens``, words and an end;
    ``n_known``, tokens that occur in training texts; ``train_tokens``;
    ``base_score`` of single words with a tenth added to every count; and
    ``score`` of the model.  Scores are log10 probabilities of the whole
    text.  Null counts as an empty text.  Ids must be unique whole numbers;
    rows without an id are left out, and other columns are ignored.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    send = spark.sparkContext.broadcast
    texts = (documents.withColumn("_held", F.coalesce(held_out, F.lit(False)))
             .select(F.col(id_column).cast("long").alias("id"), F.col("_held").alias("held_out"),
                     F.concat(F.coalesce(text_column, F.lit("")), F.lit("  ")).alias("text")).where("id is not null"))
    training = texts.where("not held_out")

    common = send(_common(training, rule))
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART
    dealt = texts.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).groupBy("part")
    buckets = max(64, 2 * parts)
    listed = (dealt.applyInArrow(_byte_counts(buckets), "part long, bucket long, counts binary")
              .checkpoint().groupBy("bucket"))
    # No more rows than there are strings of ROOT bytes.
    short = listed.applyInArrow(_seated(rule, None), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells, n = (short.column(c).to_numpy() for c in ("cell", "n"))
    shorter = send(sample_seating(np.full(len(cells), ROOT - 1), cells, n, rule))
    model = listed.applyInArrow(_seated(rule, shorter), "part long, bucket long, logs binary").groupBy("part")
    pairs = texts.mapInArrow(_word_counts(common), "word long, id long, n long, learnt long")
    word = Window.partitionBy("word")
    counted = (pairs.withColumn("c", F.sum("learnt").over(word))
               .withColumn("new", (F.row_number().over(word.orderBy("id")) == 1) & (F.col("c") > 0)))
    # One row per document, and one per common word.
    sums = (counted.groupBy("id", F.when(F.col("id").isNull(), F.col("word")).alias("word"))
            .agg(F.sum(F.col("n") * F.log10(F.col("c") + 0.1)).alias("logs"),
                 F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("known"),
                 F.sum("learnt").alias("learnt"), F.sum(F.col("new").cast("long")).alias("kinds")).checkpoint())
    total = sums.agg(F.sum("learnt"), F.sum("kinds")).first()
    ends = training.count()
    tokens, kinds = (total[0] or 0) + ends, (total[1] or 0) + (ends > 0)
    found = sums.where("id is null").select("word", "learnt").toArrow()
    counts = np.zeros(len(common.value))
    counts[np.searchsorted(common.value, found.column("word").to_numpy().view(np.uint64))] = found.column("learnt").to_numpy()

    scored = dealt.cogroup(model).applyInArrow(
        _text_scores(common, send(counts), buckets),
        "id long, held_out boolean, n_tokens long, score double, common_logs double, common_known long")
    rare = sums.where("id is not null").select("id", "logs", "known")
    zero = F.lit(0)
    return scored.join(rare, "id", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens",
        (F.col("common_known") + F.coalesce("known", zero) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common_logs") + F.coalesce("logs", F.lit(0.0)) + float(np.log10(ends + 0.1))
         - F.col("n_tokens") * float(np.log10(tokens + 0.1 * (kinds + 1)))).alias("base_score"), "score")
