"""Repair of conversations whose turns were lost, repeated, cut off or given to the wrong speaker.

A sound conversation has an optional system turn and then user and assistant
in turn, ending with the assistant.  Each broken one gets the cheapest edits
that make it sound: keep a turn (K), give it to the other speaker (R), delete
it (D) or insert an empty one (I).

The cheapest way to finish from each state, after each turn, is a vector of
costs that is computed backwards (Viterbi).  Rows are sorted and dealt by
range, so a long conversation lies in chunks on many tasks.  They start at
once, each from a vector that is only guessed.  Passes then hand every chunk
the vector its successor found.  Where that differs from the guess by more
than a constant, the chunk reruns, but only until both lead to equal vectors,
which takes a few turns.  Edits are read off forwards, from the state in which
the chunk before ended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import shared_dir

# States: nothing said yet, or who spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
SPEAKER = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}

# Who can follow, and the one of them that an inserted or reassigned turn can be of.
FOLLOWS = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
OTHER = (USER, USER, ASSISTANT, USER)

REROLE, DELETE, INSERT = 3, 4, 3
KEEP = 0, 3  # a sound turn, a truncated one

# Costs to end a conversation in each state, and the inserts for it.
END = (0, 2 * INSERT, INSERT, 0)
CLOSING = ("", "II", "I", "")

# A turn's code is 4 times its fault plus the state it would lead to (0: none).
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
SPACE = " \t\n\x0b\x0c\r"


@cache
def _costs(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs from each state before a turn, given those after it."""
    fault, speaker = divmod(code, 4)
    least = [DELETE + cost for cost in after]
    if fault < BLANK:
        for state in range(4):
            least[state] = min(least[state], KEEP[fault] + REROLE + after[OTHER[state]])
            if (state, speaker) in FOLLOWS:
                least[state] = min(least[state], KEEP[fault] + after[speaker])
    for _ in range(2):
        least = [min(cost, INSERT + least[OTHER[state]]) for state, cost in enumerate(least)]
    return tuple(least)


@cache
def _before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The same up to a constant: the least of them is 0."""
    costs = _costs(code, after)
    return tuple(c - min(costs) for c in costs)


@cache
def _edits(code: int, after: tuple[int, ...], state: int) -> tuple[str, int, int]:
    """The first of the cheapest edits at a turn in alphabetical order, the state they lead to, and their cost."""
    (fault, speaker), costs, edits, paid = divmod(code, 4), _costs(code, after), "", 0
    while True:
        left = costs[state]
        if left == DELETE + after[state]:
            return edits + "D", state, paid + DELETE
        if left == INSERT + costs[OTHER[state]]:
            edits, state, paid = edits + "I", OTHER[state], paid + INSERT
        elif (state, speaker) in FOLLOWS and left == KEEP[fault] + after[speaker]:
            return edits + "K", speaker, paid + KEEP[fault]
        else:
            return edits + "R", OTHER[state], paid + KEEP[fault] + REROLE


def _vectors(codes: bytes, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The cost vector after each turn of a chunk, last turn first, and the one before the first turn."""
    out = [after]
    for code in reversed(codes):
        out.append(_before(code, out[-1]))
    return out


def _rerun(codes: bytes, guess: tuple[int, ...], given: tuple[int, ...], before: tuple[int, ...]) -> tuple[int, ...]:
    """The vector before a chunk that ends with ``given``, when ``guess`` had led to ``before``."""
    for code in reversed(codes):
        if guess == given:
            return before
        guess, given = _before(code, guess), _before(code, given)
    return given


def _trace(codes: bytes, after: tuple[int, ...], state: int) -> tuple[str, int, int]:
    """The edits of a chunk that is entered in ``state``, the state it ends in, and their cost."""
    edits, paid = [], 0
    for code, later in zip(codes, _vectors(codes, after)[-2::-1], strict=True):
        done, state, cost = _edits(code, later, state)
        edits.append(done)
        paid += cost
    return "".join(edits), state, paid


def _breaks(codes: bytes) -> int:
    """Neighbouring turns whose speakers can't follow each other."""
    speakers = (np.frombuffer(codes, np.uint8) % 4).astype(int)
    sound = np.zeros((4, 4), bool)
    sound[tuple(zip(*(pair for pair in FOLLOWS if pair[0]), strict=True))] = True
    return int((~sound[speakers[:-1], speakers[1:]]).sum())


_TURN = ["conv", "turn", "role", "digest"]


def _order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in _TURN]


def _turns(turns: DataFrame) -> DataFrame:
    """Turns in the columns used here; a null role or text is empty."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(F.col("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def _coded(turns: DataFrame) -> DataFrame:
    """Distinct turns without their texts: code and number of copies."""
    last = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    initial = F.left("role", F.lit(1))
    speaker = reduce(lambda found, s: found.when(initial == SPEAKER[s][0], s), SPEAKER, F).otherwise(START)
    return turns.groupBy(*_TURN, (4 * fault + speaker).alias("code")).agg(F.count("*").alias("copies"))


_CHUNK = ("chunk long, edge boolean, codes binary, keys array<struct<at:int,key:string>>, first_turn long, last_turn long, "
          "turns long, start_turn long, start_role string, start_digest string")


class _Chunk:
    """Turns of one conversation in a row, as they come."""

    def __init__(self, conversation, start: tuple, first: bool) -> None:
        self.conversation, self.start, self.first = conversation, start, first
        self.codes, self.keys = bytearray(), {}
        self.turns, self.first_turn, self.last_turn = 0, None, None

    def add(self, turn: int | None, role: str, digest: str, code: int, copies: int) -> None:
        key, again = digest + role, DUPLICATE * 4 + code % 4
        if code // 4 == BLANK:
            self.codes += bytes([code]) * copies
        else:
            self.codes.append(again if key in self.keys else code)
            self.keys.setdefault(key, len(self.codes) - 1)
            self.codes += bytes([again]) * (copies - 1)
        if turn is not None and turn != self.last_turn:
            self.turns, self.last_turn = self.turns + 1, turn
            self.first_turn = turn if self.first_turn is None else self.first_turn

    def row(self, last: bool) -> dict:
        edge = self.first or last
        return {"conv": self.conversation, "chunk": 2 * TaskContext.get().partitionId() + (not self.first), "edge": edge,
                "codes": bytes(self.codes), "keys": [{"at": at, "key": k} for k, at in self.keys.items()] if edge else None,
                "first_turn": self.first_turn, "last_turn": self.last_turn, "turns": self.turns,
                **dict(zip(("start_turn", "start_role", "start_digest"), self.start, strict=True))}


def _mapped(rows: DataFrame, schema: str, work: Callable[[Iterator[dict]], Iterator[dict]]) -> DataFrame:
    """Rows that ``work`` makes of each partition's rows, written out in batches."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    kind = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for row in work(row for batch in batches for part in range(0, len(batch), 1000)
                        for row in batch.slice(part, 1000).to_pylist()):
            out.append(row)
            size += 100 + len(row.get("codes") or "") + len(row.get("text") or "")
            if size > 1 << 21:
                yield pa.RecordBatch.from_pylist(out, kind)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, kind)

    return rows.mapInArrow(run, schema)


def _cut(rows: Iterator[dict]) -> Iterator[dict]:
    """A partition's turns as one row a conversation."""
    chunk = None
    for r in rows:
        if chunk is None or r["conv"] != chunk.conversation:
            if chunk:
                yield chunk.row(last=False)
            chunk = _Chunk(r["conv"], (r["turn"], r["role"], r["digest"]), first=chunk is None)
        chunk.add(r["turn"], r["role"], r["digest"], r["code"], r["copies"])
    if chunk:
        yield chunk.row(last=True)


def _guess(rows: Iterator[dict]) -> Iterator[dict]:
    """Mark what an earlier chunk has said already, and start from the costs of a conversation's end."""
    for r in rows:
        codes = bytearray(r["codes"])
        for at in r["late"] or ():
            codes[at] = DUPLICATE * 4 + codes[at] % 4
        yield r | {"codes": bytes(codes), "after": END, "before": _vectors(bytes(codes), END)[-1]}


def _fix(rows: Iterator[dict]) -> Iterator[dict]:
    for r in rows:
        guess, given = tuple(r["after"]), tuple(r["given"] or END)
        yield r | {"after": given, "before": _rerun(r["codes"], guess, given, tuple(r["before"]))}


def _exits(rows: Iterator[dict]) -> Iterator[dict]:
    """The state in which a chunk ends, for each in which it may be entered."""
    for r in rows:
        yield r | {"exits": [_trace(r["codes"], tuple(r["after"]), state)[1] for state in range(4)]}


def _audit(rows: Iterator[dict]) -> Iterator[dict]:
    for r in rows:
        codes = r["codes"]
        audit, state, cost = _trace(codes, tuple(r["after"]), r["state"])
        if r["last"]:
            audit, cost = audit + CLOSING[state], cost + END[state]
        faults = np.bincount(np.frombuffer(codes, np.uint8) // 4, minlength=4).tolist()
        yield r | {"audit": audit, "cost": cost, "truncated": faults[TRUNCATED], "blank": faults[BLANK],
                   "duplicate": faults[DUPLICATE], "illegal": _breaks(codes), "ends": [codes[0] % 4, codes[-1] % 4]}


def _solved(crossing: DataFrame, kind: str) -> DataFrame:
    """Chunks of conversations that lie in several, with the final costs after each and the state it is entered in."""
    keys = crossing.select("conv", "chunk", F.explode("keys").alias("k")).select("conv", "chunk", "k.*")
    earlier = F.min("chunk").over(Window.partitionBy("conv", "key"))
    late = (keys.withColumn("first", earlier).where("chunk > first").groupBy("chunk")
            .agg(F.collect_list("at").alias("late")))
    costs = f"conv {kind}, chunk long, codes binary, after array<int>, before array<int>"
    chunks = _mapped(crossing.select("conv", "chunk", "codes").join(late, "chunk", "left"), costs, _guess).checkpoint()
    following = Window.partitionBy("conv").orderBy("chunk")
    while True:
        given = chunks.select("chunk", F.lead("before").over(following).alias("given"))
        handed = chunks.join(given, "chunk")
        if handed.where("given <> after").isEmpty():
            break
        chunks = _mapped(handed, costs, _fix).checkpoint()
    ends = _mapped(chunks, f"conv {kind}, chunk long, exits array<int>", _exits)
    # One short row for each chunk of a conversation, of which there are no more than partitions.
    row = F.sort_array(F.collect_list(F.struct("chunk", "exits")))
    states = F.aggregate("row", F.array(F.lit(START)), lambda found, x: F.concat(
        found, F.array(F.get(x["exits"], F.element_at(found, -1)))))
    entered = (ends.groupBy("conv").agg(row.alias("row")).withColumn("states", states)
               .select(F.posexplode("row").alias("at", "x"), "states", F.size("row").alias("n"))
               .select("x.chunk", F.get("states", F.col("at")).alias("state"), (F.col("at") == F.col("n") - 1).alias("last")))
    return chunks.select("chunk", "codes", "after").join(entered, "chunk")


def audit_chunks(turns: DataFrame, partitions: int | None = None) -> DataFrame:
    """The edits of all conversations, one row for each chunk of one; the input of the two functions below.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns
    are ignored.  Turns are taken by number, nulls first; those of one number
    by role, then by a digest of the text.  A turn is blank if it has only
    white space, else a duplicate if its speaker has said the same before,
    else truncated if it doesn't end with ``.``, ``!`` or ``?``.  Blank and
    duplicate turns are always deleted; keeping a truncated one costs extra.  Null
    roles and texts are empty, and rows without an id are one conversation.
    """
    shared_dir(turns.sparkSession)
    kind = turns.schema["conv_id"].dataType.simpleString()
    coded = _coded(_turns(turns))
    dealt = coded.repartitionByRange(partitions, *_order()) if partitions else coded.repartitionByRange(*_order())
    chunks = _mapped(dealt.sortWithinPartitions(*_order()), f"conv {kind}, {_CHUNK}", _cut).checkpoint()
    edges = chunks.where("edge")  # two for each partition at most
    several = F.broadcast(edges.groupBy("conv").count().where("count > 1").select(F.col("conv").alias("_conv")))
    same = F.col("conv").eqNullSafe(F.col("_conv"))
    crossing = edges.join(several, same, "left_semi").checkpoint()
    whole = (chunks.join(several, same, "left_anti")
             .withColumns({"after": F.array(*map(F.lit, END)), "state": F.lit(START), "last": F.lit(True)}))
    if not crossing.isEmpty():
        whole = whole.unionByName(crossing.drop("codes").join(_solved(crossing, kind), "chunk"))
    return _mapped(whole.drop("keys"), (
        f"conv {kind}, chunk long, state int, first_turn long, last_turn long, turns long, start_turn long, "
        "start_role string, start_digest string, audit string, cost long, blank long, duplicate long, truncated long, "
        "illegal long, ends array<int>"), _audit).checkpoint()


def audits(chunks: DataFrame) -> DataFrame:
    """One row a conversation: ``gaps`` in its numbers, faults, ``illegal`` neighbours, ``cost`` and ``audit``, its edits in order."""
    sums = ("blank", "duplicate", "truncated", "illegal", "cost")
    row = F.sort_array(F.collect_list(F.struct("chunk", "audit", "ends", "first_turn", "last_turn")))
    pairs = F.zip_with(F.slice("row", F.lit(1), F.size("row") - 1), F.slice("row", F.lit(2), F.size("row") - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    sound = [F.lit(4 * a + b) for a, b in sorted(FOLLOWS) if a]
    broken = F.size(F.filter(pairs, lambda p: ~F.array_contains(F.array(*sound), 4 * p["a"]["ends"][1] + p["b"]["ends"][0])))
    shared = F.size(F.filter(pairs, lambda p: p["a"]["last_turn"] == p["b"]["first_turn"]))
    span = F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns")
    grouped = chunks.groupBy("conv").agg(*(F.sum(c).alias(c) for c in sums), span.alias("gaps"), row.alias("row"))
    return grouped.select(
        F.col("conv").alias("conv_id"), F.coalesce(F.col("gaps") + shared, F.lit(0)).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated", (F.col("illegal") + broken).cast("long").alias("illegal"), "cost",
        F.array_join(F.transform("row", lambda x: x["audit"]), "").alias("audit"))


def _replayed(rows: Iterator[dict]) -> Iterator[dict]:
    """Turns after their edits; each chunk's edits come before its turns."""
    edits, at, state, at_turn = "", 0, START, 0

    def turn(r: dict, role: str, text: str) -> dict:
        return {"conv_id": r["conv"], "chunk": r["chunk"], "position": at, "edit": edits[at], "role": role, "text": text}

    def inserted(r: dict) -> Iterator[dict]:
        nonlocal at, state
        while at < len(edits) and edits[at] == "I":
            state = OTHER[state]
            yield turn(r, SPEAKER[state], "")
            at += 1

    for r in rows:
        if r["audit"] is not None:
            edits, at, state = r["audit"], 0, r["state"]
            yield from inserted(r)
            continue
        if edits[at] == "R":
            state = OTHER[state]
            yield turn(r, SPEAKER[state], r["text"])
        elif edits[at] == "K":
            state = next(s for s in SPEAKER if SPEAKER[s][0] == r["role"][0])
            yield turn(r, r["role"], r["text"])
        at += 1
        yield from inserted(r)


def repaired_turns(turns: DataFrame, chunks: DataFrame) -> DataFrame:
    """The turns after their edits: ``conv_id``, ``edit``, ``role`` and ``text``, in order of ``chunk`` and ``position``."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    start = F.struct(F.col("start_turn").alias("turn"), F.col("start_role").alias("role"), F.col("start_digest").alias("digest"))
    # Conversations in several chunks, of which each partition had two at most.
    split = (chunks.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("chunk", start.alias("start")))).alias("starts"))
             .where("size(starts) > 1").withColumnRenamed("conv", "_conv"))
    own = F.struct("turn", "role", "digest")
    texts = (_turns(turns).join(F.broadcast(split), F.col("conv").eqNullSafe(F.col("_conv")), "left")
             .withColumn("piece", F.coalesce(F.size(F.filter("starts", lambda s: s["start"] <= own)), F.lit(1))))
    number = F.row_number().over(Window.partitionBy("conv").orderBy("chunk"))
    edits = chunks.select("conv", "chunk", number.alias("piece"), "state", "audit")
    both = texts.drop("_conv", "starts").unionByName(edits, allowMissingColumns=True).repartition("conv", "piece")
    order = [F.col("conv").asc_nulls_first(), "piece", F.col("audit").isNull(), *_order()[1:]]
    return _mapped(both.withColumn("chunk", F.col("piece")).sortWithinPartitions(*order),
                   f"conv_id {kind}, chunk long, position long, edit string, role string, text string", _replayed)


def _digested(rows: Iterator[dict]) -> Iterator[dict]:
    digest, last = None, None
    for r in rows:
        if digest is None or r["conv_id"] != last:
            if digest:
                yield {"conv_id": last, "sha256": digest.hexdigest()}
            digest, last = hashlib.sha256(), r["conv_id"]
        else:
            digest.update(b"\n")
        digest.update(f"{r['role']}:{r['text']}".encode())
    if digest:
        yield {"conv_id": last, "sha256": digest.hexdigest()}


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``; a conversation streams through one task, as the digest needs it."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    rows = repaired.repartition("conv_id").sortWithinPartitions(F.col("conv_id").asc_nulls_first(), "chunk", "position")
    return _mapped(rows, f"conv_id {kind}, sha256 string", _digested)
