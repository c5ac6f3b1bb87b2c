"""Repaired conversations against a plain search over whole edit strings, on small made-up turns."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from paddock.llm.conversations import audit_chunks, audits, conversation_digests, repaired_turns

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def by_search(turns):
    """Faults, least cost, first of the cheapest edit strings and the repaired lines of one conversation."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns),
                   key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).hexdigest()))
    counts, seen, ways = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), {"": (0, "", ())}

    def better(found, state, way):
        if state not in found or way < found[state]:
            found[state] = way

    def inserted(ways):
        for _ in range(2):
            for state, (cost, edits, lines) in list(ways.items()):
                speaker = "a" if state == "u" else "u"
                better(ways, speaker, (cost + 3, edits + "I", (*lines, ({"a": "assistant", "u": "user"}[speaker], ""))))
        return ways

    for _, role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        found = {}
        for state, (cost, edits, lines) in inserted(ways).items():
            better(found, state, (cost + 4, edits + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            cost += 3 * (fault == "truncated")
            if role[:1] and role[0] in NEXT[state]:
                better(found, role[0], (cost, edits + "K", (*lines, (role, text))))
            for other in ("user", "assistant"):
                if other[0] in NEXT[state]:
                    better(found, other[0], (cost + 3, edits + "R", (*lines, (other, text))))
        ways = found
    cost, edits, lines = min(way for state, way in inserted(ways).items() if state in ("", "a"))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in lines).encode()).hexdigest()
    return gaps, *counts.values(), illegal, cost, edits, digest if lines else None


def made_up(rng, n):
    """Turns of a conversation that is mostly sound."""
    out, speaker = [], "user"
    if rng.random() < 0.3:
        out.append((0, "system", "Be kind."))
    for k in range(1, n):
        text = rng.choice(["Yes.", "", " \n", f"And {k}", f"What is {k}?", f"It is {k}. ", f"So {rng.randint(0, 5)}!"])
        out.append((rng.choice([k, k, k, k + 1, None]), rng.choice([speaker] * 8 + [None, "", "tool", "user", "system"]), text))
        speaker = "assistant" if speaker == "user" else "user"
        if rng.random() < 0.1:
            out.append(out[-1])
    return out


@pytest.mark.parametrize("partitions", [None, 7, 40])
def test_repair_equals_search(spark, partitions):
    rng = random.Random(partitions)
    talks = {k: made_up(rng, rng.randint(1, 9)) for k in range(150)} | {500: made_up(rng, 600), None: made_up(rng, 5)}
    talks[600] = [(3, "user", "Same.")] * 50 + [(4, "user", "Same.")] * 50
    talks[700] = [(k, "user" if k % 2 else "assistant", f"Turn {k}.") for k in range(300)]
    talks = {k: t for k, t in talks.items() if t}
    rows = [(k, *turn, "x") for k, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    chunks = audit_chunks(turns, partitions)
    assert partitions is None or chunks.where("conv = 500").count() > 1
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired_turns(turns, chunks)).collect()}
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id))
           for r in audits(chunks).collect()}
    assert set(got) == set(talks)
    for k, turns in talks.items():
        assert got[k] == by_search(turns), k
    for r in got.values():
        assert re.fullmatch("[KRDI]*", r[6])


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    chunks = audit_chunks(turns)
    assert audits(chunks).count() == 0 and repaired_turns(turns, chunks).count() == 0
