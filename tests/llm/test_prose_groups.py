"""Groups of alike fingerprints against a comparison of all pairs, on made-up sets."""

import random

import numpy as np
import pyarrow as pa
import pytest

from paddock.llm import prose_groups
from paddock.llm.prose_groups import first_signatures, length_parts, with_groups


def packed(numbers):
    return np.array(sorted(numbers), ">u4").tobytes()


def least_reachable(rows, percent):
    """By comparing every two documents."""
    sets = [(i, {f[k:k + 4] for k in range(0, len(f or b""), 4)}) for i, f in rows]
    least = {i: i for i, _ in rows}
    links = [(i, j) for i, a in sets for j, b in sets if i < j and a and 100 * len(a & b) >= percent * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(least[i], least[j])
            changed |= least[i] != low or least[j] != low
            least[i] = least[j] = low
    return least


def varied(rng, numbers, changes):
    numbers = sorted(numbers)
    return set(rng.sample(numbers, len(numbers) - changes)) | {rng.getrandbits(32) for _ in range(rng.randint(changes // 2, changes + 2))}


def made_up_rows():
    """A chain of edits, a large group around one set, sets with many common members, and odd rows."""
    rng = random.Random(5)
    common = [rng.getrandbits(32) for _ in range(30)]
    sets = [{rng.getrandbits(32) for _ in range(40)}]
    for _ in range(60):
        sets.append(varied(rng, sets[-1], rng.randint(0, 7)))
    middle = {rng.getrandbits(32) for _ in range(60)}
    sets += [varied(rng, middle, rng.randint(0, 12)) for _ in range(150)]
    sets += [set(rng.sample(common, rng.randint(1, 12))) for _ in range(300)]
    sets += [{1, 2, 3, 4}, {1, 2, 3, 4, 5}, {7}, {7, 8}, {7}]
    rng.shuffle(sets)
    return [*((k, packed(s)) for k, s in enumerate(sets)), (9001, b""), (9002, b""), (9003, None), (0, packed(sets[0]))]


@pytest.mark.parametrize(("percent", "block"), [(80, 1 << 18), (80, 200), (60, 200)])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, percent, block):
    monkeypatch.setattr(prose_groups, "BLOCK", block)
    rows = made_up_rows()
    documents = spark.createDataFrame([(*r, "x", -1) for r in rows], "doc_id long, fingerprint binary, id string, component_id int")
    groups = prose_groups.prose_groups(documents, percent=percent)
    expected = least_reachable(rows, percent)
    for most in (0, 1 << 18):
        got = with_groups(documents, groups, most=most).collect()
        assert len(got) == len(rows) and {r.doc_id: r.component_id for r in got} == expected
    assert len(set(expected.values())) < len(rows) - 100


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, fingerprint binary")
    assert with_groups(none, prose_groups.prose_groups(none)).count() == 0


def test_linked_lengths_meet():
    """A set and its largest and smallest linked neighbours share a key, whatever part they lie in."""
    assert (np.diff(length_parts(80)) > 0).all()
    frequency = np.zeros(1 << prose_groups.COUNTED_BITS, np.int64)
    for n in range(4, 400):
        both = pa.array([packed(range(n)), packed(range(n * 100 // 80))], pa.binary())
        keys, rows = first_signatures(both, frequency, 80)
        assert set(keys[rows == 0]) & set(keys[rows == 1])
