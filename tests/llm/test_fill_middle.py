"""Rearranged documents against a plain string version, and back again, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

from paddock.llm.fill_middle import fill_middle, restore


def by_slicing(i, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    new = f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"
    return len(units), form, len(p), len(m), new


def test_rearranged_texts_equal_slicing_and_are_restored(spark):
    rng = random.Random(1)
    rows = [(k, "".join(rng.choices("aB1 é漢😀\n<>PSM", k=rng.randint(0, 40)))) for k in range(400)]
    rows += [(500, None), (501, ""), (502, "a <M> b"), (503, "word " * 200_000), (None, "no id here"), (7, rows[7][1]), (7, "else")]
    # The last two columns have names that the result uses too.
    documents = spark.createDataFrame([(i, t, "f", 5) for i, t in rows], "doc_id long, text string, form string, n int")
    out = fill_middle(documents)
    got = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in out.collect()), key=repr)
    assert got == sorted(((i, *by_slicing(i, t)) for i, t in rows), key=repr)
    assert {r.form for r in out.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    assert all(r.sha256 == hashlib.sha256(r.text.encode()).hexdigest() for r in out.collect())
    back = restore(out).collect()
    assert sorted(((r.doc_id, r.text) for r in back), key=repr) == sorted(((i, t or "") for i, t in rows), key=repr)
    assert all(r.sha256 == hashlib.sha256(r.text.encode()).hexdigest() for r in back)
    assert fill_middle(documents.limit(0)).count() == 0
