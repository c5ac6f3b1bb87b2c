"""The text operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from paddock.llm import byte_pairs, language_model, licenses, neighbours, packing, quality, spot_signatures, urls
from paddock.llm.components import connected_components
from paddock.llm.near_copies import Similarity, near_copy_groups
from paddock.llm.repeats import remove_repeats
from paddock.llm.suffixes import suffix_array

ODD = [(1, None), (2, ""), (3, "   \n "), (4, "one"), (5, "É\u00a0x\0y  \t<|endoftext|>"), (6, "ab " * 60_000)]
SCHEMA = "doc_id long, text string, score string, rule string"


def table(spark, rows):
    """Documents with further columns whose names clash with added ones."""
    return spark.createDataFrame([(i, t, "s", "r") for i, t in rows], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng, words):
    return " ".join(rng.choice(["the", "a", "of"]) if rng.random() < 0.3 else
                    "".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = "".join(rng.choices("klmno", k=5))
    return " ".join(words)


def test_byte_pairs_equal_tiktoken_and_round_trip(spark):
    ranks = byte_pairs.read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    rows = ODD + [(k, "".join(rng.choices("aab th'sino  \n1é!", k=rng.randint(0, 80)))) for k in range(10, 300)]
    out = byte_pairs.decode(byte_pairs.encode(table(spark, rows), ranks), ranks).collect()
    texts = dict(rows)
    assert len(out) == len(rows)
    for r in out:
        assert r.token_ids == plain.encode_ordinary(texts[r.doc_id] or "")
        assert r.decoded == (texts[r.doc_id] or "").encode()


def test_new_words_of_a_batch_are_merged_together(monkeypatch):
    ranks = byte_pairs.read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng, words, alone = random.Random(6), byte_pairs.BytePairs(ranks), []
    merge = words.tokens
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 500)
    monkeypatch.setattr(words, "tokens", lambda piece: alone.append(piece) or merge(piece))
    for _ in range(5):
        texts = ["\n".join(" ".join("".join(rng.choices("aeinst'é1,漢\t", k=rng.randint(1, 7))).strip().replace("\t\t", "b") or "a" for _ in range(9))
                           for _ in range(rng.randint(1, 3))) for _ in range(20)]
        found = byte_pairs.encoded([*texts, ""], words)
        assert [np.frombuffer(x, np.int32).tolist() for x in found] == [*map(plain.encode_ordinary, texts), []]
    assert set(alone) <= {"\n"}


def test_quality_is_learnt_from_every_labelled_document(spark):
    # Each document has a word of its own, so only one that was learnt from can be told.
    rows = [(k, " ".join([f"word{chr(97 + k // 26)}{chr(97 + k % 26)}"] * 9)) for k in range(200)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, quality int")
    weights = quality.train(table(spark, rows), labels, quality.Training(rows=50))
    scores = {r.doc_id: r.score for r in quality.score(table(spark, rows), weights).collect()}
    assert max(scores[k] for k in range(0, 200, 2)) < min(scores[k] for k in range(1, 200, 2))


def test_features_of_labelled_documents_are_shuffled_once(spark, monkeypatch):
    rng = random.Random(21)
    documents = table(spark, [(k, prose(rng, 20)) for k in range(300)])
    labels = spark.createDataFrame([(k, k % 2) for k in range(200, 400)], "doc_id long, quality int")
    plans, collect = [], type(documents).toArrow

    def collected(frame):
        rows = collect(frame)
        plans.append(frame._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines())
        return rows

    monkeypatch.setattr(type(documents), "toArrow", collected)
    weights = quality.train(documents, labels, quality.Training(rows=20))
    # Steps that the features go through stand above them, each less indented: one shuffle by part, one of the weights.
    made = next(k for k, line in enumerate(plans[-1]) if "MapInArrow" in line and "text#" in line)
    depth, shuffles = len(plans[-1][made]), 0
    for line in reversed(plans[-1][:made + 1]):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            depth, shuffles = indent, shuffles + ("Exchange " in line)
    assert shuffles == 2
    # Documents that are marked without having a label change nothing, not even in parts that have no label.
    monkeypatch.setattr(quality, "_marks", lambda known: np.full(quality._MARKS // 8, 255, np.uint8))
    assert weights.any() and np.array_equal(weights, quality.train(documents, labels, quality.Training(rows=20)))
    few = labels.where("doc_id in (210, 211, 390)")
    alone = quality.train(documents.where("doc_id in (210, 211)"), few, quality.Training(rows=1))
    assert alone.any() and np.array_equal(alone, quality.train(documents, few, quality.Training(rows=1)))


def word_sets(rows):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    return sets


@pytest.mark.parametrize("block", [1 << 18, 200])
def test_near_copies_equal_brute_force(spark, block):
    rng = random.Random(2)
    first = [prose(rng, 150) for _ in range(4)]
    rows = [(k, edited(rng, rng.choice(first), rng.randint(0, 6))) for k in range(100, 220)] + ODD + [(7, "ONE"), (8, first[0])]
    sets = word_sets(rows)
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = top(i), top(j)
                group[max(a, b)] = min(a, b)
    out = near_copy_groups(table(spark, rows), rule=Similarity(block=block)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out} == {
        i: (len(sets[i]), top(i), top(i) == i) for i in sets}


def test_corpus_drops_copies_from_80_per_cent_on(spark):
    words = [f"w{k}" for k in range(104)]
    # Five of 100 shingles differ for each changed word: 90 of 110 are shared, then 85 of 115.
    near, far = words.copy(), words.copy()
    near[20] = near[60] = "x"
    far[20] = far[50] = far[80] = "y"
    rows = [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far))]
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, table(spark, rows), "").collect()} == {1, 3}


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(5, 5), (None, 3)]
    out = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in out} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_suffix_array_equals_sorting():
    rng = random.Random(3)
    for _ in range(500):
        s = rng.choices(range(1, rng.randint(2, 5)), k=rng.randint(0, 30)) * rng.randint(1, 3) + [0]
        assert suffix_array(np.array(s)).tolist() == sorted(range(len(s)), key=lambda i: s[i:])


@pytest.mark.parametrize(("length", "together"), [(400, 20_000), (400, 1), (200, 20_000), (200, 1), (131, 20_000)])
def test_repeats_equal_brute_force(spark, length, together):
    rng = random.Random(4)
    passage = prose(rng, 120)
    rows = [(k, prose(rng, 40) + passage[rng.randint(0, 60):][:rng.randint(380, 600)] + "é" + prose(rng, 30)) for k in range(20, 50)]
    rows += [*ODD[:5], (6, "xy" * 500), (7, rows[0][1]), (8, prose(rng, 20) + "z" * 405), (9, "w" * 399)]
    data = {i: (t or "").encode() for i, t in rows}
    count: dict[bytes, int] = {}
    for b in data.values():
        for k in range(len(b) - length + 1):
            count[b[k:k + length]] = count.get(b[k:k + length], 0) + 1
    for r in remove_repeats(table(spark, rows), length=length, together=together).collect():
        b = data[r.doc_id]
        gone = {j for k in range(len(b) - length + 1) if count[b[k:k + length]] > 1 for j in range(k, k + length)}
        assert r.kept == bytes(x for j, x in enumerate(b) if j not in gone), r.doc_id
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(b), len(gone), sum(j - 1 not in gone for j in gone))


def test_corpus_loses_passages_of_51_words(spark):
    rng = random.Random(13)
    passage = prose(rng, 51)
    rows = [(1, prose(rng, 90) + " " + passage + " " + prose(rng, 40)), (2, passage + " " + prose(rng, 70)), (3, prose(rng, 90))]
    documents = table(spark, rows).withColumn("n_chars", F.length("text"))
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, documents, "").collect()}
    assert passage[10:-10] not in left[1] + left[2] and left[3] == rows[2][1]
    assert len(left[1]) == len(rows[0][1]) - len(passage) - 1 and len(left[2]) == len(rows[1][1]) - len(passage) - 1


def test_repeats_shuffle_texts_once(spark):
    rng = random.Random(8)
    passage = prose(rng, 90)
    cut = remove_repeats(table(spark, [(k, f"{prose(rng, 30)} {passage} {prose(rng, 30)}") for k in range(9)]))
    assert all(r.n_spans == 1 for r in cut.collect())
    # The plan that was run stands first; the initial one follows.
    plan = cut._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange [doc_id" in plan



def test_repeated_rows_are_one_document(spark):
    rng = random.Random(12)
    passage = prose(rng, 100)
    rows = [(1, prose(rng, 150)), (2, prose(rng, 80) + passage), (3, passage + prose(rng, 80)), (None, prose(rng, 90)), (None, "x")]
    once = {r.doc_id: (r.n_removed, r.kept) for r in remove_repeats(table(spark, rows)).collect() if r.doc_id}
    assert once[1] == (0, rows[0][1].encode()) and once[2][0] >= 400 and once[3][0] >= 400
    twice = remove_repeats(table(spark, rows + rows[:2])).collect()
    assert sorted(r.doc_id for r in twice if r.doc_id) == [1, 1, 2, 2, 3]
    assert all((r.n_removed, r.kept) == once[r.doc_id] for r in twice if r.doc_id)
    groups = near_copy_groups(table(spark, rows + rows[:2])).where("kept").collect()
    assert sorted(r.doc_id for r in groups) == [1, 1, 2, 2, 3]
    documents = corpus_pipeline.drop_near_copies(spark, table(spark, rows + rows[:2]), "").collect()
    assert sorted(r.text for r in documents) == sorted(t for _, t in rows)


def test_quality_on_held_out_rows(spark):
    rng = random.Random(5)
    rows = [(k, prose(rng, 80) if k % 4 else " | ".join(prose(rng, 80).split())) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(300)], "doc_id long, quality int")
    weights = quality.train(table(spark, rows), labels)
    out = quality.score(table(spark, rows[300:] + [(1000, None), (1001, "")]), weights).collect()
    assert all((r.score >= quality.KEEP_FROM) == (r.doc_id % 4 > 0) for r in out if r.doc_id < 1000)
    assert all(0 <= r.score <= 1 for r in out) and len(out) == 102
    assert not quality.train(table(spark, rows), labels.limit(0)).any()


def test_license_phrases_and_notices(spark):
    rows = ODD + [(10, "Released UNDER the\nMIT-License. under the mit license"), (11, "under the mit licenses"),
                  (12, "x\nThis work is licensed under the GNU General Public License, version 3.\ny"), (13, "CC by nc cc BY nc")]
    got = {r.doc_id: tuple(r)[1:] for r in licenses.license_notices(table(spark, rows)).collect()}
    assert got[10] == (9, 2, 1, 5, "mit", "mit", 1.0)
    assert got[11][1:6] == (0, None, None, "", "")
    assert got[12][1] == 0 and got[12][5] == "gpl-3"
    assert got[13][:5] == (6, 2, 0, 3, "cc-by-nc")
    assert got[1] == got[2] == (0, 0, None, None, "", "", 0.0) and got[6][0] == 60_000


def test_license_notices_wrapped_over_lines(spark):
    rows = [(1, "Some code.\n\n * Redistribution and use in source and binary forms, with or without\n"
                " * modification, are permitted provided that the following conditions\n * are met:"),
            (2, "All\nrights\nreserved."), (3, "All of it\nis by right of the\nrights holder\nand reserved."),
            (4, "\n".join("this source code form is subject to the terms of the mozilla public license".split()))]
    got = {r.doc_id: (r.labels, r.score) for r in licenses.license_notices(table(spark, rows)).collect()}
    assert got == {1: ("bsd", 1.0), 2: ("all-rights-reserved", 1.0), 3: ("", 0.0), 4: ("mpl", 1.0)}


def test_nearest_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(6)
    centers = rng.normal(size=(20, 16))
    vectors = (centers[rng.integers(0, 20, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    rows += [(9000, None, "x"), (9050, [0.0] * 16, "x"), (9100, [float("nan")] * 16, "x"), (9150, [None] * 16, "x"), (9200, [1.0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        hits += len(set(np.lexsort((np.arange(3000), -near))[:5].tolist()) & set(found[q]))
    assert set(found) == set(range(0, 3000, 50)) and hits >= 0.9 * 300
    assert found[100] == [101, 102, 103, 104, 105]
    assert neighbours.nearest_neighbours(df.limit(0), df).count() == 0


def test_url_rules(spark):
    rules = urls.rule_table(spark, [("block", "net/"), ("allow", "example.net/en/"), ("block", "a.org/x")])
    want = {None: (None, "allow"), "nothing": (None, "allow"), "http://A.NET/": ("net/", "block"), "http://a.net": (None, "allow"),
            "https://b.example.net/en/1?q": ("example.net/en/", "allow"), "x://example.net/EN/": ("net/", "block"),
            "x://notnet/": (None, "allow"), "x://a.org/xyz": ("a.org/x", "block"), "x://?a.net/": (None, "allow")}
    pages = spark.createDataFrame([(u, "h") for u in want] * 2, "url string, host string")
    out = urls.judge(pages, rules).collect()
    assert len(out) == 2 * len(want) and all((r.rule, r.verdict) == want[r.url] for r in out)


def test_text_probabilities(spark):
    rng = random.Random(7)
    rows = [(k, prose(rng, 60)) for k in range(200)] + [(1000 + i, t) for i, t in ODD[:5]]
    seating = language_model.Seating(common_words=3)
    out = {r.doc_id: r for r in language_model.score_texts(table(spark, rows), F.col("doc_id") % 10 == 0, seating).collect()}
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in rows}
    count: dict = {}
    for i, own in words.items():
        for w in own if i % 10 else ():
            count[w] = count.get(w, 0) + 1
    total, kinds = sum(count.values()), len(count)
    for i, own in words.items():
        base = sum(np.log10((count.get(w, 0) + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert (out[i].n_tokens, out[i].n_known, out[i].train_tokens) == (len(own), sum(w in count for w in own), total)
        assert out[i].base_score == pytest.approx(base)
    # Ten letters and a space are far from 256 equally likely bytes.
    assert all(0 > out[i].score > -1.3 * (len(t) + 2) for i, t in rows[:200])


def test_model_probabilities_sum_to_one():
    codes = np.unique(np.random.default_rng(8).integers(97, 101, (500, 7)) @ (1 << (8 * np.arange(7))))
    at = np.arange(len(codes)) % (language_model.ORDER + 1)
    cells = codes & ((1 << (8 * (at + 1))) - 1)
    levels = language_model.sample_seating(at, cells, np.full(len(codes), 3.0), language_model.Seating())
    for context in (codes[0] >> 8, codes[9] >> 8, 0):
        assert (10 ** language_model.log_chances((context << 8) + np.arange(256), levels)).sum() == pytest.approx(1)


def test_packing_learns_nothing_from_the_documents(spark):
    unread = spark.range(3).select(F.col("id").alias("doc_id"), F.raise_error(F.lit("a document was read")).cast("string").alias("text"))
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        assert "sequence_id" in packing.pack(unread, file.read()).columns


def test_packed_pieces_rebuild_every_document(spark):
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = random.Random(9)
    rows = ODD + [(k, prose(rng, rng.randint(0, 900)).title() + ".") for k in range(10, 300)]
    with open(path, encoding="utf-8") as file:
        pieces = packing.pack(table(spark, rows).coalesce(1), file.read()).collect()
    for i, text in rows:
        own = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(r.ids for r in own), np.uint32).tolist() == ids
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
    filled: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) == 4096 and sum(filled.values()) > 0.97 * 4096 * len(filled)


def test_packed_corpus_holds_the_token_ids(spark):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    text = prose(random.Random(11), 50)
    pieces = corpus_pipeline.pack_sequences(spark, table(spark, [(1, text)]), "").collect()
    ids = np.frombuffer(b"".join(r.ids for r in pieces), np.uint32).tolist()
    assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_fingerprints_and_likeness(spark):
    rng = random.Random(10)
    texts = [prose(rng, 300) for _ in range(20)]
    rows = [(t, edited(rng, t, 10), rng.choice(texts[:k] or [""])) for k, t in enumerate(texts)] + [(None, "", "x"), ("x", "x", "y")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    marked = spot_signatures.fingerprint(df, {"a": "fa", "b": "fb", "c": "fc"})
    out = spot_signatures.likeness(marked, [("fa", "fb", "near"), ("fa", "fc", "far")]).collect()
    for r in out[:20]:
        a, b = ({f[k:k + 4] for k in range(0, len(f), 4)} for f in (r.fa, r.fb))
        assert r.near == pytest.approx(len(a & b) / len(a | b)) and r.near > 0.5 > 0.2 > r.far
    assert [(r.near, r.far) for r in out[20:]] == [(1.0, 0.0), (1.0, 0.0)]


def test_empty_tables(spark):
    none = table(spark, ODD).limit(0)
    ranks = {bytes([b]): b for b in range(256)}
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        results = [byte_pairs.encode(none, ranks), near_copy_groups(none), remove_repeats(none), licenses.license_notices(none),
                   quality.score(none, np.zeros((1 << 18) + 1)), language_model.score_texts(none, F.lit(False)),
                   packing.pack(none, file.read()), spot_signatures.fingerprint(none, {"text": "f"})]
    assert [r.count() for r in results] == [0] * len(results)
