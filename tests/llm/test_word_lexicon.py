"""Word-level token ids against the tokenizer library, and the automaton against a set, on made-up texts."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm.word_lexicon import Lexicon, Merges, Remembered, WordEncoder, compile_lexicon, decode, encode, gathered

ODD = ["", "  \n", "Don't 's 'sup ''s it's'd'll x'r 're've'", "<|endoftext|>", "a<|endoftext|><|startoftext|> b<|ENDOFTEXT|>",
       "É x\0y ΑΣ Σ İ", "ab" * 3000, "=" * 5000, "漢字" * 300, "ẞßﬁ ½ ²xͅ", "՘ᲉꟜ x", "á é", "word " * 60_000]


@pytest.fixture(scope="module")
def description():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def mixed(rng, n):
    return ["".join(rng.choices([*"ab'strveml d19.,-é漢😀\ńΣ", "<|endoftext|>"], k=rng.randint(0, 60))) for _ in range(n)]


def test_ids_and_decoded_texts_equal_the_library(spark, description):
    library = Tokenizer.from_str(description)
    texts = ODD + mixed(random.Random(1), 500) + [None]
    rows = [(k % 400, t, "x") for k, t in enumerate(texts)]  # ids repeat
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = encode(documents, description, words=40)
    got = {(r.doc_id, r.text): r.token_ids for r in encoded.collect()}
    want = {(i, t): library.encode(t or "", add_special_tokens=False).ids for i, t, _ in rows}
    assert got == want
    back = decode(encoded, description).collect()
    assert len(back) == len(rows)
    assert all(r.decoded == library.decode(want[r.doc_id, r.text], skip_special_tokens=False) for r in back)
    assert encode(documents.limit(0), description).count() == 0


def test_special_names_can_be_ordinary_text(description):
    library = Tokenizer.from_str(description)
    library.encode_special_tokens = True
    texts = ODD + mixed(random.Random(2), 300)
    ids, offsets = WordEncoder(description, special=False).encode(texts)
    for k, text in enumerate(texts):
        assert ids[offsets[k]:offsets[k + 1]].tolist() == library.encode(text, add_special_tokens=False).ids


def test_lexicon_numbers_exactly_its_words(description):
    rng = random.Random(3)
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 7))).encode() for _ in range(3000)}
    inside = sorted(rng.sample(sorted(words), 1500))
    lexicon = Lexicon(compile_lexicon(inside, Merges(json.loads(description))))
    last = np.cumsum([len(w) for w in sorted(words)])
    data = np.frombuffer(b"".join(sorted(words)), np.uint8)
    numbers = lexicon.numbers(data, np.append(0, last[:-1]), last).tolist()
    place = {w: k for k, w in enumerate(inside)}
    assert numbers == [place.get(w, -1) for w in sorted(words)]
    # Far fewer states than the words have characters.
    assert (lexicon.byte >= 0).sum() < len(b"".join(inside)) / 2


def test_lexicon_takes_nothing_from_the_documents(spark, description):
    unread = spark.range(3).withColumn("text", F.raise_error(F.lit("a document was read")).cast("string"))
    assert encode(unread, description).columns == ["id", "text", "token_ids"]


def test_remembered_words_are_merged_alike(description):
    rng, merges = random.Random(4), Merges(json.loads(description))
    remembered = Remembered(merges, most=200)
    for _ in range(20):
        words = ["".join(rng.choices("abcé", k=rng.choice([1, 2, 3, 40]))).encode() for _ in range(50)]
        last = np.cumsum([len(w) for w in words])
        ranges = np.frombuffer(b"".join(words), np.uint8), np.append(0, last[:-1]), last
        ids, counts = merges.merge(*ranges)
        pool, starts, found = remembered.merge(*ranges)
        assert found.tolist() == counts.tolist() and gathered(pool, starts, found).tolist() == ids.tolist()
