"""What the language model keeps of a training text doesn't depend on how much else there is."""

from __future__ import annotations

import random
import time
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from paddock.llm import language_model
from paddock.llm.language_model import score_texts


def test_rare_words_count_in_a_large_corpus(spark):
    rng = random.Random(1)
    others = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)) for _ in range(60)]
    rows = list(enumerate(["quxwyz quxwyz quxwyz", "quxwyz quxwyz", *others]))
    out = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"),
                                                  F.col("doc_id") == 1).collect()}
    # Seen three times among a million bytes, the word is still learnt as a whole.
    assert out[1] > -0.7 * len("quxwyz quxwyz ")


def test_scoring_costs_little_more_than_counting():
    rng = random.Random(2)
    # Words made up for the test, some common and most rare.
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(60000)]
    written = [" ".join(words[int(len(words) * rng.random() ** 3)] for _ in range(1000)) for _ in range(700)]
    texts = pa.table({"id": range(700), "held_out": [False] * 700, "text": [text + "  " for text in written]})
    count = language_model._byte_counts(64)
    none = SimpleNamespace(value=np.zeros(0, np.uint64))
    score = language_model._text_scores(none, SimpleNamespace(value=np.zeros(0)), 64)

    def seconds(step, *given):
        spent = []
        for _ in range(3):
            start = time.process_time()
            out = step(*given)
            spent.append(time.process_time() - start)
        return out, min(spent)

    counted, counting = seconds(count, (pa.scalar(0),), texts)
    # Every byte has a chance of a tenth.
    logs = [language_model._packed(np.full(int.from_bytes(row[:8], "little"), -1, np.float32)) for row in counted["counts"].to_pylist()]
    scored, scoring = seconds(score, texts, pa.table({"bucket": counted["bucket"], "logs": pa.array(logs, pa.binary())}))
    assert scored["score"].to_pylist() == [-len(text) - 2 for text in written]
    assert scoring < 2 * counting, (scoring, counting)
