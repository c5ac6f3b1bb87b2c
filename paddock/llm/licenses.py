"""Finding license notices: exact phrases, and a set-similarity join with notice templates.

The join compares the lines of texts with templates, both as sets of words.
A line matches a template when it contains a given share of its words.  So
does a run of words half as long again as the template, which finds notices
that are wrapped over lines.  Words
are ordered by how many documents of the whole table hold them, rarest first.
If a line holds enough of a template, it holds one of the template's rarest
words (*prefix*); words beyond that place can only add so many more
(*position*), and a line with too few words can't match at all (*length*).
What passes is counted in full.  Runs are looked for only around the rarest
words.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.urls import LOWER, UPPER

# What parts words: ASCII but for letters and digits.
_OTHER = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Phrases that name a license, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Usual notices, in lower case without punctuation, and the label of each.
NOTICES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("all rights reserved", "all-rights-reserved"),
)


def _words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), f"{_OTHER}+"), "")


def _any_word(words: Sequence[str]) -> str:
    """A pattern that finds any of the words, whole and in any case."""
    return rf"(?i)(?:\A|{_OTHER})(?:{'|'.join(words)})(?:{_OTHER}|\z)"


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values))


def _places(phrase: Sequence[str]) -> Column:
    """Where the words of a phrase stand in a row in the column ``words``."""
    return F.filter(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0))),
                    lambda i: F.slice("words", i + 1, len(phrase)) == _strings(phrase))


def _phrases(documents: DataFrame, text: str, phrases: Mapping[str, str]) -> DataFrame:
    """Word counts and the places of phrases, computed row by row."""
    parts = F.split(text, f"{_OTHER}+")
    empty = (F.element_at("parts", 1) == "").cast("int") + (
        (F.size("parts") > 1) & (F.element_at("parts", -1) == "")).cast("int")
    likely = "(?i)" + "|".join(f"{_OTHER}+".join(phrase.split()) for phrase in phrases)
    found = (documents.withColumn("parts", parts).withColumn("n_words", (F.size("parts") - empty).cast("long")).drop("parts")
             .withColumn("words", F.when(F.col(text).rlike(likely), _words(F.col(text))).otherwise(_strings([]).cast("array<string>"))))
    places, labels = [], []
    for phrase, label in phrases.items():
        at = _places(phrase.split())
        places.append(at)
        labels.append(F.when(F.size(at) > 0, F.lit(label)))
    found = found.withColumn("places", F.concat(*places))
    return found.select(
        "id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("base_labels"))


def _run_length(notice: str) -> int:
    return len(notice.split()) * 3 // 2


def _runs(texts: DataFrame, rarest: Sequence[str], longest: int, templates: DataFrame) -> DataFrame:
    """Templates whose rare words a text holds, and the most words of each in a run around such a word."""
    rare = F.filter(F.transform("words", lambda word, i: F.struct(i.alias("i"), word.alias("word"))),
                    lambda x: x.word.isin(*rarest))
    start = F.greatest(F.col("at.i") - longest + 1, F.lit(0))
    near = (texts.select("id", _words(F.col("text")).alias("words")).select("id", "words", F.explode(rare).alias("at"))
            .select("id", "at.word", (F.col("at.i") - start).alias("place"),
                    F.slice("words", start + 1, F.lit(2 * longest - 1)).alias("around")))
    first = F.greatest(F.col("place") - F.col("length") + 1, F.lit(0))
    held = F.transform(F.sequence(first, F.col("place")), lambda i: F.size(
        F.array_intersect("template", F.slice("around", i + 1, F.col("length")))))
    return (near.join(F.broadcast(templates), "word")
            .where(F.size(F.array_intersect("template", "around")) >= F.col("needed"))
            .withColumn("common", F.array_max(held)))


def matching_notices(documents: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, share: float = 0.8,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document with a matching line or run: the id, the ``labels`` and the largest share found, ``score``."""
    vocabulary = sorted({word for notice, _ in notices for word in notice.split()})
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    held = texts.select(F.explode(F.array_intersect(_strings(vocabulary), F.split(F.lower("text"), f"{_OTHER}+"))).alias("word"))
    # One row for each word of the templates.
    counts = {row.word: row["count"] for row in held.groupBy("word").count().collect()}
    ordered = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))

    prefixes = []
    for notice, label in notices:
        words = sorted(set(notice.split()), key=ordered.index)
        needed = math.ceil(share * len(words) - 1e-9)
        prefixes += [F.struct(F.lit(word).alias("word"), F.lit(i).alias("i"), F.lit(needed).alias("needed"),
                              _strings(words).alias("template"), F.lit(label).alias("label"),
                              F.lit(_run_length(notice)).alias("length"))
                     for i, word in enumerate(words[:len(words) - needed + 1])]
    templates = documents.sparkSession.range(1).select(F.inline(F.array(*prefixes)))

    least = min(math.ceil(share * len(set(notice.split())) - 1e-9) for notice, _ in notices)
    rarest = sorted({word for notice, _ in notices for word in sorted(set(notice.split()), key=ordered.index)[
        :len(set(notice.split())) - math.ceil(share * len(set(notice.split())) - 1e-9) + 1]})
    rare = _any_word(rarest)
    likely = texts.where(F.col("text").rlike(rare))
    lines = (likely.select("id", F.explode(F.split("text", "\n")).alias("line"))
             .where(F.col("line").rlike(rare))
             .select("id", F.array_intersect(_strings(ordered), _words(F.col("line"))).alias("line"))
             .where(F.size("line") >= least))
    at = lines.select("id", "line", F.posexplode("line").alias("j", "word"))
    more = F.least(F.size("template") - F.col("i"), F.size("line") - F.col("j"))
    common = F.size(F.array_intersect("template", "line"))
    in_lines = at.join(F.broadcast(templates), "word").where(more >= F.col("needed")).withColumn("common", common)
    in_runs = _runs(likely, rarest, max(_run_length(notice) for notice, _ in notices), templates)
    columns = ["id", "label", "common", "needed", "template"]
    common = F.col("common")
    return (in_lines.select(columns).unionByName(in_runs.select(columns)).where(common >= F.col("needed"))
            .groupBy("id").agg(F.collect_set("label").alias("labels"), F.max(common / F.size("template")).alias("score")))


def license_notices(documents: DataFrame, phrases: Mapping[str, str] = PHRASES,
                    notices: Sequence[tuple[str, str]] = NOTICES, share: float = 0.8,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with what names a license in it.

    Columns: the id; ``n_words``; ``n_base``, places where a phrase's words
    stand in a row; ``first_word`` and ``last_word``, the least and greatest of
    these places, counted in words, or null; ``base_labels`` of the phrases;
    ``labels``, which adds those of matching notices; and ``score``, 1 for a
    phrase and else the largest share of a notice's words in one line or run.
    Null counts as an empty text.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    matching = matching_notices(documents, notices, share, id_column, text_column)
    none = _strings([]).cast("array<string>")
    return (_phrases(texts, "text", phrases).join(matching, "id", "left")
            .select(F.col("id").alias(id_column), "n_words", "n_base", "first_word", "last_word",
                    F.array_join("base_labels", ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union("base_labels", F.coalesce("labels", none))), ",").alias("labels"),
                    F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score")))
