"""The operators applied to a folder of tables, one function of (spark, source folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import byte_pairs, language_model, licenses, packing, quality, urls, word_lexicon
from paddock.llm.fill_middle import fill_middle, restore
from paddock.llm.near_copies import near_copy_groups
from paddock.llm.neighbours import nearest_neighbours
from paddock.llm.prose_groups import prose_groups, with_groups
from paddock.llm.repeats import remove_repeats
from paddock.llm.spot_signatures import fingerprint


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text decoded from them."""
    return byte_pairs.token_digests(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copy_groups(_table(spark, source_dir, "documents"))


def alike_prose(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with nearly the same prose, whatever boilerplate surrounds it."""
    marked = fingerprint(_table(spark, source_dir, "documents").select("doc_id", "text"), {"text": "fingerprint"}).drop("text")
    return with_groups(marked, prose_groups(marked)).select(
        "doc_id", (F.length("fingerprint") / 4).cast("long").alias("n_signatures"), "component_id")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; one in five is held out from training."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").where(~quality.held_out("doc_id", 5))
    scored = quality.score(documents, quality.train(documents, labels))
    return scored.select("doc_id", quality.held_out("doc_id", 5).alias("held_out"), "score",
                         (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted"))


def packed(documents: DataFrame) -> DataFrame:
    """The documents' tokens in sequences of at most 4096."""
    with open(_tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack(documents, file.read())


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document's tokens stand in sequences, with a checksum of each piece's ids."""
    return packed(_table(spark, source_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur again."""
    cut = remove_repeats(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


# Which pages may be used, by host and path.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses that every document names."""
    return licenses.license_notices(_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL may be used."""
    judged = urls.judge(_table(spark, source_dir, "pages").select("page_id", "url"), urls.rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    vectors = _table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of every document under a model learnt from nine in ten of them."""
    return language_model.score_texts(_table(spark, source_dir, "documents"), quality.held_out("doc_id", 10))


def filled_middles(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document is cut and rearranged, with digests of the new text and of the one restored from it."""
    arranged = fill_middle(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return restore(arranged.withColumn("output_sha256", F.col("sha256"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.col("sha256").alias("restored_sha256"))


def word_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's word-level token ids and of the text decoded from them."""
    with open(_tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    encoded = word_lexicon.encode(_table(spark, source_dir, "documents").select("doc_id", "text"), tokenizer)
    digested = encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                              F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), "token_ids")
    return word_lexicon.decode(digested, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
