"""From raw documents to packed training sequences.

Each stage is a function of (spark, documents, source folder).  All but the
last return the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import jobs, quality
from paddock.llm.near_copies import Similarity, near_copy_groups
from paddock.llm.repeats import remove_repeats
from paddock.session import run_dir

# Documents at 80 per cent share no table with a probability of 0.0004.
ALIKE = Similarity(percent=80, values=12)

# Bytes from which on a repeated passage goes.  Fifty words rarely have fewer.
PASSAGE = 200


def keep_good_quality(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, doesn't reject."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    scored = quality.score(documents, quality.train(documents, labels))
    return scored.where(F.col("score") >= quality.KEEP_FROM).select(documents.columns)


def drop_near_copies(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies, and one row of each document; rows without an id all stay."""
    copies = near_copy_groups(documents, rule=ALIKE).where("not kept").select("doc_id")
    nameless = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return (documents.withColumn("_nameless", nameless).join(copies, "doc_id", "left_anti")
            .dropDuplicates(["doc_id", "_nameless"]).select(documents.columns))


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without passages that occur again; the rest of a character that was cut goes too."""
    cut = remove_repeats(documents, length=PASSAGE)
    left = F.col("kept").cast("string")
    text = F.when(F.is_valid_utf8(left), left).otherwise(F.regexp_replace(F.make_valid_utf8(left), "�", ""))
    return (cut.withColumn("text", F.when(F.col("n_removed") > 0, text).otherwise(F.col("text")))
            .withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
            .select(documents.columns))


def pack_sequences(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 4096."""
    return jobs.packed(documents)


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages on the documents of a folder, each written to the shared folder before the next begins."""
    folder = run_dir(spark, "corpus")
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, documents, source_dir).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
