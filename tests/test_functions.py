"""Column functions and small reshaping operators."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from paddock.functions import (
    decode_json, default_rating, encode_json, field, file_stem, format_bound, parse_bound, parse_utc_iso,
    parse_window_label, rating_bucket, source_name, window_label, without,
)
from paddock.operators.nested import concat_batches, split_documents


def test_bounds_labels_and_times(spark):
    df = spark.createDataFrame([("2024-10-05 12:00:00.000000+02:00",), ("2023-12-19T14:25Z",), ("soon",)], "p string")
    got = [r.t for r in df.select(parse_bound("p").alias("t")).collect()]
    assert got == [datetime(2024, 10, 5, 10, 0), datetime(2023, 12, 19, 14, 25), None]
    one = df.limit(1).select(parse_bound("p").alias("t"))
    row = one.select(format_bound("t").alias("api"), window_label("t").alias("label")).collect()[0]
    assert (row.api, row.label) == ("2024-10-05T10:00Z", "2024-10-05_10-00-00")
    back = spark.range(1).select(parse_window_label(F.lit("2024-10-05_10-00-00")).alias("t"),
                                 parse_window_label(F.lit("not-a-label")).alias("bad"),
                                 parse_utc_iso(F.lit("2024-12-18T20:14:00Z")).alias("iso")).collect()[0]
    assert back.t == datetime(2024, 10, 5, 10) and back.bad is None and back.iso == datetime(2024, 12, 18, 20, 14)


def test_ratings_and_names(spark):
    row = spark.range(1).select(
        rating_bucket(F.lit(1349)).alias("b"), rating_bucket(F.lit(-1)).alias("neg"),
        default_rating(F.lit(None).cast("bigint")).alias("d"),
        file_stem(F.lit("2024-12-18_20-00-00-results.json")).alias("stem"),
        source_name(F.lit("/landing/2024/x-results.json")).alias("name")).collect()[0]
    assert (row.b, row.neg, row.d) == (1300, -50, 1350)
    assert (row.stem, row.name) == ("2024-12-18_20-00-00-results", "x-results.json")


def test_json_helpers_and_nested_fields(spark):
    df = spark.createDataFrame([('{"a": 1, "b": {"c": "x", "d": 2}}',)], "j string")
    parsed = df.select(decode_json("j", "a bigint, b struct<c:string, d:bigint>").alias("s"))
    row = parsed.select(field("s", "a").alias("a"), encode_json(without("s", "a")).alias("rest")).collect()[0]
    assert row.a == 1 and row.rest == '{"b":{"c":"x","d":2}}'


def test_split_and_concat(spark):
    docs = spark.createDataFrame([(1, "h", [1, 2])], "subsession_id bigint, name string, session_results array<int>")
    header, children = split_documents(docs)
    assert header.columns == ["subsession_id", "name"] and children.columns == ["subsession_id", "session_results"]
    a = spark.createDataFrame([(1, "x")], "id bigint, v string")
    b = spark.createDataFrame([(1,), (1,)], "id bigint")
    both = concat_batches(a, b).collect()
    assert len(both) == 3 and sorted(r.v or "" for r in both) == ["", "", "x"]
