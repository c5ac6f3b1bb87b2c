"""Data checks on built tables, reported as counts rather than enforced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.ratings import RATING_COLUMNS


def check_table(df: DataFrame, key: str, not_null: Sequence[str] = (), ranges: dict | None = None) -> DataFrame:
    """One row of counts: rows, nulls per column, duplicate keys, duplicate rows and flagged rows.

    ``ranges`` maps a name to a boolean column that is true for a bad row.
    Two aggregations (by whole row and by key) combine map-side; their
    one-row results are merged by a union, not a join.
    """
    by_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    row_checks = [F.sum("_n").alias("row_count"),
                  (F.sum("_n") - F.count(F.lit(1))).alias("duplicate_rows")]
    row_checks += [F.sum(F.when(F.col(c).isNull(), F.col("_n")).otherwise(0)).alias(f"null_{c}")
                   for c in [key, *not_null]]
    for name, bad in (ranges or {}).items():
        row_checks.append(F.sum(F.when(bad, F.col("_n")).otherwise(0)).alias(name))
    rows = by_row.agg(*row_checks)
    keys = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.count_if(F.col("_n") > 1).cast("bigint").alias(f"duplicate_{key}s")))
    merged = rows.unionByName(keys, allowMissingColumns=True)
    names = rows.columns + keys.columns
    return merged.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in names])


def check_dim_drivers(dim: DataFrame) -> DataFrame:
    """Counts of rows, null keys and names, repeated drivers, repeated rows and bad ratings.

    A rating is out of range when null, below 0 other than -1, or above 20000.
    """
    bad = F.lit(False)
    for c in RATING_COLUMNS:
        r = F.col(c)
        bad = bad | r.isNull() | ((r < 0) & (r != -1)) | (r > 20000)
    bad = F.coalesce(bad, F.lit(True))
    out = check_table(dim, "cust_id", not_null=["display_name"], ranges={"ratings_out_of_range": bad})
    return out.select("row_count", "null_cust_id", "null_display_name", "duplicate_cust_ids",
                      "duplicate_rows", "ratings_out_of_range")
