"""Reading landed JSON documents without letting one bad file or element spoil a batch.

A landed file holds a JSON array of documents.  Each file body is parsed to
an array of element texts, each element is parsed on its own with the
declared schema, and anything that cannot be read is reported as a reject
instead of failing the job or silently dropping the whole file:

* a body that is not a JSON array (truncated, a single object, not JSON) is
  rejected whole, with a null element index;
* an element whose type-checked fields do not parse (for example a text
  ``subsession_id``) or that has no integer ``subsession_id`` is rejected alone;
* ``[]`` is an empty file, not a reject.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def _with_corrupt_field(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])


def _text_names(kind: T.DataType) -> set[str]:
    """Names of all text fields, at any depth."""
    if isinstance(kind, T.ArrayType):
        return _text_names(kind.elementType)
    if isinstance(kind, T.StructType):
        own = {f.name for f in kind if isinstance(f.dataType, T.StringType)}
        return own.union(*(_text_names(f.dataType) for f in kind))
    return set()


def _text_as_variant(kind: T.DataType) -> T.DataType:
    """The type with every text read as whatever JSON holds there."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_text_as_variant(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _text_as_variant(f.dataType)) for f in kind])
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _holds_no_text(value: Column, kind: T.DataType) -> Column:
    """Whether a value parsed with :func:`_text_as_variant` has something else than text or null where text is declared."""
    if isinstance(kind, T.ArrayType):
        return F.exists(value, lambda x: _holds_no_text(x, kind.elementType)) if _text_names(kind) else F.lit(False)
    if isinstance(kind, T.StructType):
        parts = [_holds_no_text(value.getField(f.name), f.dataType) for f in kind if _text_names(f.dataType)
                 or isinstance(f.dataType, T.StringType)]
        return reduce(Column.__or__, parts, F.lit(False))
    return F.coalesce(~F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(False))


def parse_json_arrays(files: DataFrame, schema: T.StructType, key_field: str, body_col: str = "body",
                      strict: T.StructType | None = None, wanted: DataFrame | None = None) -> DataFrame:
    """One row per array element of every file, with its parse outcome.

    Keeps every input column except the body, and adds ``element_index``
    (null for a body that is not a JSON array), ``accepted``, ``text`` (the
    element as landed) and ``doc`` (the element parsed with ``schema``).  An element is accepted when it is an
    object with a non-null ``key_field`` whose fields parse with their
    declared types.  With ``strict`` given, only the fields of ``strict`` must
    parse, and its text fields must hold text or null: an element failing
    elsewhere is parsed again on ``strict`` alone and, if that succeeds,
    accepted with the failing fields null.  With ``wanted``, a frame of keys in
    a column named ``key_field``, each element's key is read first, and only
    elements with such a key are parsed and returned.  Files holding ``[]`` give no rows.
    """
    keep = [c for c in files.columns if c != body_col]
    # In brackets of its own, a body that goes on after its array doesn't parse, or gives more than one.
    whole = F.from_json(F.concat(F.lit("["), F.col(body_col), F.lit("]")), T.ArrayType(T.ArrayType(T.StringType())))
    # A text element may hold an object's text.  Only bodies with an element that is no object are looked at again.
    objects = F.from_json(F.col(body_col), "array<map<string,string>>").isNotNull()
    kinds = F.transform(F.from_json(F.col(body_col), "array<variant>"), lambda v: F.schema_of_variant(v).startswith("OBJECT"))
    arrays = (files.select(*keep, body_col, whole.alias("_whole"))
              .withColumn("_elements", F.when(F.size("_whole") == 1, F.col("_whole")[0]))
              .withColumn("_elements", F.when(F.col("_elements").isNull() | objects, F.col("_elements")).otherwise(
                  F.zip_with("_elements", kinds, lambda text, is_object: F.when(is_object, text))))
              .select(*keep, "_elements"))
    # A null array marks a body that is not a JSON array; it stays as one row without an element.
    elements = arrays.select(
        *keep, F.col("_elements").isNull().alias("_bad_file"),
        F.posexplode_outer("_elements").alias("element_index", "_text"),
    ).where(F.col("_bad_file") | F.col("element_index").isNotNull())
    if wanted is not None:
        keys = wanted.select(F.col(key_field).cast("long").alias("_key")).distinct()
        # The text of a key that isn't a whole number may still look like one; parsing tells.
        found = F.get_json_object("_text", f"$.{key_field}").try_cast("long")
        elements = elements.withColumn("_key", found).join(keys, "_key", "left_semi").drop("_key")
    parsed = elements.withColumn("doc", F.from_json("_text", _with_corrupt_field(schema), _PARSE_OPTIONS))
    fields_ok = F.col(f"doc.{CORRUPT}").isNull()
    if strict is not None:
        # Only elements that failed the full parse are parsed again.
        fields_ok = F.when(fields_ok, F.lit(True)).otherwise(
            F.from_json("_text", _with_corrupt_field(strict), _PARSE_OPTIONS).getField(CORRUPT).isNull())
        # Spark reads a number into a text field as its digits.  Only elements that hold something else than text
        # under such a name, which may also be that of another field, are looked at again.
        suspect = F.col("_text").rlike(rf'"(?:{"|".join(sorted(_text_names(strict)))})"\s*:\s*[^"n\s]')
        whole = F.from_json("_text", _text_as_variant(strict))
        fields_ok = fields_ok & F.when(suspect, ~_holds_no_text(whole, strict)).otherwise(True)
    accepted = (~F.col("_bad_file") & F.col("doc").isNotNull() & F.col(f"doc.{key_field}").isNotNull()
                & fields_ok)
    return parsed.select(
        *keep,
        F.when(~F.col("_bad_file"), F.col("element_index").cast("int")).alias("element_index"),
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
        F.col("_text").alias("text"),
        F.col("doc").dropFields(CORRUPT).alias("doc"),
    )


def accepted_documents(parsed: DataFrame) -> DataFrame:
    """Accepted elements of :func:`parse_json_arrays`, the document fields flattened to columns."""
    keep = [c for c in parsed.columns if c not in ("doc", "accepted", "text")]
    return parsed.where("accepted").select(*keep, "doc.*")


def rejected(parsed: DataFrame, keep=("file_name", "landed_at")) -> DataFrame:
    """Quarantine list: one row per rejected file (null index) and per rejected element."""
    return parsed.where(~F.col("accepted")).select(*keep, "element_index")


def read_landed_files(spark, path: str, glob: str = "*.json") -> DataFrame:
    """Landed JSON files as ``(file_name, landed_at, body)`` rows, one per file.

    A file is read whole because a JSON array cannot be split.  A folder with
    no matching file gives an empty frame rather than an error.
    """
    schema = "file_name string, landed_at timestamp, body string"
    try:
        raw = (spark.read.option("wholetext", True).option("pathGlobFilter", glob)
               .option("recursiveFileLookup", True).text(path))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return raw.select(
        F.substring_index(F.col("_metadata.file_path"), "/", -1).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def load_json(spark, path: str, schema: T.StructType, lines: bool = False) -> DataFrame:
    """Typed rows of JSON files: arrays or single objects per file, or JSON Lines.

    Fields bind by name; absent fields are null, unknown ones are dropped, and
    an object or number in a text field is kept as its JSON text.
    """
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE")
    if not lines:
        reader = reader.option("multiLine", True)
    return reader.json(path)
