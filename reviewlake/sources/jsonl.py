"""Reading raw review JSON Lines.

Lines are parsed with Spark's variant type (``try_parse_json``), which is
strict JSON: single quotes, trailing commas and bare ``NaN`` are refused; of a
repeated field name the last value counts.  Because the parser stops after the first complete value, each
line is parsed wrapped as a one-element array, so trailing text after the
object also makes the line invalid.  Field types are then checked one by
one: a field of the wrong JSON type is NULL and the row keeps the line in
``corrupt_record``; anything that is not one JSON object gives ten NULLs and
the line.  Everything runs in the JVM, one pass, no Python.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.schemas import BRONZE_SCHEMA

# The session setting by which an object that repeats a field name keeps the
# last one's value.
REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"

BOM = "﻿"
# A blank line: empty or only white space; it yields no row.
BLANK_LINE = r"^\s*$"
# After the object only JSON white space may follow.
ENDS_WITH_OBJECT = r"\}[ \t\r\n]*$"

NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT")
# Strings a JSON reader accepts as non-finite numbers.
NON_FINITE_NUMBERS = ["NaN", "Infinity", "-Infinity"]

LINE_COLUMNS = ["file_name", "landed_at", "line_no"]


def is_object(value: Column, text: Column) -> Column:
    """The parsed value is a JSON object and nothing follows it."""
    return F.coalesce(
        F.schema_of_variant(value).startswith("OBJECT") & text.rlike(ENDS_WITH_OBJECT), F.lit(False)
    )


def parse_lines(lines: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``_ok`` (one JSON value), ``_value`` and
    ``_obj`` (the value when it is an object).  The parse is a projection
    of its own, so later projections reuse it instead of repeating it."""
    lines.sparkSession.conf.set(REPEATED_NAMES, "true")

    def items(end: str) -> Column:
        return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(end))), "$", "array<variant>")

    wrapped = lines.select(
        *keep,
        text.alias("_text"),
        items("]").alias("_items"),
        # A line that closes the bracket itself does not hold this second item.
        F.when(text.contains("]"), F.coalesce(F.size(items(",0]")) == 2, F.lit(False))).otherwise(True).alias("_closed"),
    )
    single = F.col("_closed") & (F.size("_items") == 1)
    one = wrapped.select(
        *keep,
        "_text",
        F.coalesce(single, F.lit(False)).alias("_ok"),
        F.when(single, F.col("_items")[0]).alias("_value"),
    )
    return one.select(
        *keep,
        "_ok",
        "_value",
        F.when(is_object(F.col("_value"), F.col("_text")), F.col("_value")).alias("_obj"),
    )


def _typed(v: Column, t: Column, data_type: str) -> tuple[Column, Column]:
    """(value, mistyped) of a field given its variant ``v`` and type text."""
    absent = v.isNull() | (t == "VOID")
    if data_type == "double":
        as_number = t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")
        as_text = (t == "STRING") & F.variant_get(v, "$", "string").isin(*NON_FINITE_NUMBERS)
        good = as_number | as_text
        value = F.when(as_number, F.variant_get(v, "$", "double")).when(
            as_text, F.variant_get(v, "$", "string").cast("double")
        )
    elif data_type == "bigint":
        good = t == "BIGINT"
        value = F.when(good, F.variant_get(v, "$", "bigint"))
    elif data_type == "boolean":
        good = t == "BOOLEAN"
        value = F.when(good, F.variant_get(v, "$", "boolean"))
    else:
        good = t == "STRING"
        value = F.when(good, F.variant_get(v, "$", "string"))
    return value, F.coalesce(~absent & ~good, F.lit(False))


def parse_review_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Raw lines to bronze rows plus ``corrupt_record``.

    Blank lines are dropped.  A leading byte-order mark, surrounding white
    space and a final carriage return are ignored.  Columns other than the
    line are carried in front of the ten bronze fields.  Stages: parse once,
    take each field's sub-value and its type once, then convert."""
    keep = [c for c in lines.columns if c != line_col]
    line = F.col(line_col)
    rows = lines.where(~line.rlike(BLANK_LINE))
    parsed = parse_lines(rows, F.regexp_replace(line, f"^{BOM}", ""), keep + [line_col])
    names = [f.name for f in BRONZE_SCHEMA.fields]
    members = parsed.select(
        *keep,
        line_col,
        F.col("_obj").isNull().alias("_bad"),
        *[F.variant_get(F.col("_obj"), f"$.{n}", "variant").alias(f"_v_{n}") for n in names],
    )
    typed = members.select(
        *keep,
        line_col,
        "_bad",
        *[F.col(f"_v_{n}") for n in names],
        *[F.schema_of_variant(F.col(f"_v_{n}")).alias(f"_t_{n}") for n in names],
    )
    values = []
    bad = F.col("_bad")
    for f in BRONZE_SCHEMA.fields:
        v, mistyped = _typed(F.col(f"_v_{f.name}"), F.col(f"_t_{f.name}"), f.dataType.simpleString())
        values.append(v.cast(f.dataType).alias(f.name))
        bad = bad | mistyped
    return typed.select(*keep, *values, F.when(bad, F.col(line_col)).alias("corrupt_record"))


def jsonl_scan(lines: DataFrame) -> DataFrame:
    """Landed lines (file_name, landed_at, line_no, line) as bronze rows keyed
    by their line, with ``corrupt_record``."""
    return parse_review_lines(lines.select(*LINE_COLUMNS, "line"))


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines files (plain or gzip) under ``path`` as bronze rows with
    ``file_name`` and ``corrupt_record``."""
    raw = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    lines = raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    return parse_review_lines(lines)


# Schema exploration ----------------------------------------------------------

# Variant schema text to the type text Spark's JSON reader infers: fractional
# numbers are double, unmixable values and nulls are string, objects structs.
_TYPE_REWRITES = [
    (r"DECIMAL\(\d+,0\)", "BIGINT"),
    (r"DECIMAL\(\d+,\d+\)", "DOUBLE"),
    (r"\bVARIANT\b(?!:)", "STRING"),
    (r"\bVOID\b(?!:)", "STRING"),
    (r"\bOBJECT<", "STRUCT<"),
    (r": ", ":"),
    (r", ", ","),
]
_TYPE_NAMES = ["BIGINT", "DOUBLE", "FLOAT", "STRING", "BOOLEAN", "ARRAY", "STRUCT", "DATE", "BINARY"]


# Up to the next number with a fraction or an exponent: strings, whole numbers
# and all else.  Variants store 5.0 as the whole number 5, so for typing such
# numbers are replaced by one that stays fractional.
FRACTION = (
    r"""\G(?<before>(?:[^"0-9-]|"(?:[^"\\]|\\.)*+"|-?+[0-9]++(?![.eE]))*+)"""
    r"""-?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"""
)


def _json_type_text(variant_schema: Column) -> Column:
    t = variant_schema
    for pattern, replacement in _TYPE_REWRITES:
        t = F.regexp_replace(t, pattern, replacement)
    for name in _TYPE_NAMES:
        t = F.regexp_replace(t, rf"\b{name}\b(?!:)", name.lower())
    return t


def _typed_members(rows: DataFrame, line: Column, keep: list[str]) -> DataFrame:
    """``keep`` columns, the JSON object of each line (``_obj``) and its ``members``, a map
    from field to value; both are NULL for other lines."""
    marked = F.regexp_replace(F.regexp_replace(line, f"^{BOM}", ""), FRACTION, "${before}0.5")
    parsed = parse_lines(rows, marked, keep)
    return parsed.select(*keep, "_obj", F.variant_get(F.col("_obj"), "$", "map<string, variant>").alias("members"))


def schema_profile(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Each top-level field of the JSON objects among ``lines`` with the type
    inferred over all its non-null values, and the number of rows a scan of
    the lines yields.

    Per-field schemas are merged by ``schema_of_variant_agg`` (a partial
    aggregate, so a hot field or file does not concentrate in one task).

    Lines without members are dropped by their missing key.  Spark would move a
    filter on the parsed object, also the one it adds for a plain ``explode``, in front
    of the parser and parse each line again for every mention of it."""
    line = F.col(line_col)
    rows = lines.where(~line.rlike(BLANK_LINE))
    members = _typed_members(rows, line, []).select(F.explode_outer("members")).where("key is not null")
    fields = members.groupBy("key").agg(F.schema_of_variant_agg("value").alias("vtype"))
    row_count = rows.select(F.count(F.lit(1))).scalar()
    return fields.select(
        F.col("key").alias("field"),
        _json_type_text(F.col("vtype")).alias("data_type"),
        row_count.alias("row_count"),
    )


def delivery_fields(lines: DataFrame, delivery: list[str]) -> DataFrame:
    """The fields of each delivery with their types, as ``schema_profile`` infers
    them from its lines alone.  A row without a field stands for empty objects;
    a delivery without objects has no row."""
    objects = _typed_members(lines, F.col("line"), delivery).where(F.col("_obj").isNotNull())
    members = objects.select(*delivery, F.explode_outer("members"))
    types = members.groupBy(*delivery, "key").agg(F.schema_of_variant_agg("value").alias("vtype"))
    return types.select(*delivery, F.col("key").alias("field"), _json_type_text(F.col("vtype")).alias("data_type"))


# Metadata of a saved field: its type as SQL text.
TYPE_TEXT = "type_text"


def save_schema(fields: DataFrame, path: str) -> None:
    """Write (field, data_type) rows as one schema, nested fields included, in
    the JSON form that Spark reads."""
    schema = T.StructType(
        [
            T.StructField(r.field, T.DataType.fromDDL(r.data_type), metadata={TYPE_TEXT: r.data_type})
            for r in fields.orderBy("field").collect()
        ]
    )
    spark = fields.sparkSession
    spark.createDataFrame([(schema.json(),)], "value STRING").coalesce(1).write.mode("overwrite").text(path)


def load_schema(spark: SparkSession, path: str) -> T.StructType:
    """A saved schema, ready for ``spark.read.schema``."""
    return T.StructType.fromJson(json.loads(spark.read.text(path).first().value))
