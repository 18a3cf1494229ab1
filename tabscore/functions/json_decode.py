"""Tolerant decoding of JSON messages into typed columns.

Producers disagree on spelling: numbers may be bare or quoted (with spaces), integers may carry a
fraction (``12.0``), a missing double may be the bare token ``NaN``, and identity keys may be
spelt ``id-01`` or ``id_01``. The decoder therefore parses every declared field as text with one
``from_json`` call and converts afterwards:

* double: the trimmed text if it is a decimal number; all else, NaN included, becomes null;
* int/bigint: the same, without its fraction; the exponent form Spark uses when it re-renders a
  bare floating-point number is read as well; values that do not fit the type become null;
* string: kept as sent, also if it looks like JSON; a bare ``NaN`` token, an object or an array becomes null.

A payload that is not one JSON object (cut off, plain words, an array, a number, empty) decodes
to all-null fields with ``corrupt`` true; so does one with an object in a string field that repeats a key. Everything stays in JVM expressions, so decoding fuses
into one stage with the scan and whatever follows (scoring, writing).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "corrupt"
_RAW = "__raw"
_KINDS = "__kinds"
_BAD = "__bad_record"
#: Decimal text of a number. Other spellings that a cast would take, such as ``12f`` or ``Infinity``, are not numbers here.
NUMBER = "^[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?$"

SPARK_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType()}


def output_name(declared: str) -> str:
    """Column name of a declared field: hyphens become underscores."""
    return declared.replace("-", "_")


def text_schema(fields: list[tuple[int, str, str]]) -> T.StructType:
    """Every declared field as a string, plus the underscore spelling of hyphenated names."""
    names: list[str] = []
    for _, name, _ in fields:
        for n in (name, output_name(name)):
            if n not in names:
                names.append(n)
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def raw_field_sql(declared: str) -> str:
    """SQL for a field's text, the underscore spelling winning over the declared hyphenated one."""
    alt = output_name(declared)
    if alt != declared:
        return f"coalesce({_RAW}.{_q(alt)}, {_RAW}.{_q(declared)})"
    return f"{_RAW}.{_q(declared)}"


def nested_sql(declared: str) -> str:
    """SQL telling whether a string field whose text begins like an object or array is one, or a string that looks so."""
    alt = output_name(declared)
    kind = lambda name: f"schema_of_variant({_KINDS}.{_q(name)})"
    if alt == declared:
        return f"({kind(declared)} != 'STRING')"
    return f"(CASE WHEN {_RAW}.{_q(alt)} IS NOT NULL THEN {kind(alt)} ELSE {kind(declared)} END != 'STRING')"


def convert_sql(text: str, ftype: str, nested: str = "false") -> str:
    """SQL converting the text of a JSON value to a declared type; null when it does not convert.

    ``nested`` is only asked for strings that begin with a bracket, which are rare.
    """
    if ftype == "string":
        return f"CASE WHEN {text} = '\"NaN\"' THEN NULL WHEN left({text}, 1) IN ('{{', '[') THEN CASE WHEN NOT {nested} THEN {text} END ELSE {text} END"
    t = f"trim({text})"
    if ftype == "double":
        return f"CASE WHEN {t} RLIKE '{NUMBER}' THEN try_cast({t} AS DOUBLE) END"
    if ftype in ("int", "bigint"):
        # cut the fraction off the text itself: a decimal type would round it first
        whole = f"concat(regexp_extract({t}, '^[-+]?[0-9]*', 0), '')"
        plain = f"try_cast(CASE WHEN {whole} IN ('', '-', '+') THEN '0' ELSE {whole} END AS {ftype.upper()})"
        scaled = f"try_cast(try_cast({t} AS DECIMAL(38,18)) AS {ftype.upper()})"
        return f"CASE WHEN {t} RLIKE '{NUMBER}' THEN CASE WHEN {t} RLIKE '[eE]' THEN {scaled} ELSE {plain} END END"
    raise ValueError(f"unsupported field type {ftype}")


def parse_messages(df: DataFrame, fields: list[tuple[int, str, str]], value_col: str = "value") -> DataFrame:
    """Add the parsed text struct ``__raw`` and the ``corrupt`` flag to ``df``."""
    # The payload stands alone in a list, so that more than one value is seen, and once more outside it, where a
    # payload that closes the list itself can't be right as well. That copy also tells strings from objects and arrays.
    kinds = T.StructType([T.StructField(f.name, T.VariantType()) for f in text_schema([f for f in fields if f[2] == "string"])])
    schema = T.StructType([T.StructField("list", T.ArrayType(text_schema(fields))), T.StructField("again", kinds), T.StructField("end", T.IntegerType()), T.StructField(_BAD, T.StringType())])
    text = F.col(value_col).cast("string")
    wrapped = F.concat(F.lit('{"list":['), text, F.lit('],"again":'), text, F.lit(',"end":1}'))
    whole = F.from_json(wrapped, schema, {"columnNameOfCorruptRecord": _BAD, "mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    parsed = df.withColumn("__whole", whole)
    one = F.when(F.size("__whole.list") == 1, F.col("__whole.list")[0])
    bad = F.col("__whole").isNull() | F.col("__whole")[_BAD].isNotNull() | one.isNull() | F.col("__whole.end").isNull()
    return parsed.withColumn(CORRUPT, bad).withColumn(_RAW, one).withColumn(_KINDS, F.col("__whole.again")).drop("__whole")


def typed_sql(fields: list[tuple[int, str, str]]) -> list[str]:
    """SQL of one typed column per declared field (underscore names), null for corrupt payloads."""
    out = []
    for _, name, ftype in fields:
        value = convert_sql(raw_field_sql(name), ftype, nested_sql(name))
        out.append(f"CAST(CASE WHEN NOT {CORRUPT} THEN {value} END AS {ftype.upper()}) AS {_q(output_name(name))}")
    return out


def typed_columns(fields: list[tuple[int, str, str]]) -> list[Column]:
    return [F.expr(e) for e in typed_sql(fields)]


def decode(df: DataFrame, fields: list[tuple[int, str, str]], keep: list[str] | None = None,
           value_col: str = "value") -> DataFrame:
    """Decode ``value_col`` into the declared fields.

    Returns ``keep`` columns (default: topic, partition, offset when present), the typed fields in
    declared order, then ``corrupt``. Works on batch and streaming DataFrames. The conversions
    are handed to Spark as SQL text in one projection.
    """
    if keep is None:
        keep = [c for c in ("topic", "kafka_partition", "kafka_offset") if c in df.columns]
    parsed = parse_messages(df, fields, value_col)
    return parsed.selectExpr(*[_q(c) for c in keep], *typed_sql(fields), CORRUPT)


def field_presence(df: DataFrame, fields: list[tuple[int, str, str]], value_col: str = "value") -> DataFrame:
    """Per declared field, messages where it is present and where it fails to convert.

    Only payloads that are one JSON object count. Present means a non-null JSON value under the
    declared name or, for hyphenated names, the underscore spelling. The fields are unpivoted and
    counted per field, with partial aggregation before the shuffle.
    """
    parsed = parse_messages(df, fields, value_col).where(~F.col(CORRUPT))
    entries = []
    for pos, name, ftype in fields:
        text = raw_field_sql(name)
        entries.append(f"named_struct('field_pos', {int(pos)}, 'field_name', {_str(name)}, 'field_type', {_str(ftype)}, "
                       f"'p', {text} IS NOT NULL, 'f', {text} IS NOT NULL AND ({convert_sql(text, ftype, nested_sql(name))}) IS NULL)")
    long = parsed.selectExpr(f"inline(array({', '.join(entries)}))")
    counted = long.groupBy("field_pos", "field_name", "field_type").agg(
        F.count_if("p").alias("present"), F.count_if("f").alias("failed"))
    # Every declared field gets a row, also when no message is a valid object.
    declared = df.sparkSession.createDataFrame(fields, "field_pos int, field_name string, field_type string")
    return (declared.join(counted, ["field_pos", "field_name", "field_type"], "left")
            .select("field_pos", "field_name", "field_type", F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
                    F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed")))


def corrupt_reason(value_col: str = "value") -> Column:
    """Why a payload is not one JSON object: ``empty``, ``not_object`` or ``not_json``."""
    text = F.col(value_col).cast("string")
    blank = F.regexp_replace(text, r"\s", "") == ""
    # the parser stops after the first value; text that goes on breaks this object, ends it early or repeats one of its keys
    twice = F.concat(F.lit('{"one":'), text, F.lit(',"two":'), text, F.lit(',"end":1}'))
    return (F.when(F.col(value_col).isNull() | blank, F.lit("empty"))
            .when(F.try_variant_get(F.try_parse_json(twice), "$.end", "int") == 1, F.lit("not_object"))
            .otherwise(F.lit("not_json")))
