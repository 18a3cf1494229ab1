"""Import of delivered CSV files into typed Parquet tables.

Each file is parsed once, into a table of text. All later passes read that table, column by column and in as many tasks
as it has row groups. Types come from one aggregate: every field is given the narrowest type that holds it, and a column
takes the widest of these.

Quoted fields may hold line breaks, so a file can't be split before it is parsed: one task parses one file. Ask for
large deliveries in several files, which are read together as one folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.session import fresh_dir
from tabscore.sources.tables import table_path

#: From the narrowest to the widest. A column without values is text.
_TYPES = {1: "int", 2: "bigint", 3: "double", 4: "string"}
_WHOLE = r"^[-+]?[0-9]+\z"
_DECIMAL = r"^([-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?|[-+]?Infinity|NaN)\z"
PROFILE_SCHEMA = ("column_pos int, column_name string, data_type string, rows bigint, nulls bigint, "
                  "distinct_values bigint")


def _name(column: str) -> Column:
    return F.col("`" + column.replace("`", "``") + "`")


def _fields(df: DataFrame, values: list[Column]) -> DataFrame:
    """``(pos, value)``: every field of every row, columns numbered from 0."""
    return df.select(F.posexplode(F.array(*values)).alias("pos", "value"))


def _width(value: Column) -> Column:
    """The key in ``_TYPES`` of the narrowest type that holds a text; 0 for null."""
    whole = F.when(value.try_cast("int").isNotNull(), 1).when(value.try_cast("bigint").isNotNull(), 2).otherwise(3)
    return F.when(value.isNull(), 0).when(value.rlike(_WHOLE), whole).when(value.rlike(_DECIMAL), 3).otherwise(4)


def read_delimited_text(spark: SparkSession, source: str, line_break: str = "\n") -> DataFrame:
    """The rows of a comma-separated file, or a folder of them, with a header: all text, empty fields null.

    Quotes inside quoted fields are doubled. Spaces and line breaks inside fields are kept.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("lineSep", line_break).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(source))
    return raw.select(*[F.nullif(_name(c), F.lit("")).alias(c) for c in raw.columns])


def import_csv(spark: SparkSession, source: str, target: str, line_break: str = "\n") -> DataFrame:
    """Write the CSV file or folder at ``source`` as a typed Parquet table at ``target``, and describe its columns.

    A column is ``int`` if all its values are whole numbers of 32 bits, else ``bigint`` if of 64 bits, else ``double`` if
    all are decimal numbers, ``NaN`` or ``Infinity``, else ``string``. Numbers with spaces around them are text. Returns
    a row per column: position from 1, name, type, rows, nulls and the number of different values (-0.0 equals 0.0,
    and NaN itself).
    """
    staged = fresh_dir(spark, "csv_text")
    read_delimited_text(spark, source, line_break).write.parquet(staged)
    text = spark.read.parquet(staged)
    names = text.columns
    stats = {r.pos: r for r in _fields(text, [_name(c) for c in names]).groupBy("pos").agg(
        F.max(_width(F.col("value"))).alias("width"), F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls")).collect()}
    types = [_TYPES.get(stats[i].width if i in stats else 0, "string") for i in range(len(names))]
    text.select(*[_name(c).cast(t).alias(c) for c, t in zip(names, types)]).write.parquet(target)

    typed = spark.read.parquet(target)
    values = [(_name(c) + F.lit(0.0) if t == "double" else _name(c)).cast("string") for c, t in zip(names, types)]
    distinct = (_fields(typed, values).where("value IS NOT NULL").distinct().groupBy("pos")
                .agg(F.count(F.lit(1)).alias("distinct_values")))
    columns = [(i, c, t, stats[i].rows if i in stats else 0, stats[i].nulls if i in stats else 0)
               for i, (c, t) in enumerate(zip(names, types))]
    described = spark.createDataFrame(columns, "pos int, column_name string, data_type string, rows bigint, nulls bigint")
    return described.join(distinct, "pos", "left").select(
        (F.col("pos") + 1).alias("column_pos"), "column_name", "data_type", "rows", "nulls",
        F.coalesce("distinct_values", F.lit(0).cast("bigint")).alias("distinct_values"))


def import_training_files(spark: SparkSession, sources: dict[str, str], target_dir: str, line_break: str = "\n") -> DataFrame:
    """Import each named CSV file as ``<target_dir>/<name>.parquet``, where the training jobs look for their tables."""
    profiles = [import_csv(spark, source, table_path(target_dir, name), line_break).select(F.lit(name).alias("table_name"), "*")
                for name, source in sources.items()]
    out = profiles[0]
    for more in profiles[1:]:
        out = out.unionByName(more)
    return out
