"""Feature manifests: projection, column roles and validation.

A manifest is an ordered list of column names, label first. Roles follow the column types of
the table it applies to: strings and booleans are categorical, every numeric type is numeric.
All of this works on schemas, so it costs no data pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LABEL, CATEGORICAL, NUMERIC = "label", "categorical", "numeric"


class ManifestError(ValueError):
    """Raised when a manifest names columns a table does not have, or has unusable types."""


def sql_type_name(dt: T.DataType) -> str:
    """Lower-case SQL name of a type (``int``, ``bigint``, ``double``, ``string`` ...)."""
    return dt.simpleString()


def column_role(dt: T.DataType) -> str | None:
    if isinstance(dt, (T.StringType, T.BooleanType)):
        return CATEGORICAL
    if isinstance(dt, T.NumericType):
        return NUMERIC
    return None


def manifest_project(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep exactly the manifest's columns, in manifest order (case-sensitive names)."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ManifestError(f"manifest names columns missing from the table: {', '.join(missing)}")
    return df.select(*[df[n] for n in names])


def feature_roles(schema: T.StructType, names: list[str]) -> list[tuple[int, str, str | None, str | None]]:
    """``(position, name, sql type, role)`` for each manifest entry; position 0 is the label."""
    types = {f.name: f.dataType for f in schema.fields}
    out = []
    for pos, name in enumerate(names):
        dt = types.get(name)
        tname = sql_type_name(dt) if dt is not None else None
        role = LABEL if pos == 0 else (column_role(dt) if dt is not None else None)
        out.append((pos, name, tname, role))
    return out


def split_by_role(schema: T.StructType, names: list[str]) -> tuple[str, list[str], list[str]]:
    """``(label, categorical, numeric)`` feature names in manifest order.

    Raises if a feature column is missing or has a type that is neither numeric, boolean nor
    string.
    """
    roles = feature_roles(schema, names)
    bad = [f"{n} ({t})" for p, n, t, r in roles if p > 0 and r is None]
    if bad:
        raise ManifestError(f"unusable feature columns: {', '.join(bad)}")
    cats = [n for p, n, t, r in roles if r == CATEGORICAL]
    nums = [n for p, n, t, r in roles if r == NUMERIC]
    return names[0], cats, nums


def manifest_problems(schema: T.StructType, names: list[str]) -> list[tuple[int, str, str]]:
    """Problems of a manifest against a schema: ``missing``, ``repeated`` and ``type`` rows."""
    types = {f.name: f.dataType for f in schema.fields}
    seen: set[str] = set()
    out = []
    for pos, name in enumerate(names):
        if name not in types:
            out.append((pos, name, "missing"))
        if name in seen:
            out.append((pos, name, "repeated"))
        seen.add(name)
        if pos > 0 and name in types and column_role(types[name]) is None:
            out.append((pos, name, "type"))
    return out


def roles_frame(spark: SparkSession, schema: T.StructType, names: list[str]) -> DataFrame:
    return spark.createDataFrame(
        feature_roles(schema, names),
        "manifest_pos int, feature_name string, data_type string, role string")


def problems_frame(spark: SparkSession, schema: T.StructType, names: list[str]) -> DataFrame:
    return spark.createDataFrame(manifest_problems(schema, names),
                                 "manifest_pos int, feature_name string, problem string")


def schema_conformance(spark: SparkSession, fields: list[tuple[int, str, str]],
                       schema: T.StructType) -> DataFrame:
    """Compare declared message fields with the same-named training columns.

    Hyphens in declared names become underscores, as the decoder emits them.
    """
    types = {f.name: sql_type_name(f.dataType) for f in schema.fields}
    rows = []
    for pos, name, ftype in fields:
        col = name.replace("-", "_")
        ttype = types.get(col)
        rows.append((pos, col, ftype, ttype, ttype == ftype))
    return spark.createDataFrame(
        rows, "field_pos int, field_name string, stream_type string, training_type string, conforms boolean")
