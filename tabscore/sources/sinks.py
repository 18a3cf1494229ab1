"""Batch sinks: append a DataFrame to a JDBC table or write it to a new Parquet folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append the rows of ``df`` to a JDBC table (one transaction per partition).

    Vector columns cannot be written over JDBC; select scalar columns first.
    """
    df.write.jdbc(url, table, "append", properties)


def parquet_table(df: DataFrame, path: str) -> str:
    """Write ``df`` to a new Parquet folder; fails rather than overwrite an existing one."""
    df.write.mode("errorifexists").parquet(path)
    return path
