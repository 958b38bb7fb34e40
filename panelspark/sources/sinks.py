"""Sinks for tables and one-row metric records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def parquet_sink(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Write a table as Parquet, replacing what was at ``path``.

    With ``partition_by``, only the partitions present in ``df`` are replaced
    when the session uses dynamic partition overwrite; otherwise the whole
    folder is replaced."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def json_sink(df: DataFrame, path: str) -> None:
    """Write a metrics record as JSON Lines, UTF-8 with accents kept.

    Records are one row (or a handful), so one output file is written."""
    df.coalesce(1).write.mode("overwrite").option("encoding", "UTF-8").json(path)
