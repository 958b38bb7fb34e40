"""Exactly-once upkeep of derived tables from an append-only stream.

Every micro-batch is first appended to a ledger table partitioned by a
grouping column and the batch id. The write replaces exactly the partitions
of that batch (dynamic partition overwrite), so a batch replayed after a
failure rewrites the same files instead of adding copies. The derived
table is partitioned by the same grouping column; the groups the batch
touched are recomputed from the ledger and only their partitions are
replaced. The derived table is therefore always a function of the set of
rows received so far: arrival order, batching and repeated deliveries do
not change it, and a restart from the streaming checkpoint neither loses
nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from panelspark.sources.storage import is_missing_path

BATCH_COLUMN = "batch_id"


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_to_ledger(batch: DataFrame, batch_id: int, ledger_path: str, group_col: str) -> list:
    """Write the batch under (group, batch id); return the groups it touched."""
    tagged = batch.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
    overwrite_partitions(tagged, ledger_path, [group_col, BATCH_COLUMN])
    return [r[0] for r in batch.select(group_col).distinct().collect()]


def in_groups(group_col: str, groups: list) -> Column:
    """Whether a row belongs to one of ``groups``, of which one may be null."""
    found = F.col(group_col).isin([g for g in groups if g is not None])
    return found | F.col(group_col).isNull() if None in groups else found


def read_ledger(spark: SparkSession, ledger_path: str, schema: StructType | str, group_col: str, groups: list) -> DataFrame:
    """Ledger rows of the given groups (partition-pruned), in ``schema``. A
    ledger to which only empty batches were written has no rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.read.schema(schema).option("basePath", ledger_path).parquet(ledger_path)
    return df.where(in_groups(group_col, groups)).select(*schema.fieldNames())  # not the batch id, which would tell copies apart


def run_available(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    name: str | None = None,
) -> None:
    """Process everything available now through ``handle`` and stop.

    ``availableNow`` keeps the source's batching (files per trigger) and
    commits each batch to the checkpoint, so a stopped run resumes after the
    last committed batch."""
    writer = stream.writeStream
    if name:
        writer = writer.queryName(name)
    query = (
        writer.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


PLACEHOLDER_COLUMN = "_placeholder"


def replace_groups(
    spark: SparkSession, result: DataFrame, groups: list, path: str, group_col: str
) -> None:
    """Replace the partitions of ``groups`` in the table at ``path`` with
    ``result``. Each touched group also gets one placeholder row, so a group
    whose recomputed result is empty still has its old partition replaced;
    readers drop placeholders with ``live_rows``."""
    marked = result.withColumn(PLACEHOLDER_COLUMN, F.lit(False))
    fields = [f for f in marked.schema.fields]
    rows = []
    for g in groups:
        rows.append(tuple(g if f.name == group_col else (True if f.name == PLACEHOLDER_COLUMN else None) for f in fields))
    if rows:
        loose = StructType([StructField(f.name, f.dataType, True) for f in fields])
        placeholders = spark.createDataFrame(rows, loose)
        marked = marked.unionByName(placeholders)
    overwrite_partitions(marked, path, [group_col])


def live_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a table kept by ``replace_groups``, without placeholders. A
    table whose stream has brought no rows yet is empty."""
    columns = StructType.fromDDL(schema).fieldNames()
    try:
        table = spark.read.schema(f"{schema}, {PLACEHOLDER_COLUMN} boolean").parquet(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)
    return table.where(~F.col(PLACEHOLDER_COLUMN)).select(*columns)
