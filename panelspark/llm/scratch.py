"""Intermediate tables of a job in the cluster's shared folder.

A written table cuts the lineage: if an executor is lost, later steps read
the files again instead of running the earlier steps again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from panelspark.sources.storage import shared_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of its own under the shared folder
    (``spark.checkpoint.dir``) and return the written table. The folders may
    be removed once the job's result has been saved."""
    path = f"{shared_folder(df.sparkSession)}/panelspark-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
