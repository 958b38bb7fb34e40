"""Where jobs write their tables and records.

Outputs go to a shared folder that every executor can reach. The folder is
the session's ``spark.checkpoint.dir`` (the cluster's shared checkpoint
location) unless the caller passes one. Each input folder gets its own
subfolder, so two datasets never overwrite each other's outputs.

Multi-table runs are versioned: all outputs of a run go to a fresh run folder
and a small marker is written last. Readers take the newest run with a
marker, so a run stopped half-way never mixes with the previous one.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelspark.sources.sinks import json_sink, parquet_sink

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, read from the session."""
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder every executor can "
            "reach, or pass an explicit output root"
        )
    return base.rstrip("/")


def output_root(spark: SparkSession, data_dir: str) -> str:
    """``<shared>/panelspark/<version>/<hash of data_dir>``: outputs, stream
    checkpoints and runs of one library version over one input folder, so a
    new release never resumes from state another version wrote."""
    from panelspark import __version__

    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_folder(spark)}/panelspark/{__version__}/{tag}"


def is_missing_path(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


class Workspace:
    """Output locations of the jobs over one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.root = (root or output_root(spark, data_dir)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write_table(
        self, df: DataFrame, name: str, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the written table.

        Reading the table back cuts the lineage: later steps start from the
        files, not from a recomputation of the whole plan."""
        path = self.path(name)
        parquet_sink(df, path, partition_by)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def write_record(self, df: DataFrame, name: str) -> DataFrame:
        """Replace JSON record ``name`` with ``df`` and return it, typed."""
        path = self.path(name)
        json_sink(df, path)
        return self.spark.read.schema(df.schema).json(path)

    # Versioned multi-table runs -------------------------------------------

    def new_run(self) -> "Run":
        run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        return Run(self, run_id)

    def latest_run(self) -> "Run | None":
        """The newest run whose marker was written, or None."""
        marker_dir = self.path("runs/committed")
        try:
            markers = (
                self.spark.read.schema("run_id string")
                .option("recursiveFileLookup", "true")
                .json(marker_dir)
            )
            row = markers.agg({"run_id": "max"}).first()
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return None  # no run was ever committed
        if row is None or row[0] is None:
            return None
        return Run(self, row[0])


class Run:
    """One versioned run: tables and records under ``runs/<run_id>``."""

    def __init__(self, workspace: Workspace, run_id: str):
        self.workspace = workspace
        self.run_id = run_id
        self.spark = workspace.spark

    def path(self, name: str) -> str:
        return self.workspace.path(f"runs/{self.run_id}/{name}")

    def write_table(
        self, df: DataFrame, name: str, partition_by: list[str] | None = None
    ) -> DataFrame:
        path = self.path(name)
        parquet_sink(df, path, partition_by)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def write_record(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        json_sink(df, path)
        return self.spark.read.schema(df.schema).json(path)

    def read_table(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def read_record(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.json(self.path(name))

    def commit(self) -> None:
        """Write the run's marker; only now do readers see the run."""
        marker = self.spark.createDataFrame([(self.run_id,)], "run_id string")
        json_sink(marker, self.workspace.path(f"runs/committed/{self.run_id}"))
