"""Versioned Parquet outputs: reruns replace earlier results without deleting files.

Each write goes to a fresh ``run_id=...`` folder below its partition (for
example ``as_of=2022-11-01``).  Spark marks a finished write with a ``_SUCCESS``
file.  Readers take, per partition, the newest run that has one and read no other,
so an interrupted run is ignored and a rerun replaces earlier rows, also when it
has none itself.  Old run folders can be expired by the storage retention policy;
this code never deletes.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def new_run_id() -> str:
    return f"r{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def partition_path(folder: str, partition: dict[str, str]) -> str:
    parts = [f"{k}={v}" for k, v in partition.items()]
    return os.path.join(folder, *parts)


def write_version(df: DataFrame, folder: str, partition: dict[str, str]) -> str:
    """Write ``df`` as a new run of one partition; returns the run folder."""
    path = os.path.join(partition_path(folder, partition), f"run_id={new_run_id()}")
    df.write.mode("errorifexists").parquet(path)
    return path


@dataclass(frozen=True)
class Run:
    """A finished write: its folder and the partition values it was recorded under."""
    path: str
    partition: dict[str, str]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


def finished_runs(spark: SparkSession, folder: str, partition_cols: list[str]) -> list[Run]:
    """All finished runs below ``folder``, oldest first; interrupted ones are left out."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(
        os.path.join(folder, *["*"] * len(partition_cols), "run_id=*", "_SUCCESS"))
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    paths = [str(found.getPath().getParent()) for found in files.globStatus(pattern) or []]
    runs = [Run(p, dict(part.split("=", 1) for part in p.split("/")[-1 - len(partition_cols):-1])) for p in paths]
    return sorted(runs, key=lambda r: os.path.basename(r.path))


def choose_run(runs: list[Run], **recorded: str) -> Run:
    """The newest run recorded under all the given partition values."""
    found = [r for r in runs if all(r.partition.get(k) == v for k, v in recorded.items())]
    if not found:
        raise LookupError(f"no finished run with {recorded}")
    return found[-1]


def read_latest(spark: SparkSession, folder: str, partition_cols: list[str]) -> DataFrame:
    """All partitions of ``folder``, each at its newest finished run."""
    newest = {os.path.dirname(r.path): r.path for r in finished_runs(spark, folder, partition_cols)}
    if not newest:
        raise FileNotFoundError(f"no finished run in {folder}")
    return spark.read.option("basePath", folder).parquet(*newest.values()).drop("run_id")
