"""Reading documents and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def boxed(documents: DataFrame) -> DataFrame:
    """doc_id, text, and all columns but the text as ``others``, where their names can't clash with a step's own."""
    return documents.select("doc_id", "text", F.struct(*(documents[c] for c in documents.columns if c != "text")).alias("others"))


def unboxed(frame: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The columns of the documents that were boxed, some with new values."""
    return frame.select(*(new.get(c, frame["text"] if c == "text" else frame["others"][c]).alias(c) for c in columns))


def keep(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` below the shared checkpoint folder and read it back.

    Later steps then read finished files instead of computing them anew, also after
    an executor is lost.
    """
    path = scratch_folder(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
