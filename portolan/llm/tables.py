"""Inputs of the corpus operators and the folder for what they write."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import portolan
from portolan.sources import load, run_dir

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application, so that their Python
    workers can import it even when the job was not started with ``--py-files``."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = os.path.dirname(os.path.abspath(portolan.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="portolan-"), "portolan_package.zip")
    with zipfile.ZipFile(archive, "w") as file:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    file.write(path, os.path.join("portolan", os.path.relpath(path, root)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and ``text`` of the documents, a missing text read as an empty one."""
    return load(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back: computed once, and safe from lost
    executors, however often it is used afterwards."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_groups(batches: Iterator[pa.RecordBatch], limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that their ``text`` columns stay near ``limit`` bytes."""
    for batch in batches:
        sizes = np.array([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column("text")])
        group = np.cumsum(sizes) // limit
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def map_batches(df: DataFrame, task, schema) -> DataFrame:
    """``df.mapInArrow`` with a task that may use this package's modules."""
    ship_package(df.sparkSession)
    return df.mapInArrow(task, schema)
