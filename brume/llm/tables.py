"""Read, slice and stage the tables that the corpus operators work on."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brume import workspace
from brume.sources import hadoop


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def whole_text(docs: DataFrame, text: str = "text") -> Column:
    """The text column with nulls as empty strings."""
    return F.coalesce(docs[text], F.lit(""))


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back: later steps
    start from the files, also after executors are lost."""
    folder = workspace.new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Scratch:
    """Staged tables that are deleted together once nothing reads them."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folders = spark, []

    def stage(self, df: DataFrame, purpose: str) -> DataFrame:
        folder = workspace.new_folder(self.spark, purpose)
        self.folders.append(folder)
        df.write.option("compression", "zstd").parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Scratch]:
    """A ``Scratch`` whose tables exist until the block ends."""
    own = Scratch(spark)
    try:
        yield own
    finally:
        for folder in own.folders:
            hadoop.delete(spark, folder)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        block = (np.cumsum(sizes) - sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
