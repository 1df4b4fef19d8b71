"""Stored tables in the shared work folder.

Jobs that keep state between runs (merges, streams, exports, report runs)
write under the folder the cluster names in ``spark.checkpoint.dir`` unless
given another location.  All files are written by Spark, so the layout works
on any Hadoop-compatible file system.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Read from the session (``spark.checkpoint.dir``, or a directory set with
    ``SparkContext.setCheckpointDir``).  Only a local-mode session with
    neither gets a fresh private folder, so tests run anywhere.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared root."""
    return f"{checkpoint_root(spark).rstrip('/')}/fleetwise/{name}/{uuid.uuid4().hex}"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame of ``schema`` planned in the JVM (no Python rows)."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: cuts lineage and survives executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_written(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """All rows written under ``path`` and its subfolders; none if nothing was written yet."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").format(fmt).load(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_frame(spark, schema)


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern``, in order, on whichever file system they are."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or ())


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders under ``path`` that Spark has finished writing, in order of their names.

    Spark adds ``_SUCCESS`` to a folder as its last step, so a folder counts as a whole or not at all.
    """
    return [mark.rpartition("/")[0] for mark in matching_folders(spark, f"{path}/*/_SUCCESS")]


def next_folder(spark: SparkSession, path: str) -> str:
    """A numbered folder that comes after all others under ``path``."""
    taken = [int(f.rpartition("/")[2]) for f in matching_folders(spark, f"{path}/*") if f.rpartition("/")[2].isdigit()]
    return f"{path}/{max(taken, default=0) + 1:09d}"


class GrowingTable:
    """A stored table that only grows and holds each ``key`` once.

    A merge appends the rows whose key is new, in a folder of its own, and
    rewrites nothing.  Rows count by their key, not by the batch they came in, so
    merging a batch again (whole, in other parts, or after a stop half-way) adds
    just what is missing.  A merge reads the stored keys and no other column.  If a
    time is part of the key, ``span`` names it: only stored rows of the batch's own
    period are compared then, which Parquet statistics let the scan skip to.
    ``part`` names a text column that rows are parted into folders by.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: tuple[str, ...], span: str | None = None, part: str | None = None):
        if span is not None and span not in key:
            raise ValueError("only a part of the key can narrow what a merge compares")
        self.spark, self.path, self.schema, self.key, self.span, self.part = spark, path, schema, key, span, part

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The stored rows, of some ``parts`` only if given, which are in the result then."""
        schema = self.schema if parts is None else StructType([*self.schema.fields, StructField(self.part, StringType())])
        if not matching_folders(self.spark, f"{self.path}/batch=*"):
            return empty_frame(self.spark, schema)
        rows = self.spark.read.schema(schema).parquet(self.path)
        return (rows if parts is None else rows.where(F.col(self.part).isin(parts))).select(*schema.names)

    def parts(self) -> list[str]:
        """The parts that hold rows."""
        return sorted({f.rpartition("=")[2] for f in matching_folders(self.spark, f"{self.path}/batch=*/{self.part}=*")})

    def merge(self, rows: DataFrame, period: tuple[str, str] | None = None) -> int:
        """Append the new rows and return their number.

        ``period`` gives the first and last ``span`` of the rows as text, if they are known.
        """
        stored = self.read()
        if self.span:
            # As text, so that times without a zone stay as they are.
            period = period or rows.agg(F.min(self.span).cast("string"), F.max(self.span).cast("string")).first()
            ends = [F.lit(end).cast(self.schema[self.span].dataType) for end in period]
            stored = stored.where(F.col(self.span).between(*ends) | F.col(self.span).isNull())
        stored = stored.select(*[F.col(k).alias(f"stored_{k}") for k in self.key])
        known = reduce(and_, (F.col(k).eqNullSafe(F.col(f"stored_{k}")) for k in self.key))
        new = rows.select(*self.schema.names, *([self.part] if self.part else [])).dropDuplicates(list(self.key)).join(stored, known, "left_anti")
        folder = f"{self.path}/batch={uuid.uuid4().hex}"
        if self.part:
            # Ranges of (part, key) give each task few folders and split a large one.
            new = new.repartitionByRange(self.part, *self.key)
        new.write.parquet(folder, partitionBy=self.part)
        return read_written(self.spark, folder, self.schema).count()


class PartedTable:
    """A stored table in parts, of which an update writes only those that it changes.

    An update writes new contents of some parts to a numbered folder.  Of each part the
    latest finished update counts, so readers never see half of one.  Nothing is
    deleted: the owner may remove folders that no part counts from.  One job at a time
    may update a table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, part: str):
        self.spark, self.path, self.schema, self.part = spark, path, schema, part

    def parts(self) -> dict[str, str]:
        """The folder of each part."""
        done = set(finished_folders(self.spark, self.path))
        folders = [f for f in matching_folders(self.spark, f"{self.path}/*/{self.part}=*") if f.rpartition("/")[0] in done]
        return {f.rpartition("=")[2]: f for f in folders}

    def read(self) -> DataFrame:
        folders = list(self.parts().values())
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else empty_frame(self.spark, self.schema)

    def update(self, rows: DataFrame) -> None:
        """Put ``rows``, which have the part as a column, in place of what their parts held."""
        rows = rows.select(*self.schema.names, self.part).repartitionByRange(self.part, self.schema.names[0])
        rows.write.partitionBy(self.part).parquet(next_folder(self.spark, self.path))
