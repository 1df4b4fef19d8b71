"""Python work in Spark tasks, on executors that need not have this package."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

import fleetwise

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once per application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = os.path.dirname(os.path.dirname(os.path.abspath(fleetwise.__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="run-"), "fleetwise")
        context.addPyFile(shutil.make_archive(archive, "zip", root, "fleetwise"))
        _shipped.add(context.applicationId)


def map_batches(rows: DataFrame, work, schema) -> DataFrame:
    """``rows.mapInArrow`` with this package at hand."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(work, schema)
